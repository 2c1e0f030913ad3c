"""Merging the status feed into the orders table in place is idempotent."""

import os

from pyspark.sql import functions as F

from shoplens.plans import status_merge
from shoplens.sources.sinks import read_version, write_version
from shoplens.sources.tables import read_order_updates, read_shop_tables


def test_merge_twice_gives_the_same_table(spark, odd_dir, scratch):
    orders_path, unknown_path = status_merge.status_upsert_paths(scratch)
    write_version(read_shop_tables(spark, odd_dir).orders, orders_path)
    updates = read_order_updates(spark, odd_dir)
    once = sorted(map(tuple, status_merge.apply_status_feed(spark, orders_path, updates, unknown_path).collect()))
    twice = sorted(map(tuple, status_merge.apply_status_feed(spark, orders_path, updates, unknown_path).collect()))
    assert once == twice
    assert len(once) == read_shop_tables(spark, odd_dir).orders.count()
    unknown = spark.read.parquet(unknown_path)
    known_ids = read_shop_tables(spark, odd_dir).orders.select("order_id")
    assert unknown.join(known_ids, "order_id").count() == 0


def test_an_unfinished_version_is_ignored(spark, odd_dir, scratch):
    orders_path, unknown_path = status_merge.status_upsert_paths(scratch)
    orders = read_shop_tables(spark, odd_dir).orders
    write_version(orders, orders_path)
    # What a merge leaves that died half-way: some rows, and no mark of success.
    orders.limit(1).write.parquet(os.path.join(orders_path, "version-2"))
    os.remove(os.path.join(orders_path, "version-2", "_SUCCESS"))
    assert read_version(spark, orders_path).count() == orders.count()
    status_merge.apply_status_feed(spark, orders_path, read_order_updates(spark, odd_dir), unknown_path)
    assert "status_updated_at" in read_version(spark, orders_path).columns
    assert read_version(spark, orders_path).count() == orders.count()


def test_ties_at_an_instant_go_to_the_last_status(spark):
    # Made-up change events for one order: two statuses at the same instant.
    orders = spark.createDataFrame([(1, 7, None, "completed", "UAE"), (2, 8, None, "returned", "UAE")],
                                   "order_id long, customer_id long, order_date date, status string, "
                                   "shipping_country string")
    events = spark.createDataFrame(
        [(1, " Returned", "2024-01-02 10:00:00", "web"), (1, "cancelled", "2024-01-02 10:00:00", "support"),
         (1, "completed", "2024-01-01 09:00:00", "web"), (1, None, "2024-01-03 00:00:00", "web"),
         (9, "completed", "2024-01-01 00:00:00", "web")],
        "order_id long, status string, updated_at string, source string") \
        .withColumn("updated_at", F.to_timestamp("updated_at"))
    merged, unknown = status_merge.merge_status_feed(orders, events)
    rows = {r.order_id: (r.status, r.status_updated_at is not None) for r in merged.collect()}
    assert rows == {1: ("returned", True), 2: ("returned", False)}
    assert [r.order_id for r in unknown.collect()] == [9]
