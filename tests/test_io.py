"""Round trips through CSV, the extract loader, catalog tables and views."""

import os

import pytest
from pyspark.sql import functions as F

from shoplens.plans import load
from shoplens.sources.sinks import publish_table, publish_view, read_csv, write_csv
from shoplens.sources.tables import CUSTOMERS_SCHEMA, SHOP_TABLES


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip_keeps_odd_text(spark, scratch):
    # Made-up rows with the text shapes that break naive CSV writers.
    rows = [(1, " lead", "a,b@x.com", "Jordan ", "Reg\"ular", None, 30),
            (2, "tab\tinside", "", None, "line\nbreak", None, None),
            (3, "عربي", "É@x.com", "", "  ", None, 0),
            (4, "back\\slash \"q\"", "d@x.com", "UAE", "\"", None, 1)]
    df = spark.createDataFrame(rows, CUSTOMERS_SCHEMA)
    path = os.path.join(scratch, "customers")
    write_csv(df, path)
    write_csv(df, path)
    assert _same_rows(df, read_csv(spark, path, CUSTOMERS_SCHEMA))


def test_export_then_load_from_csv(spark, odd_dir, scratch):
    tables = load.stored_tables(spark, odd_dir)
    exported = {r.table_name: r.rows_written
                for r in load.export_shop_csv(spark, tables, os.path.join(scratch, "csv")).collect()}
    assert exported == {name: df.count() for name, df in tables.items()}
    counts = load.load_shop_tables(spark, os.path.join(scratch, "csv"), os.path.join(scratch, "base"), fmt="csv")
    for r in counts.collect():
        assert r.rows_read == r.rows_loaded == exported[SHOP_TABLES[r.table_name][0]]


def test_schema_mismatch_fails_before_any_table_is_replaced(spark, sf0001, scratch):
    src = os.path.join(scratch, "extracts")
    for stored, schema in SHOP_TABLES.values():
        df = spark.read.schema(schema).parquet(os.path.join(sf0001, f"{stored}.parquet"))
        if stored == "shop_orders":
            df = df.withColumn("order_date", F.col("order_date").cast("string"))
        df.write.parquet(os.path.join(src, f"{stored}.parquet"))
    target = os.path.join(scratch, "base")
    with pytest.raises(load.SchemaMismatch, match="order_date"):
        load.load_shop_tables(spark, src, target)
    assert not os.path.exists(target)


def test_reload_leaves_the_same_tables(spark, sf0001, scratch):
    target = os.path.join(scratch, "base")
    first = {tuple(r) for r in load.load_shop_tables(spark, sf0001, target).collect()}
    second = {tuple(r) for r in load.load_shop_tables(spark, sf0001, target).collect()}
    assert first == second
    assert spark.read.parquet(os.path.join(target, "order_items")).count() == \
        spark.read.parquet(os.path.join(sf0001, "shop_order_items.parquet")).count()


def test_catalog_table_and_view_are_rebuilt_whole(spark, sf0001, scratch):
    df = spark.read.parquet(os.path.join(sf0001, "shop_products.parquet"))
    path = os.path.join(scratch, "products_table")
    publish_table(df, "published_products", path)
    again = publish_table(df, "published_products", path)
    assert again.count() == df.count()
    view = publish_view(df.where(F.col("price") > 100), "expensive_products")
    assert spark.table("expensive_products").count() == view.count()


def test_fingerprint_tells_multisets_apart(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "k long, v string")
    b = spark.createDataFrame([(2, None), (1, "x"), (1, "x")], "k long, v string")
    c = spark.createDataFrame([(1, "x"), (2, None), (2, None)], "k long, v string")
    assert load.multiset_fingerprint(a) == load.multiset_fingerprint(b)
    assert load.multiset_fingerprint(a) != load.multiset_fingerprint(c)


def test_load_into_catalog_database(spark, sf0001, scratch):
    counts = load.load_shop_tables(spark, sf0001, os.path.join(scratch, "base"), database="shop_test")
    for r in counts.collect():
        assert spark.table(f"shop_test.{r.table_name}").count() == r.rows_read == r.rows_loaded


def test_bucketed_catalog_tables_give_the_same_reports_without_shuffling_lines(spark, sf0001, scratch):
    import contextlib
    import io as _io

    from shoplens.operators import sales
    from shoplens.sources.tables import read_catalog_tables, read_shop_tables

    load.load_shop_tables(spark, sf0001, os.path.join(scratch, "base"), database="shop_bucketed", buckets=8)
    bucketed = read_catalog_tables(spark, "shop_bucketed")
    for report in (sales.sales_overview, sales.category_sales, sales.top_customers):
        assert sorted(map(tuple, report(bucketed).collect())) == \
            sorted(map(tuple, report(read_shop_tables(spark, sf0001)).collect()))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        buf = _io.StringIO()
        with contextlib.redirect_stdout(buf):
            sales.sales_overview(bucketed).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = buf.getvalue()
    assert "Bucketed: true" in plan
    assert "Exchange hashpartitioning(order_id" not in plan
