"""Order statuses over time on small feeds; orders, lines and events are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from shoplens.operators import status_history
from shoplens.plans import mart_refresh, sales_fact
from shoplens.sources.tables import (CUSTOMERS_SCHEMA, ORDER_ITEMS_SCHEMA, ORDER_UPDATES_SCHEMA, ORDERS_SCHEMA,
                                     PRODUCTS_SCHEMA, ShopTables)


def at(day, hour=0, month=1):
    return dt.datetime(2024, month, day, hour, tzinfo=dt.timezone.utc)


def feed(spark, *events):
    return spark.createDataFrame([(*e, "web") for e in events], ORDER_UPDATES_SCHEMA)


def shop(spark, orders, lines, customers=(), products=()):
    return ShopTables(*(spark.createDataFrame(list(rows), schema) for rows, schema in (
        (customers, CUSTOMERS_SCHEMA), (products, PRODUCTS_SCHEMA), (orders, ORDERS_SCHEMA),
        (lines, ORDER_ITEMS_SCHEMA))))


def line(item, order, amount):
    return item, order, 1, 1, D(amount), None if amount is None else D(amount)


def test_periods_with_late_tied_and_repeated_events(spark):
    updates = feed(spark, (1, "completed", at(1)), (1, "returned", at(9)), (1, " Completed ", at(4)),
                   (1, "cancelled", at(2)),  # arrives last but cuts the first period in two
                   (2, "completed", at(5)), (2, "returned", at(5)), (2, None, at(6)), (2, "RETURNED", at(7)))
    expected = {(1, "completed", 1, 2), (1, "cancelled", 2, 4), (1, "completed", 4, 9), (1, "returned", 9, None),
                (2, "returned", 5, None)}
    for given in (updates, updates.unionByName(updates).orderBy(F.desc("updated_at"))):
        got = status_history.status_periods(given).select(
            "order_id", "status", F.dayofmonth("valid_from"), F.dayofmonth("valid_to")).collect()
        assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert status_history.status_periods(updates.where("false")).collect() == []


def test_value_by_status_at_month_ends(spark):
    orders = [(1, 1, dt.date(2024, 1, 10), "completed", "UAE"), (2, 1, dt.date(2024, 2, 29), " Pending ", "UAE"),
              (3, 1, None, "completed", "UAE"), (4, 1, dt.date(2024, 4, 1), "completed", "UAE")]
    t = shop(spark, orders, [line(1, 1, "5.00"), line(2, 1, "2.50"), line(2, 1, "2.50"), line(3, 2, "1.00")])
    periods = status_history.status_periods(feed(
        spark, (1, "completed", at(1, month=2)),  # midnight: not yet known at the end of January
        (1, "returned", at(2, month=2)), (1, "completed", at(31, 23, month=3)), (99, "returned", at(1))))
    got = status_history.month_end_status_revenue(t, periods, (dt.date(2024, 1, 1), dt.date(2024, 3, 1))).collect()
    assert {(r.month_end.month, r.status): (r.orders, r.value) for r in got} == {
        (1, None): (1, D("10.00")), (2, "returned"): (1, D("10.00")), (2, "pending"): (1, D("1.00")),
        (3, "completed"): (1, D("10.00")), (3, "pending"): (1, D("1.00"))}


def test_refreshed_mart_equals_a_rebuild_and_leaves_other_months(spark, scratch):
    orders = [(i, i % 3, None if i == 8 else dt.date(2024, i % 4 + 1, 5), "completed" if i % 2 else "Cancelled", "UAE")
              for i in range(9)]
    t = shop(spark, orders, [line(i, i % 9, f"{i}.00") for i in range(20)])
    known = feed(spark, (1, "completed", at(8)), (2, "returned", at(8)))
    news = [feed(spark, (1, "returned", at(9)), (2, "cancelled", at(10))),
            feed(spark, (1, "completed", at(8, 12)), (8, "completed", at(11))),  # the first one is out of date
            feed(spark, (5, "completed", at(12)))]  # changes the time of a status, not the status
    expected = [{"2024-02"}, {None}, set()]
    mart_refresh.start_mart(t, known, scratch)
    for events, touched in zip(news, expected):
        known = known.unionByName(events)
        got = mart_refresh.refresh_mart(spark, events, scratch)
        assert {r.month for r in got.where("recomputed").collect()} <= touched
        rebuilt = mart_refresh.with_growth(mart_refresh.start_mart(t, known, f"{scratch}/new"))
        assert got.drop("recomputed").collect() == rebuilt.drop("recomputed").collect()
        again = mart_refresh.refresh_mart(spark, events, scratch)
        assert not again.where("recomputed").count() and again.drop("recomputed").collect() == got.drop("recomputed").collect()


def test_one_month_of_the_wide_table_reads_only_its_folder(spark, scratch):
    orders = [(i, i, dt.date(2024, i, 5) if i < 4 else None, "Completed", "UAE") for i in range(1, 5)]
    t = shop(spark, orders, [line(i, i, "1.00") for i in (1, 1, 2, 3, 4, 5)])
    assert sales_fact.build_sales_fact(t, scratch).count() == 5
    fact = sales_fact.build_sales_fact(t, scratch)
    assert fact.count() == 5
    february = fact.where("order_month = '2024-02'")
    assert [(r.item_id, r.status, r.segment) for r in february.collect()] == [(2, "completed", None)]
    plan = february._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in plan


def test_restatement_of_an_empty_shop(spark):
    assert status_history.revenue_restatement_monthly(shop(spark, [], []), feed(spark).where("false")).collect() == []


def test_lines_of_the_wide_table_are_shuffled_by_order_only(spark):
    orders = [(i, i, dt.date(2024, 1, 5), "completed", "UAE") for i in range(3)]
    fact = sales_fact.sales_fact(shop(spark, orders, [line(i, i, "1.00") for i in (0, 1, 1, 2, 7)]))
    assert sorted(r.item_id for r in fact.collect()) == [0, 1, 2, 7]
    assert "hashpartitioning(item_id" not in fact._jdf.queryExecution().executedPlan().toString()
