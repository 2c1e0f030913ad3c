"""Expected rows written by hand from small made-up tables."""

import datetime as dt
from decimal import Decimal as D

from shoplens.operators import trends
from shoplens.sources.tables import (CUSTOMERS_SCHEMA, ORDER_ITEMS_SCHEMA, ORDER_UPDATES_SCHEMA, ORDERS_SCHEMA,
                                     PRODUCTS_SCHEMA, ShopTables)

DAY = dt.date(2024, 3, 10)


def tables(spark):
    customers = [(1, "a", None, "UAE", "Premium", None, None), (2, "b", None, "UAE", None, None, None)]
    products = [(7, "p", "Books", D("10.00"), None, None), (8, "q", "Books", D("0.00"), None, None)]
    orders = [(1, 1, DAY, "completed", "UAE"), (2, 2, DAY, "completed", None), (3, 1, DAY, "returned", "UAE"),
              (4, 9, None, "completed", "UAE")]
    items = [(1, 1, 7, 1, D("5.00"), None), (1, 1, 7, 1, D("5.00"), None), (2, 1, 7, 1, D("10.00"), None),
             (3, 1, 8, 1, D("0.00"), None), (4, 2, 7, 1, D("12.00"), None), (5, 3, 7, 1, D("1.00"), None)]
    return ShopTables(**{name: spark.createDataFrame(rows, schema) for name, rows, schema in (
        ("customers", customers, CUSTOMERS_SCHEMA), ("products", products, PRODUCTS_SCHEMA),
        ("orders", orders, ORDERS_SCHEMA), ("order_items", items, ORDER_ITEMS_SCHEMA))})


def test_discounts(spark):
    found = {tuple(r) for r in trends.discount_depth_by_segment(tables(spark)).collect()}
    assert found == {("Premium", 3, 2, D("66.7"), 50.0), (None, 1, 0, D("0.0"), None)}


def test_durations(spark):
    def at(day, hour=0):
        return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)

    events = [(1, " Completed", at(12, 23), "web"), (1, "completed", at(20), "web"), (3, "completed", at(9, 23), "web"),
              (2, "RETURNED ", at(15), "web"), (2, "RETURNED ", at(15), "web"), (4, "completed", at(15), "web"),
              (9, "completed", at(15), "web"), (1, "pending", at(11), "web"), (1, None, at(11), "web")]
    found = trends.order_status_durations(tables(spark), spark.createDataFrame(events, ORDER_UPDATES_SCHEMA)).collect()
    assert {tuple(r) for r in found} == {("UAE", "completed", 2, 0.5, 0.5, 2), (None, "returned", 1, 5.0, 5.0, 5)}
