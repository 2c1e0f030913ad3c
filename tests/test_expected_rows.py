"""Reports over a small made-up shop, against rows worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from shoplens.operators import features, quality, sales, trends
from shoplens.sources.tables import (CUSTOMERS_SCHEMA, ORDER_ITEMS_SCHEMA, ORDERS_SCHEMA,
                                     PRODUCTS_SCHEMA, ShopTables)


def _line(item, order, product, subtotal, quantity=1, price="10.00"):
    return {"item_id": item, "order_id": order, "product_id": product, "quantity": quantity,
            "unit_price": D(price), "subtotal": None if subtotal is None else D(subtotal)}


def _shop(spark, lines):
    day = dt.date
    orders = [(1, 1, day(2023, 1, 10), "completed", "Jordan"), (2, 1, day(2023, 2, 5), "completed", "Jordan"),
              (3, 1, day(2023, 9, 1), "completed", "Jordan"), (4, 2, day(2023, 1, 31), "completed", "Egypt"),
              (5, 2, day(2023, 7, 30), "completed", "Egypt"), (6, 9, day(2023, 3, 1), " Completed", "Egypt"),
              (7, None, None, "lost", None), (8, 2, day(2023, 5, 5), "completed", "Egypt")]
    columns = ("order_id", "customer_id", "order_date", "status", "shipping_country")
    buyers = [{"customer_id": 1, "country": "Jordan", "segment": "Regular"},
              {"customer_id": 2, "country": "Egypt", "segment": "Premium"}]
    catalog = [{"product_id": 10, "category": "Books"}, {"product_id": 20, "category": None}]
    return ShopTables(spark.createDataFrame(buyers, CUSTOMERS_SCHEMA), spark.createDataFrame(catalog, PRODUCTS_SCHEMA),
                      spark.createDataFrame([dict(zip(columns, o, strict=True)) for o in orders], ORDERS_SCHEMA),
                      spark.createDataFrame(lines, ORDER_ITEMS_SCHEMA))


@pytest.fixture(scope="module")
def shop(spark):
    return _shop(spark, [_line(i, i, 10, "10.00") for i in range(1, 7)] + [_line(7, 1, 20, "5.00", price="5.00")])


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_order_rules(shop):
    good, bad = quality.orders_quarantine(shop)
    assert {r.order_id: r.reasons for r in bad.collect()} == {
        6: ["unknown_customer"], 8: ["no_lines"],
        7: ["null_customer", "null_date", "bad_status", "null_shipping_country", "no_lines"]}
    assert sorted(r.order_id for r in good.collect()) == [1, 2, 3, 4, 5]


def test_line_rules(spark):
    t = _shop(spark, [_line(1, 1, 10, "10.00"), _line(1, 1, 10, "10.00"), _line(2, 99, None, None, quantity=0),
                      _line(3, 1, 77, "19.00", quantity=2), _line(4, 2, 10, "20.00", quantity=2)])
    good, bad = quality.order_items_quarantine(t)
    assert {r.item_id: (r.order_id, r.copies, r.reasons) for r in bad.collect()} == {
        1: (1, 2, ["repeated"]),
        2: (99, 1, ["unknown_order", "null_product", "bad_quantity", "null_subtotal"]),
        3: (1, 1, ["unknown_product", "subtotal_mismatch"])}
    assert [r.item_id for r in good.collect()] == [4]


def test_rollup_cube(shop):
    leaves = [("Jordan", "Regular", "Books", "30.00", 3), ("Jordan", "Regular", None, "5.00", 1),
              ("Egypt", "Premium", "Books", "20.00", 2)]
    expected = {(None, None, None, 7, D("55.00"), 5), (None, None, "Books", 6, D("50.00"), 5),
                (None, None, None, 6, D("5.00"), 1)}
    for country, segment, category, revenue, orders in leaves:
        expected |= {(country, segment, category, 0, D(revenue), orders), (country, None, category, 2, D(revenue), orders),
                     (None, segment, category, 4, D(revenue), orders)}
    for country, segment, revenue, orders in (("Jordan", "Regular", "35.00", 3), ("Egypt", "Premium", "20.00", 2)):
        expected |= {(country, segment, None, 1, D(revenue), orders), (country, None, None, 3, D(revenue), orders),
                     (None, segment, None, 5, D(revenue), orders)}
    got = _rows(trends.revenue_rollup_cube(shop).select("country", "segment", "category", "rolled_up", "revenue", "orders"))
    assert len(got) == len(expected) and set(got) == expected


def test_buyers_and_their_features(shop):
    day = dt.date
    assert _rows(sales.top_customers(shop)) == [
        (1, None, "Regular", "Jordan", 3, D("35.00"), D("8.75"), day(2023, 1, 10), day(2023, 9, 1)),
        (2, None, "Premium", "Egypt", 2, D("20.00"), D("10.00"), day(2023, 1, 31), day(2023, 7, 30))]
    assert _rows(sales.customer_churn_status(shop, days=500)) == [
        (2, None, "Premium", "Egypt", day(2023, 7, 30), 2, D("20.00"), 520, "Churned"),
        (1, None, "Regular", "Jordan", day(2023, 9, 1), 3, D("35.00"), 487, "Active")]
    base = features.churn_base_features(shop, days=500)
    assert sorted(_rows(base)) == [
        (1, "Regular", "Jordan", None, 3, D("35.00"), D("8.75"), day(2023, 9, 1), day(2023, 1, 10), 487, 0),
        (2, "Premium", "Egypt", None, 2, D("20.00"), D("10.00"), day(2023, 7, 30), day(2023, 1, 31), 520, 1)]
    vectors = {r.customer_id: (r.features[1:], r.label) for r in features.churn_feature_vectors(base).collect()}
    assert vectors == {1: ([3.0, 35.0, 8.75, 234.0, pytest.approx(3 / 7.8), 1.0, 1.0], 0.0),
                       2: ([2.0, 20.0, 10.0, 180.0, pytest.approx(2 / 6), 0.0, 0.0], 1.0)}
