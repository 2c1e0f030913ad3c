"""Hand-made rows that pin down the rules the stored tables rarely exercise.

Five customers, three products, six orders, with a mixed-case status, an
order without lines, a cancelled order, a customer without orders, and
silences of exactly 180 and 181 days before 2024-12-31.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from shoplens.operators import dashboard, features, models, quality, sales
from shoplens.sources.tables import (CUSTOMERS_SCHEMA, ORDER_ITEMS_SCHEMA, ORDERS_SCHEMA,
                                     PRODUCTS_SCHEMA, ShopTables)


@pytest.fixture(scope="module")
def shop(spark):
    day = dt.date.fromisoformat
    # Made-up shop rows for the test.
    customers = [(1, "Ana", "ana@example.com", "Jordan", "Premium", day("2024-01-01"), 30),
                 (2, "Badr", "badr@example.com", "Egypt", "Regular", day("2024-01-01"), 40),
                 (3, "Carla", "carla@example.com", "UAE", "Regular", day("2024-01-01"), 50),
                 (4, "Dana", "dana@example.com", "Jordan", "At-Risk", day("2024-01-01"), 60),
                 (5, "Eyad", "eyad@example.com", "Kuwait", "Occasional", day("2024-01-01"), 25)]
    products = [(1, "Lamp", "Home & Garden", D("10.01"), D("4.00"), 5),
                (2, "Atlas", "Books", D("20.00"), D("13.00"), 5),
                (3, "Scarf", "Clothing", D("15.00"), D("9.00"), 5)]
    orders = [(1, 1, day("2024-05-10"), "completed", "Jordan"),
              (2, 1, day("2024-07-04"), "completed", "Jordan"),
              (3, 2, day("2024-07-03"), "completed", "Egypt"),
              (4, 3, day("2024-08-15"), "Completed", "UAE"),
              (5, 2, day("2024-09-01"), "completed", "Egypt"),
              (6, 4, day("2024-10-01"), "cancelled", "Jordan")]
    items = [(11, 1, 1, 1, D("10.01"), D("10.01")), (12, 1, 2, 1, D("20.00"), D("20.00")),
             (21, 2, 2, 2, D("20.00"), D("40.00")),
             (31, 3, 1, 1, D("10.01"), D("10.01")), (32, 3, 2, 2, D("20.00"), D("40.00")),
             (41, 4, 2, 1, D("20.00"), D("20.00")),
             (61, 6, 1, 3, D("10.01"), D("30.03"))]
    return ShopTables(spark.createDataFrame(customers, CUSTOMERS_SCHEMA),
                      spark.createDataFrame(products, PRODUCTS_SCHEMA),
                      spark.createDataFrame(orders, ORDERS_SCHEMA),
                      spark.createDataFrame(items, ORDER_ITEMS_SCHEMA))


def test_overview(shop):
    r = sales.sales_overview(shop).first()
    assert (r.total_revenue, r.total_orders, r.unique_customers, r.avg_item_value) == (D("120.02"), 3, 2, D("24.00"))


def test_category_sales(shop):
    rows = [tuple(r) for r in sales.category_sales(shop).collect()]
    assert rows == [("Books", 3, 5, D("100.00"), D("20.00"), D("83.3")),
                    ("Home & Garden", 2, 2, D("20.02"), D("10.01"), D("16.7"))]


def test_monthly_trend_skips_missing_months(shop):
    rows = [tuple(r) for r in sales.monthly_sales_trend(shop).collect()]
    assert rows == [("2024-05", D("30.01"), 1, None, None),
                    ("2024-07", D("90.01"), 2, D("30.01"), D("199.9"))]


def test_line_mean_rounds_half_up(shop):
    rows = {r.customer_id: (r.total_spent, r.avg_order_value) for r in sales.top_customers(shop).collect()}
    assert rows == {1: (D("70.01"), D("23.34")), 2: (D("50.01"), D("25.01"))}


def test_profitability_uses_catalog_price(shop):
    rows = {r.name: (r.margin_pct, r.units_sold, r.total_profit)
            for r in sales.product_profitability(shop).collect()}
    assert rows == {"Atlas": (D("35.0"), 5, D("35.00")), "Lamp": (D("60.0"), 2, D("12.02"))}


def test_churn_boundary_is_strict(shop):
    rows = {r.customer_id: (r.days_since_order, r.churn_status)
            for r in sales.customer_churn_status(shop).collect()}
    assert rows == {1: (180, "Active"), 2: (181, "Churned")}


def test_repeat_vs_one_time(shop):
    assert [tuple(r) for r in sales.repeat_vs_one_time(shop).collect()] == \
        [("One-Time", 1, D("50.01")), ("Repeat", 1, D("70.01"))]


def test_staging_models_fold_case_and_keep_empty_orders(shop):
    so = {r.order_id: (r.status, r.item_count, r.order_total) for r in models.stg_orders(shop).collect()}
    assert len(so) == 6 and so[4][0] == "completed" and so[5] == ("completed", 0, None)
    sc = {r.customer_id: (r.total_orders, r.total_spent, r.days_since_last_order, r.is_churned)
          for r in models.stg_customers(shop).collect()}
    assert sc[2] == (2, D("50.01"), 121, False)
    assert sc[3] == (1, D("20.00"), 138, False)
    assert sc[4] == (0, None, None, False) and sc[5] == (0, None, None, False)


def test_mart_keeps_orders_without_lines(shop):
    rows = [tuple(r) for r in models.mart_revenue_summary(models.stg_orders(shop)).collect()]
    assert rows == [("2024-05", 1, 1, D("30.01"), None, None),
                    ("2024-07", 2, 2, D("90.01"), D("30.01"), D("199.9")),
                    ("2024-08", 1, 1, D("20.00"), D("90.01"), D("-77.8")),
                    ("2024-09", 1, 1, None, D("20.00"), None)]


def test_kpis_use_busiest_month_and_true_label(shop):
    mart = models.mart_revenue_summary(models.stg_orders(shop))
    r = dashboard.dash_kpis(mart, features.churn_base_features(shop)).first()
    assert (r.total_revenue, r.total_orders, r.total_customers, r.churn_rate) == (D("140.02"), 5, 2, 50.0)


def test_derived_features(shop):
    rows = {r.customer_id: (r.customer_lifetime_days, r.orders_per_month)
            for r in features.churn_derived_features(features.churn_base_features(shop)).collect()}
    assert rows[1][0] == 55 and abs(rows[1][1] - 2 / (55 / 30)) < 1e-12
    assert rows[2] == (0, 1.0)


def test_profile_counts_every_status(shop):
    r = quality.dataset_profile(shop).first()
    assert (r.total_revenue, r.avg_order_value) == (D("170.05"), D("34.01"))
    assert (r.min_order_date, r.max_order_date) == (dt.date(2024, 5, 10), dt.date(2024, 10, 1))


def test_empty_tables_give_one_overview_row(spark, shop):
    empty = ShopTables(shop.customers.limit(0), shop.products.limit(0),
                       shop.orders.limit(0), shop.order_items.limit(0))
    r = sales.sales_overview(empty).collect()
    assert [tuple(x) for x in r] == [(None, 0, 0, None)]


def test_row_counts(shop):
    counts = {r.table_name: r.row_count for r in quality.table_row_counts(shop.as_dict()).collect()}
    assert counts == {"customers": 5, "products": 3, "orders": 6, "order_items": 7}
