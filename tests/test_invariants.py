"""Cross-report invariants and plan properties."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from shoplens import reports
from shoplens.operators.facts import completed_lines
from shoplens.sources.tables import read_shop_tables


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_breakdowns_add_up_to_the_overview(spark, sf001):
    overview = reports.sales_overview(spark, sf001).first()
    t = read_shop_tables(spark, sf001)
    # Lines without a catalog product fall out of the category view only.
    uncatalogued = _total(completed_lines(t.orders, t.order_items)
                          .join(t.products.select("product_id"), "product_id", "left_anti"), "subtotal")
    assert _total(reports.category_sales(spark, sf001), "revenue") + uncatalogued == overview.total_revenue
    assert _total(reports.monthly_sales_trend(spark, sf001), "revenue") == overview.total_revenue
    assert _total(reports.monthly_sales_trend(spark, sf001), "orders") == overview.total_orders
    # Country, segment and quarter views keep only known customers.
    country = _total(reports.country_sales(spark, sf001), "total_revenue")
    assert country == _total(reports.segment_sales(spark, sf001), "total_revenue")
    assert country == _total(reports.quarterly_segment_sales(spark, sf001), "revenue")
    assert country <= overview.total_revenue


def test_cube_grand_total_matches_the_leaf_rows(spark, sf001):
    cube = reports.revenue_rollup_cube(spark, sf001)
    grand = cube.where(F.col("rolled_up") == 7).first()
    assert grand.revenue == _total(cube.where(F.col("rolled_up") == 0), "revenue")


@pytest.mark.parametrize("name", ["category_sales", "top_customers", "customer_cohort_retention",
                                  "rolling_churn_snapshots", "churn_train_test_split"])
def test_results_do_not_depend_on_shuffle_partitions(spark, sf0001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, getattr(reports, name)(spark, sf0001).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = sorted(map(tuple, getattr(reports, name)(spark, sf0001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


@pytest.mark.parametrize("name", ["category_sales", "stg_customers", "churn_feature_vectors",
                                  "order_items_quarantine", "revenue_rollup_cube", "rfm_scores",
                                  "customer_value_summary", "top_products_by_category"])
def test_plans_have_no_python_functions(spark, sf0001, name):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        getattr(reports, name)(spark, sf0001).explain()
    plan = buf.getvalue()
    assert "Scan" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
