"""Reports stay exact when one customer and one product hold a third of the data."""

import os

import pytest
from pyspark.sql import functions as F

from shoplens import reports
from shoplens.reference_sql import reference_sql
from shoplens.sources.tables import SHOP_TABLES, read_shop_tables

from compare import assert_same_rows


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    # The stored tables, made skewed for the test: every third order belongs
    # to customer 1 and every third line sells product 1.
    folder = str(tmp_path_factory.mktemp("skewed"))
    tables = read_shop_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).as_dict()
    tables["orders"] = tables["orders"].withColumn(
        "customer_id", F.when(F.col("order_id") % 3 == 0, F.lit(1)).otherwise(F.col("customer_id")))
    tables["order_items"] = tables["order_items"].withColumn(
        "product_id", F.when(F.col("item_id") % 3 == 0, F.lit(1)).otherwise(F.col("product_id")))
    for logical, (stored, schema) in SHOP_TABLES.items():
        tables[logical].select(*schema.names).write.parquet(os.path.join(folder, f"{stored}.parquet"))
    spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "order_updates.parquet")) \
        .write.parquet(os.path.join(folder, "order_updates.parquet"))
    return folder


@pytest.mark.parametrize("name", ["sales_overview", "category_sales", "top_customers_by_country", "country_sales",
                                  "segment_sales", "revenue_rollup_cube", "orders_quarantine",
                                  "customer_cohort_retention", "rfm_scores", "top_products_by_category",
                                  "customer_value_summary", "return_rate_by_product"])
def test_reports_under_skew(spark, skewed_dir, name):
    assert_same_rows(getattr(reports, name)(spark, skewed_dir), skewed_dir, reference_sql(name))
