"""Checks for the quality jobs that are not stated in SQL."""

import os

import pandas as pd
from pyspark.sql import functions as F

from shoplens import reports
from shoplens.operators import quality
from shoplens.sources.tables import read_shop_tables


def test_null_profile_matches_pandas(spark, odd_dir):
    got = {(r["table_name"], r["column_name"]): (r["total_rows"], r["nulls"], r["distinct_values"])
           for r in reports.column_null_profile(spark, odd_dir).collect()}
    expected = {}
    for table in ("shop_customers", "shop_products", "shop_orders", "shop_order_items", "order_updates"):
        pdf = pd.read_parquet(os.path.join(odd_dir, f"{table}.parquet"))
        for col in pdf.columns:
            expected[(table, col)] = (len(pdf), int(pdf[col].isna().sum()), int(pdf[col].nunique(dropna=True)))
    assert got == expected


def test_dedup_is_idempotent_and_keeps_distinct_lines(spark, odd_dir):
    items = read_shop_tables(spark, odd_dir).order_items
    once = quality.dedup_order_items(items)
    twice = quality.dedup_order_items(once)
    assert once.count() == twice.count() == items.distinct().count()
    assert once.select("item_id").distinct().count() == once.count()


def test_quarantine_split_covers_every_item_once(spark, odd_dir):
    t = read_shop_tables(spark, odd_dir)
    good, bad = quality.order_items_quarantine(t)
    ids = t.order_items.select("item_id").distinct()
    assert good.count() + bad.count() == ids.count()
    assert good.join(bad, "item_id").count() == 0


def test_customer_rules_on_made_up_rows(spark):
    # Made-up customer records for the test, one fault each.
    rows = [
        (1, "Ana", "ana@example.com", "Jordan", "Regular", "2024-01-01", 30),
        (2, "  ", "b@example.com", "Egypt", "Premium", "2024-01-01", 30),
        (3, "Dima", "dima at example.com", "UAE", "Regular", "2024-01-01", 30),
        (4, "Eli", "e@@example.com", "UAE", "Regular", "2024-01-01", 30),
        (5, "Fadi", "f@example.com", None, None, None, 101),
        (6, "Ghada", "@example.com", "Kuwait", "Regular", "2024-01-01", 17),
        (7, "Hani", "H@EXAMPLE.COM", "kuwait ", "At-Risk", "2024-01-01", 18),
    ]
    df = spark.createDataFrame(rows, "customer_id long, name string, email string, country string, "
                                     "segment string, signup_date string, age int") \
              .withColumn("signup_date", F.to_date("signup_date"))
    good, bad = quality.customers_quarantine(df)
    reasons = {r["customer_id"]: r["reasons"] for r in bad.collect()}
    assert reasons == {
        2: ["null_name"],
        3: ["bad_email"],
        4: ["bad_email"],
        5: ["null_country", "null_segment", "null_signup", "bad_age"],
        6: ["bad_email", "bad_age"],
    }
    assert sorted(r["customer_id"] for r in good.collect()) == [1, 7]
