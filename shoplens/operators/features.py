"""Churn features: one row per buyer, derived columns, codes, vectors and split.

A buyer is a known customer with at least one line on an order whose status
is exactly ``'completed'``.  The label is 1 when the buyer's last order lies
strictly more than ``days`` days before ``as_of``.

Feature columns come from the same period as the label, and the customer
lifetime ends at the same last order date that defines it.  The model
therefore describes the past rather than forecasting it; ``days since last
order`` itself is left out of the features.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.money import mean_half_up, money
from shoplens.operators.sales import customer_spend
from shoplens.sources.tables import ShopTables

AS_OF = dt.date(2024, 12, 31)
CHURN_DAYS = 180

FEATURES = ["age", "total_orders", "total_spent", "avg_order_value",
            "customer_lifetime_days", "orders_per_month",
            "segment_encoded", "country_encoded"]


def churn_base_features(t: ShopTables, as_of: dt.date = AS_OF, days: int = CHURN_DAYS) -> DataFrame:
    """Per buyer: profile, orders, spend, line mean, order dates, silence and label."""
    silent = F.datediff(F.lit(as_of), F.col("last_order_date"))
    return (customer_spend(t)
            .select("customer_id", "segment", "country", "age", "total_orders",
                    money(F.col("revenue")).alias("total_spent"),
                    mean_half_up(F.col("revenue"), F.col("priced_lines")).alias("avg_order_value"),
                    "last_order_date", "first_order_date",
                    silent.alias("days_since_last_order"))
            .withColumn("churned", F.when(F.col("days_since_last_order") > days, 1)
                        .otherwise(0).cast("int")))


def with_derived_features(base: DataFrame) -> DataFrame:
    """Adds ``customer_lifetime_days`` and unrounded ``orders_per_month``.

    Orders per month divide by the lifetime in 30-day months, but never by
    less than one month, so short lifetimes give the order count itself.
    """
    lifetime = F.datediff(F.col("last_order_date"), F.col("first_order_date"))
    months = F.greatest(F.col("customer_lifetime_days").cast("double") / F.lit(30.0), F.lit(1.0))
    return (base.withColumn("customer_lifetime_days", lifetime)
            .withColumn("orders_per_month", F.col("total_orders").cast("double") / months))


def churn_derived_features(base: DataFrame) -> DataFrame:
    return with_derived_features(base).select(
        "customer_id", "total_orders", "first_order_date", "last_order_date",
        "customer_lifetime_days", "orders_per_month")


def churn_label_summary(base: DataFrame) -> DataFrame:
    """Buyers and share per churn label present."""
    return (base.groupBy("churned").agg(F.count(F.lit(1)).alias("customers"))
            .withColumn("share", F.col("customers") / F.sum("customers").over(Window.partitionBy()))
            .orderBy("churned"))


def fit_ordinal_codes(df: DataFrame, column: str, code_name: str) -> DataFrame:
    """Distinct non-null values of ``column`` with their 0-based sorted position.

    Strings sort by Unicode code point (Spark compares UTF-8 bytes), so upper
    case comes before lower case and ``'Jordan'`` before ``'Jordan '``.  The
    result has one row per label value.
    """
    values = df.where(F.col(column).isNotNull()).select(column).distinct()
    return values.withColumn(code_name, (F.row_number().over(Window.orderBy(column)) - 1).cast("int"))


def with_category_codes(base: DataFrame) -> DataFrame:
    """Adds ``segment_encoded`` and ``country_encoded`` (null for a null value).

    Codes are fitted on all rows given, and the model treats them as numbers.
    The code tables hold one row per label value; Spark's size check
    broadcasts them when small, without a hint.
    """
    seg = fit_ordinal_codes(base, "segment", "segment_encoded")
    cty = fit_ordinal_codes(base, "country", "country_encoded")
    return (base.join(seg, "segment", "left")
                .join(cty, "country", "left"))


def churn_category_codes(base: DataFrame) -> DataFrame:
    return with_category_codes(base).select(
        "customer_id", "segment", "country", "segment_encoded", "country_encoded")


def _as_feature(col: str) -> Column:
    return F.coalesce(F.col(col).cast("double"), F.lit(float("nan")))


def churn_feature_vectors(base: DataFrame) -> DataFrame:
    """Per buyer the eight-number feature list (null becomes NaN) and the label."""
    full = with_category_codes(with_derived_features(base))
    return full.select("customer_id",
                       F.array(*[_as_feature(c) for c in FEATURES]).alias("features"),
                       F.col("churned").cast("double").alias("label"))


def _int_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative integers held as decimals."""
    a = a.cast("decimal(38,0)")
    b = b.cast("decimal(38,0)")
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def _exact_fraction_count(n: Column, fraction: float) -> Column:
    """``ceil(fraction * n)`` in exact integer arithmetic."""
    fr = Fraction(str(fraction))
    return _int_div(n.cast("decimal(38,0)") * F.lit(fr.numerator) + F.lit(fr.denominator - 1),
                    F.lit(fr.denominator))


def stratified_split(df: DataFrame, label: str = "churned", key: str = "customer_id",
                     test: float = 0.2, seed: int = 42, buckets_bits: int | None = None) -> DataFrame:
    """Adds ``split`` ('train' or 'test') with exact, class-proportional sizes.

    ``ceil(test * n)`` rows go to test.  Each class gets its proportional share,
    rounded by largest remainder (ties to the lower label).  Within a class,
    rows are taken in the order of a seeded 64-bit hash of the key, so the same
    seed and data give the same split under any partitioning.

    The ranking is distributed: rows are bucketed by the top bits of the hash,
    a small table of bucket counts gives each bucket its starting position, and
    rows are ranked only within their (class, bucket).  No class ever lands
    in a single task.  By default a bucket holds at most about 65,536 rows.
    """
    if buckets_bits is None:
        buckets_bits = max(10, (df.count() >> 16).bit_length())
    shift = 64 - buckets_bits
    h = F.xxhash64(F.lit(seed), F.col(key))
    ranked = (df.withColumn("_h", h)
                .withColumn("_bucket", F.shiftrightunsigned(F.col("_h"), shift).cast("int")))
    bucket_counts = ranked.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    w_bucket = (Window.partitionBy(label).orderBy("_bucket")
                .rowsBetween(Window.unboundedPreceding, -1))
    bucket_start = bucket_counts.withColumn(
        "_before", F.coalesce(F.sum("_bn").over(w_bucket), F.lit(0))).drop("_bn")

    classes = bucket_counts.groupBy(label).agg(F.sum("_bn").alias("_nc"))
    everything = Window.partitionBy()
    classes = (classes.withColumn("_n", F.sum("_nc").over(everything))
               .withColumn("_t", _exact_fraction_count(F.col("_n"), test))
               .withColumn("_tn", F.col("_t") * F.col("_nc").cast("decimal(38,0)"))
               .withColumn("_base", _int_div(F.col("_tn"), F.col("_n")))
               .withColumn("_rem", F.pmod(F.col("_tn"), F.col("_n").cast("decimal(38,0)")))
               .withColumn("_left", F.col("_t") - F.sum("_base").over(everything))
               .withColumn("_order", F.row_number().over(
                   Window.orderBy(F.desc("_rem"), F.asc_nulls_first(label))))
               .withColumn("_quota", F.col("_base") + F.when(F.col("_order") <= F.col("_left"), 1)
                           .otherwise(0))
               .select(label, "_quota"))

    w_row = Window.partitionBy(label, "_bucket").orderBy("_h", key)
    # Both side tables hold at most (classes x 2^buckets_bits) rows.
    return (ranked.join(F.broadcast(bucket_start), [label, "_bucket"])
            .join(F.broadcast(classes), label)
            .withColumn("_pos", F.col("_before") + F.row_number().over(w_row))
            .withColumn("split", F.when(F.col("_pos") <= F.col("_quota"), F.lit("test"))
                        .otherwise(F.lit("train")))
            .drop("_h", "_bucket", "_before", "_quota", "_pos"))


def balanced_class_weights(train: DataFrame, label: str = "churned") -> DataFrame:
    """Adds ``weight = m / (k * m_c)`` so every class weighs the same in total."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("_mc"))
    everything = Window.partitionBy()
    counts = (counts.withColumn("_m", F.sum("_mc").over(everything))
              .withColumn("_k", F.count(F.lit(1)).over(everything))
              .withColumn("weight", F.col("_m").cast("double") /
                          (F.col("_k") * F.col("_mc")).cast("double"))
              .select(label, "weight"))
    # One row per class: a broadcast of bounded size.
    return train.join(F.broadcast(counts), label)
