"""The datasets behind the revenue dashboard.

Each widget's data is computed on Spark, including what a charting client
would otherwise derive (pie shares, histogram bins, the top-ten table), so
only widget-sized results ever leave the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import sales
from shoplens.operators.churn import high_risk
from shoplens.sources.tables import ShopTables


def dash_revenue_series(mart: DataFrame) -> DataFrame:
    """Month and revenue from the monthly mart, in month order (null month last)."""
    return mart.select("month", "revenue").orderBy(F.asc_nulls_last("month"))


def dash_category_revenue(t: ShopTables) -> DataFrame:
    """Completed revenue, orders and revenue share per product category."""
    return (sales.category_sales(t)
            .select("category", "revenue", F.col("total_orders").alias("orders"), "revenue_pct")
            .orderBy(F.desc_nulls_first("revenue"), F.asc_nulls_first("category")))


def dash_country_revenue(t: ShopTables) -> DataFrame:
    """Completed revenue and orders per customer home country."""
    return (sales.country_sales(t)
            .select("country", F.col("total_revenue").alias("revenue"),
                    F.col("total_orders").alias("orders"))
            .orderBy(F.desc_nulls_first("revenue"), F.asc_nulls_first("country")))


def dash_segment_revenue(t: ShopTables) -> DataFrame:
    """Completed revenue and buyer count per customer segment."""
    return (sales.segment_sales(t)
            .select("segment", F.col("total_revenue").alias("revenue"), "customers")
            .orderBy(F.desc_nulls_first("revenue"), F.asc_nulls_first("segment")))


def dash_kpis(mart: DataFrame, predictions: DataFrame) -> DataFrame:
    """Headline cards.

    ``total_customers`` is the busiest month's buyer count, not the distinct
    buyers overall, and ``churn_rate`` uses the true label of the published
    predictions, never the model's prediction.  Both inputs reduce to one row,
    so the final cross join pairs exactly two single rows.
    """
    m = mart.agg(F.sum("revenue").cast("decimal(18,2)").alias("total_revenue"),
                 F.sum("total_orders").cast("bigint").alias("total_orders"),
                 F.max("unique_customers").cast("bigint").alias("total_customers"))
    c = predictions.agg(
        F.when(F.count(F.lit(1)) > 0,
               F.sum("churned").cast("double") * 100 / F.count(F.lit(1)).cast("double"))
        .alias("churn_rate"))
    return m.crossJoin(c)


def dash_churn_histogram(spark: SparkSession, scored: DataFrame, bins: int = 20) -> DataFrame:
    """Scored customers per probability bin; empty bins kept.

    A score ``p`` falls in bin ``floor(p * bins)``; ``p = 1`` falls in the last
    bin.  Null scores are not counted.
    """
    p = F.col("churn_probability")
    counts = (scored.where(p.isNotNull())
              .groupBy(F.least(F.floor(p * bins), F.lit(bins - 1)).cast("int").alias("bin"))
              .agg(F.count(F.lit(1)).alias("customers")))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(counts, "bin", "left")
            .select("bin",
                    (F.col("bin") / F.lit(float(bins))).alias("bin_start"),
                    ((F.col("bin") + 1) / F.lit(float(bins))).alias("bin_end"),
                    F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"))
            .orderBy("bin"))


def dash_high_risk(scored: DataFrame, threshold: float = 0.7, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest churn probability above ``threshold``."""
    return high_risk(scored, ["customer_id", "total_spent", "days_since_last_order",
                              "churn_probability"], threshold, n)
