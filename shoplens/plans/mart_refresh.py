"""Keep the monthly revenue mart up to date without building it anew.

Beside the mart, the job stores every order with its value, its status and the
time of the event that set it, one folder per month.  New status events are
merged into these rows.  A month is recomputed only if one of its orders
starts or stops counting as completed; the stored revenue of all others stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.money import growth_pct, money
from shoplens.operators.facts import month_label, order_rollup
from shoplens.plans.status_merge import latest_events
from shoplens.sources.sinks import read_version, write_version
from shoplens.sources.tables import ShopTables

STATE_SCHEMA = ("order_id bigint, customer_id bigint, status string, status_at timestamp, "
                "order_total decimal(18,2), month string")


def _counts(status: str):
    return F.coalesce(F.lower(status) == "completed", F.lit(False))


def _monthly(orders: DataFrame) -> DataFrame:
    return (orders.where(_counts("status")).groupBy("month")
            .agg(F.count(F.lit(1)).alias("total_orders"), F.countDistinct("customer_id").alias("unique_customers"),
                 money(F.sum("order_total")).alias("revenue")))


def _merged(state: DataFrame, updates: DataFrame) -> DataFrame:
    """State rows after ``updates``, with ``old_status`` and whether there was ``news``; older events change nothing."""
    newer = F.col("_new_status").isNotNull() & (
        F.col("status_at").isNull() | (F.struct("_new_at", "_new_status") > F.struct("status_at", "status")))
    return (state.join(latest_events(updates), "order_id", "left")
            .select("order_id", "customer_id", F.col("status").alias("old_status"),
                    F.when(newer, F.col("_new_status")).otherwise(F.col("status")).alias("status"),
                    F.when(newer, F.col("_new_at")).otherwise(F.col("status_at")).alias("status_at"),
                    "order_total", "month", newer.alias("news")))


def _write_state(state: DataFrame, path: str) -> None:
    """Replace the folders of the months in ``state`` and leave the others."""
    (state.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))


def start_mart(t: ShopTables, updates: DataFrame, root: str) -> DataFrame:
    """Build state and mart under ``root`` from the orders and the events known so far."""
    orders = (t.orders.join(order_rollup(t.order_items).select("order_id", "revenue"), "order_id", "left")
              .select("order_id", "customer_id", "status", F.lit(None).cast("timestamp").alias("status_at"),
                      money(F.col("revenue")).alias("order_total"), month_label(F.col("order_date")).alias("month")))
    _merged(orders, updates).drop("old_status", "news").hint("rebalance", "month").write.mode("overwrite").partitionBy(
        "month").parquet(f"{root}/orders")
    spark = t.orders.sparkSession
    return write_version(_monthly(spark.read.schema(STATE_SCHEMA).parquet(f"{root}/orders"))
                         .withColumn("recomputed", F.lit(True)), f"{root}/mart")


def refresh_mart(spark: SparkSession, updates: DataFrame, root: str) -> DataFrame:
    """Take ``updates`` into the mart under ``root``; return it with each month's growth and ``recomputed``.

    Events may come in any order and more than once.  The new mart is stored before the order
    rows, so a run that dies in between recomputes the same months when repeated.
    """
    state = spark.read.schema(STATE_SCHEMA).parquet(f"{root}/orders")
    changed = (_merged(state, updates).where("news").groupBy("month").agg(F.max(_counts("status") != _counts("old_status")).alias("touched")).collect())
    # One entry a calendar month; null is the month of orders without a date.
    in_months = lambda months: F.when(F.col("month").isNull(), F.lit(None in months)).otherwise(
        F.col("month").isin([m for m in months if m is not None]))
    touched = [r.month for r in changed if r.touched]
    recomputed = _monthly(_merged(state.where(in_months(touched)), updates)).withColumn("recomputed", F.lit(True))
    kept = read_version(spark, f"{root}/mart").where(~in_months(touched)).withColumn("recomputed", F.lit(False))
    mart = write_version(kept.unionByName(recomputed), f"{root}/mart")
    if changed:
        _write_state(_merged(state.where(in_months([r.month for r in changed])), updates).drop("old_status", "news"),
                     f"{root}/orders")
    return with_growth(mart)


def with_growth(mart: DataFrame) -> DataFrame:
    """Adds the previous row's revenue and the growth over it; the null month comes last."""
    by_month = Window.orderBy(F.asc_nulls_last("month"))
    return (mart.withColumn("prev_month_revenue", F.lag("revenue").over(by_month))
            .select("month", "total_orders", "unique_customers", "revenue", "prev_month_revenue",
                    growth_pct(F.col("revenue"), F.col("prev_month_revenue")).alias("mom_growth_pct"), "recomputed"))
