"""End-to-end churn outlook: who among today's buyers is about to stop buying.

The churn model describes buyers who have already gone silent.  This job
predicts: it learns from how buyers looked at a past date and whether they
bought in the half year after it, checks itself on a later date whose outcome
is known, and scores the buyers of today.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators import churn, features
from shoplens.operators.facts import completed_order_facts
from shoplens.sources.sinks import replace_parquet
from shoplens.sources.tables import ShopTables

LEARN, CHECK, TODAY = dt.date(2024, 1, 6), dt.date(2024, 7, 4), dt.date(2024, 12, 31)
DAYS = 180
FEATURES = ["orders_to_date", "days_silent", "days_known", "purchase_days", "mean_gap", "silence_in_gaps",
            "orders_last_90", "orders_last_180", "spent"]


def buyer_snapshots(t: ShopTables, dates: tuple[dt.date, ...], days: int = DAYS) -> DataFrame:
    """One row per date and buyer until then, with features and whether no order followed within ``days``.

    Features come from orders dated on or before the snapshot only.  Customer attributes
    are left out: the tables hold their present values, not those of the date.
    ``lapsed`` looks at orders after the snapshot and is meaningless where these aren't all known yet.
    """
    daily = (completed_order_facts(t.orders, t.order_items).where(F.col("order_date").isNotNull())
             .groupBy("customer_id", "order_date")
             .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
             .join(t.customers.select("customer_id"), "customer_id"))
    age = F.datediff("snapshot_date", "order_date")
    seen = (daily.withColumn("snapshot_date", F.explode(F.array(*map(F.lit, dates))))
            .withColumn("age", age).where(F.col("age") >= -days))

    def orders(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("orders"))), F.lit(0))

    past = F.col("age") >= 0
    snapshots = (seen.groupBy("snapshot_date", "customer_id").agg(
        orders(past).alias("orders_to_date"), F.min(F.when(past, F.col("age"))).alias("days_silent"),
        F.max(F.when(past, F.col("age"))).alias("days_known"), F.count(F.when(past, 1)).alias("purchase_days"),
        orders(past & (F.col("age") < 90)).alias("orders_last_90"),
        orders(past & (F.col("age") < 180)).alias("orders_last_180"),
        F.coalesce(F.sum(F.when(past, F.col("revenue"))), F.lit(0)).cast("double").alias("spent"),
        F.when(orders(~past) == 0, 1).otherwise(0).alias("lapsed"))
        .where("purchase_days > 0"))
    # A single purchase day has no gap yet; the time since then is the best known bound.
    gap = F.when(F.col("purchase_days") > 1, (F.col("days_known") - F.col("days_silent")) / (F.col("purchase_days") - 1)
                 ).otherwise(F.col("days_known"))
    return (snapshots.withColumn("mean_gap", gap.cast("double"))
            .withColumn("silence_in_gaps", F.col("days_silent") / F.greatest("mean_gap", F.lit(1.0))))


def run(t: ShopTables, out_dir: str, learn: dt.date = LEARN, check: dt.date = CHECK, today: dt.date = TODAY,
        days: int = DAYS) -> dict[str, DataFrame]:
    """Run the job and replace its tables under ``out_dir``.

    Returns the stored tables: ``outlook`` (the buyers at ``check`` and at ``today``),
    and ``report``, ``roc_auc`` and ``importance`` of the model, measured at ``check``.
    """
    spark = t.orders.sparkSession
    frame = (buyer_snapshots(t, (learn, check, today), days)
             .withColumn("features_vec", array_to_vector(F.array(*(F.col(c).cast("double") for c in FEATURES))))
             .withColumn("label", F.col("lapsed").cast("double")).checkpoint(eager=True))
    past = frame.where(F.col("snapshot_date") == F.lit(learn))
    forest = churn.train_churn_forest(features.balanced_class_weights(past, "lapsed"), max_depth=6)
    outlook = replace_parquet(
        churn.score(forest, frame.where(F.col("snapshot_date") != F.lit(learn))).select(
            "snapshot_date", "customer_id", F.col("orders_to_date").cast("bigint").alias("orders_to_date"),
            "days_silent", F.when(F.col("snapshot_date") < F.lit(today), F.col("lapsed")).alias("lapsed"),
            F.col("churn_probability").alias("lapse_probability")), f"{out_dir}/outlook")
    known = outlook.where(F.col("snapshot_date") == F.lit(check)).withColumn(
        "predicted", (F.col("lapse_probability") > 0.5).cast("int"))
    importance = spark.createDataFrame(
        list(zip(FEATURES, forest.featureImportances.toArray().tolist())), "feature string, importance double")
    return {
        "outlook": outlook,
        "report": replace_parquet(churn.classification_report(known, "lapsed", "predicted"), f"{out_dir}/report"),
        "roc_auc": replace_parquet(churn.roc_auc(known, "lapsed", "lapse_probability"), f"{out_dir}/roc_auc"),
        "importance": replace_parquet(importance.orderBy(F.desc("importance"), "feature"), f"{out_dir}/importance"),
    }
