"""Merging the order-status change feed into the orders table.

Events are normalised (blanks trimmed, lower-cased), null statuses dropped
and repeated deliveries counted once.  An order's latest event is the one
with the greatest ``updated_at``; among events at the same instant the status
last in alphabetical order wins.  Late events count by time, not arrival.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.sinks import read_version, write_version


def latest_events(updates: DataFrame) -> DataFrame:
    """Per order id: latest normalised status and its instant."""
    clean = (updates.withColumn("status", F.lower(F.trim(F.col("status"))))
             .where(F.col("status").isNotNull()).dropDuplicates())
    return (clean.groupBy("order_id")
            .agg(F.max(F.struct("updated_at", "status")).alias("_l"))
            .select("order_id", F.col("_l.status").alias("_new_status"),
                    F.col("_l.updated_at").alias("_new_at")))


def merge_status_feed(orders: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Orders with their latest reported status, and the events for unknown orders.

    Orders without events keep their stored status (and any earlier
    ``status_updated_at``).  Applying the same feed twice gives the same table.
    """
    latest = latest_events(updates)
    previous = (F.col("status_updated_at") if "status_updated_at" in orders.columns
                else F.lit(None).cast("timestamp"))
    merged = (orders.join(latest, "order_id", "left")
              .select("order_id", "customer_id", "order_date",
                      F.coalesce(F.col("_new_status"), F.col("status")).alias("status"),
                      "shipping_country",
                      F.when(F.col("_new_status").isNotNull(), F.col("_new_at"))
                       .otherwise(previous).alias("status_updated_at")))
    unknown = updates.join(orders.select("order_id"), "order_id", "left_anti")
    return merged, unknown


def apply_status_feed(spark: SparkSession, orders_path: str, updates: DataFrame,
                      unknown_path: str) -> DataFrame:
    """Merge the feed into the versioned orders table at ``orders_path``.

    The merged rows become the table's next version, so a job that dies
    half-way leaves the old version in place.  Events for unknown orders are
    set aside at ``unknown_path``.
    """
    merged, unknown = merge_status_feed(read_version(spark, orders_path), updates)
    unknown.write.mode("overwrite").parquet(unknown_path)
    return write_version(merged, orders_path)


def status_upsert_paths(root: str) -> tuple[str, str]:
    return os.path.join(root, "orders"), os.path.join(root, "unknown_order_events")


def status_feed_discrepancies(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Orders per (stored status, latest feed status), flagging disagreements.

    Only orders with at least one non-null feed event count.  The stored
    status is compared after trimming and lower-casing, as the feed is.
    """
    latest = latest_events(updates)
    j = orders.select("order_id", "status").join(latest, "order_id")
    return (j.groupBy(F.col("status").alias("stored_status"), F.col("_new_status").alias("feed_status"))
            .agg(F.count(F.lit(1)).alias("orders"))
            .withColumn("agrees", F.coalesce(F.lower(F.trim(F.col("stored_status"))) == F.col("feed_status"),
                                             F.lit(False))))
