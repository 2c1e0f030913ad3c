"""Spark session settings and shared-folder lookup.

The defaults favour large shuffles on a cluster: adaptive query execution
re-plans joins and partition counts from runtime sizes, splits skewed join
partitions, and coalesces small shuffle outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

SCALE_CONFIGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shuffle_partitions_for(largest_shuffle_bytes: int, target_bytes: int = 128 << 20) -> int:
    """Initial shuffle partitions so the largest shuffle splits into ~``target_bytes`` pieces.

    Adaptive execution only merges partitions, never splits them (except
    skewed join sides), so the starting count must fit the largest shuffle;
    small shuffles are then coalesced down at run time.
    """
    return max(8, -(-largest_shuffle_bytes // target_bytes))


def build_session(master: str | None = None, app_name: str = "shoplens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the scale settings above.

    ``master`` is left to ``spark-submit`` when ``None``.  Pass
    ``shuffle_partitions`` (see ``shuffle_partitions_for``) on large data:
    Spark's default of 200 would make each partition of a 50 TB shuffle
    hundreds of gigabytes.  The Spark UI is turned off: batch jobs report
    through their outputs and event logs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SCALE_CONFIGS)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Taken from the session's checkpoint directory (``spark.checkpoint.dir``
    or ``SparkContext.setCheckpointDir``).  Jobs never fall back to a
    machine-local temporary folder: on a cluster that folder would not be
    visible to other executors, so an unset directory is an error.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "No checkpoint directory: set spark.checkpoint.dir to a shared "
            "folder (or call SparkContext.setCheckpointDir) before running "
            "jobs that cut lineage or publish tables.")
    return path


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path for tables that a job publishes, the same in every application.

    The root is the setting ``spark.shoplens.output.dir``, else the folder
    named by ``spark.checkpoint.dir``.  Only where neither is set does it
    fall back to the context's own checkpoint folder, which Spark names anew
    for each application, so later applications won't find those tables.
    """
    root = (spark.conf.get("spark.shoplens.output.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
            or shared_dir(spark))
    return os.path.join(root, "shoplens", *parts)
