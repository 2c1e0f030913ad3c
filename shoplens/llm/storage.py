"""Intermediate tables of one job, kept as Parquet in the shared checkpoint folder.

Stored tables cut lineage and survive lost executors.  Each job writes to a
new folder of its own and removes only tables that it wrote itself.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import output_path


class Scratch:
    """A new folder for the intermediate tables of one job."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = output_path(spark, "llm", f"{job}-{uuid.uuid4().hex}")
        self._tables = 0

    def new_path(self) -> str:
        self._tables += 1
        return f"{self.path}/{self._tables}"

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and read it back."""
        path = self.new_path()
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        stored.stored_at = path
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Remove a table that ``store`` of this object returned and that nothing reads any more."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs.Path(stored.stored_at)
        hadoop.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(hadoop, True)


class IdFilter:
    """A fixed-size set of id remainders that lets tasks skip most rows early.

    It never misses an id that was put in, and may keep others, so an exact
    join must follow.  Its size is 2**bits bits however many ids there are.
    """

    def __init__(self, ids: DataFrame, column: str, bits: int = 24):
        self.mask = (1 << bits) - 1
        slot = F.col(column).bitwiseAND(F.lit(self.mask))
        rows = (ids.where(F.col(column).isNotNull())
                .groupBy(F.shiftright(slot, 5).alias("cell"))
                .agg(F.bit_or(F.expr(f"shiftleft(1L, cast({column} & 31L AS INT))")).alias("flags")).collect())
        self.flags = np.zeros(1 << (bits - 5), np.uint32)
        for cell, flags in rows:
            self.flags[cell] = flags

    def has(self, ids: np.ndarray) -> np.ndarray:
        slots = ids.astype(np.int64) & self.mask
        return (self.flags[slots >> 5] >> (slots & 31).astype(np.uint32)) & np.uint32(1) == 1


def broadcast_value(spark: SparkSession, value):
    return spark.sparkContext.broadcast(value)


def parts(spark: SparkSession) -> int:
    """The session's shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
