"""Readers and writers beyond Parquet: CSV, catalog tables, views and JDBC.

Every publish replaces its target whole, so rerunning a job leaves exactly
one copy of each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def replace_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the Parquet table at ``path``, replacing it; return it read back.

    The read-back is a fresh scan of the stored files, so later steps read
    the published snapshot instead of recomputing the lineage.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def input_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Path, length and modification time of every file below ``paths``; contents are not read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
            .select("path", "length", "modificationTime"))


def input_version(spark: SparkSession, *paths: str) -> tuple[int, int]:
    """A value that changes when files below ``paths`` are added, removed or replaced."""
    return tuple(input_files(spark, *paths).agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table that a finished job left at ``path``, or None."""
    done = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    if not done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done):
        return None
    return spark.read.parquet(path)


def finished_versions(spark: SparkSession, root: str, prefix: str = "version-") -> list[int]:
    """Ascending numbers of the tables ``<root>/<prefix><number>`` whose write has finished."""
    done = spark._jvm.org.apache.hadoop.fs.Path(root, f"{prefix}*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    return sorted(int(status.getPath().getParent().getName()[len(prefix):]) for status in found or [])


def write_version(df: DataFrame, root: str) -> DataFrame:
    """Store ``df`` as the next version of the table at ``root``; return it read back.

    Readers see the new version only once it is complete, so a failed write
    leaves the table as it was.  Earlier versions stay for running readers;
    remove them when none needs them.
    """
    number = max(finished_versions(df.sparkSession, root), default=0) + 1
    return replace_parquet(df, f"{root}/version-{number}")


def read_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of the table at ``root``."""
    return spark.read.parquet(f"{root}/version-{finished_versions(spark, root)[-1]}")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model that is recomputed whenever it is read (a temporary view)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_table(df: DataFrame, name: str, path: str | None = None,
                  bucket_by: str | None = None, buckets: int = 0) -> DataFrame:
    """Store a model as a catalog table, fully rebuilt on each run.

    With ``path`` the table's files live there (an external table in a shared
    folder); otherwise in the session's warehouse.  With ``bucket_by`` the
    rows are hash-bucketed and sorted on that column, so later joins and
    aggregations on it read the buckets in place instead of shuffling.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    if bucket_by and buckets > 0:
        writer = writer.bucketBy(buckets, bucket_by).sortBy(bucket_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of headered CSV files, replacing earlier output.

    Nulls become empty fields while empty strings are quoted, so the two stay
    apart; fields with commas, quotes or line breaks are quoted, with inner
    quotes doubled; blanks at the edges are kept; dates are ``yyyy-MM-dd``
    and money keeps its two decimals.
    """
    (df.write.mode("overwrite")
       .option("header", True)
       .option("emptyValue", '""')
       .option("quoteAll", False)
       .option("escapeQuotes", True)
       .option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("dateFormat", "yyyy-MM-dd")
       .option("encoding", "UTF-8")
       .csv(path))


# The parser reports an unquoted empty field as this token, which no text
# value holds, so nulls (empty fields) and empty strings ("") stay apart.
_NULL_TOKEN = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headered CSV folder with a declared schema, failing on malformed rows.

    An empty field is null and a quoted empty field is the empty string, the
    convention ``write_csv`` follows.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", _NULL_TOKEN)
            .option("escape", '"')
            .option("emptyValue", "")
            .option("dateFormat", "yyyy-MM-dd")
            .option("encoding", "UTF-8")
            .csv(path))


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_size: int = 10000) -> None:
    """Replace ``table`` in a relational database with the rows of ``df``.

    The earlier table is dropped and recreated from the DataFrame's schema,
    so a rerun leaves exactly one copy of each row.  Writes run in parallel,
    one connection per partition.
    """
    (df.write.mode("overwrite")
       .option("batchsize", batch_size)
       .option("truncate", False)
       .jdbc(url, table, properties=properties or {}))


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, partition_column: str,
              lower_bound: int, upper_bound: int, num_partitions: int,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table (or a ``(SELECT ...) alias`` subquery) in parallel slices.

    Slices split ``partition_column`` between the bounds; the first and last
    slices are open-ended and the first also takes nulls, so every row is
    read exactly once whatever the bounds.
    """
    return spark.read.jdbc(url, table_or_query, column=partition_column,
                           lowerBound=lower_bound, upperBound=upper_bound,
                           numPartitions=num_partitions, properties=properties or {})
