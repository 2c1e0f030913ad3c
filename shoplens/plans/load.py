"""Loading the raw extracts and exporting the shop tables.

Loading checks every extract's columns and types against the declared
schema before any base table is touched, then replaces each table whole.
Nothing is cleaned on the way in: repeated lines, nulls, odd spellings and
dangling ids are data, and the quality jobs report on them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.sinks import publish_table, read_csv, replace_parquet, write_csv
from shoplens.sources.tables import SHOP_TABLES, schema_mismatches, table_path


class SchemaMismatch(ValueError):
    """An extract's columns or types differ from the declared schema."""


def _read_extract(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


# Join key each base table is bucketed on when loaded into a catalog.  Orders
# and their lines share ``order_id``, so the line rollup and the order join
# line up bucket by bucket; the catalog is small and stays unbucketed.
BUCKET_KEYS = {"customers": "customer_id", "orders": "order_id", "order_items": "order_id"}


def load_shop_tables(spark: SparkSession, source_dir: str, target_dir: str,
                     fmt: str = "parquet", database: str | None = None,
                     buckets: int = 0) -> DataFrame:
    """Replace the four base tables under ``target_dir`` with the extracts in ``source_dir``.

    Parquet extracts must carry the declared column names and types; CSV
    extracts must carry the declared header and are parsed with the declared
    schema, failing on any malformed value.  All extracts are checked before
    the first table is replaced.  With ``database`` each table is also
    registered in the catalog as ``<database>.<table>`` over its files, and
    with ``buckets`` the large tables are bucketed on their join keys (see
    ``BUCKET_KEYS``), which lets every report join lines, orders and
    customers without shuffling them.  Returns ``(table_name, rows_read,
    rows_loaded)`` per table.
    """
    extracts = {}
    problems = []
    for logical, (stored, schema) in SHOP_TABLES.items():
        path = table_path(source_dir, stored) if fmt == "parquet" else os.path.join(source_dir, stored)
        raw = _read_extract(spark, path, fmt)
        if fmt == "parquet":
            issues = schema_mismatches(raw.schema, schema)
            data = spark.read.schema(schema).parquet(path)
        else:
            issues = ([] if raw.columns == schema.names
                      else [f"header {raw.columns} differs from {schema.names}"])
            data = read_csv(spark, path, schema)
        problems += [f"{stored}: {p}" for p in issues]
        extracts[logical] = data
    if problems:
        raise SchemaMismatch("; ".join(problems))
    counts = []
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for logical, data in extracts.items():
        rows_read = data.count()
        path = os.path.join(target_dir, logical)
        loaded = (publish_table(data, f"{database}.{logical}", path,
                                bucket_by=BUCKET_KEYS.get(logical), buckets=buckets)
                  if database else replace_parquet(data, path))
        counts.append((logical, rows_read, loaded.count()))
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_loaded bigint")


def multiset_fingerprint(df: DataFrame) -> tuple:
    """Row count and the sum of 64-bit row hashes: equal for equal multisets.

    Order-independent and computed in one scan with no shuffle, so checking
    a large export costs two reads rather than a full comparison.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(row_hash).alias("h")).first()
    return r["n"], r["h"]


def export_shop_csv(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
                    verify: bool = True) -> DataFrame:
    """Write each table as a folder of headered CSV files under ``out_dir``.

    With ``verify`` the folder is read back with the table's schema and its
    multiset fingerprint compared with the source's; a difference fails the
    job.  Returns ``(table_name, rows_written)`` per table.
    """
    written = []
    for name, df in tables.items():
        path = os.path.join(out_dir, name)
        write_csv(df, path)
        back = read_csv(spark, path, df.schema)
        source_print = multiset_fingerprint(df)
        if verify and multiset_fingerprint(back) != source_print:
            raise ValueError(f"CSV read-back of {name} differs from the source")
        written.append((name, source_print[0]))
    return spark.createDataFrame(written, "table_name string, rows_written bigint")


def stored_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four shop tables of ``folder`` under their stored names."""
    return {stored: spark.read.schema(schema).parquet(table_path(folder, stored))
            for stored, schema in SHOP_TABLES.values()}


