"""Declared schemas of the shop tables and readers for them.

Ids are 64-bit, money is ``decimal(18,2)``, days are ``date`` and text is kept
exactly as received (case, padding and script are data, not noise).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("age", T.IntegerType()),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("cost", MONEY),
    T.StructField("stock", T.IntegerType()),
])

ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("shipping_country", T.StringType()),
])

ORDER_ITEMS_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("subtotal", MONEY),
])

ORDER_UPDATES_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

# Logical table name -> (stored extract name, declared schema).
SHOP_TABLES = {
    "customers": ("shop_customers", CUSTOMERS_SCHEMA),
    "products": ("shop_products", PRODUCTS_SCHEMA),
    "orders": ("shop_orders", ORDERS_SCHEMA),
    "order_items": ("shop_order_items", ORDER_ITEMS_SCHEMA),
}
UPDATES_TABLE = ("order_updates", ORDER_UPDATES_SCHEMA)


@dataclass(frozen=True)
class ShopTables:
    """The four base tables of the shop, as lazy DataFrames."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"customers": self.customers, "products": self.products,
                "orders": self.orders, "order_items": self.order_items}


def table_path(folder: str, stored_name: str) -> str:
    return f"{folder.rstrip('/')}/{stored_name}.parquet"


def read_table(spark: SparkSession, folder: str, logical: str) -> DataFrame:
    """Read one shop table from ``folder`` with its declared schema."""
    stored, schema = SHOP_TABLES[logical]
    return spark.read.schema(schema).parquet(table_path(folder, stored))


def read_shop_tables(spark: SparkSession, folder: str) -> ShopTables:
    """Read the four shop tables stored as Parquet under ``folder``."""
    return ShopTables(**{name: read_table(spark, folder, name) for name in SHOP_TABLES})


def read_catalog_tables(spark: SparkSession, database: str) -> ShopTables:
    """The four shop tables registered in a catalog ``database`` (possibly bucketed)."""
    return ShopTables(**{name: spark.table(f"{database}.{name}") for name in SHOP_TABLES})


def read_order_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the order-status change feed stored as Parquet under ``folder``."""
    stored, schema = UPDATES_TABLE
    return spark.read.schema(schema).parquet(table_path(folder, stored))


def schema_mismatches(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Differences in column names, order or types between two schemas."""
    problems = []
    a = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    d = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if [n for n, _ in a] != [n for n, _ in d]:
        problems.append(f"columns {[n for n, _ in a]} differ from {[n for n, _ in d]}")
    else:
        for (name, at), (_, dt) in zip(a, d):
            if at != dt:
                problems.append(f"column {name} is {at}, declared {dt}")
    return problems
