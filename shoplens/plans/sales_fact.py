"""The wide sales table: one row per order line with its order, customer and product attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.facts import month_label
from shoplens.sources.tables import ShopTables


def sales_fact(t: ShopTables) -> DataFrame:
    """Every distinct order line, whatever its order's status, with the attributes that reports join for.

    Attributes of unknown orders, customers and products are null.  Customers are
    joined to orders, not to lines, so an account with very many orders is
    matched once an order.  Copies of a line share its order id, so one shuffle by order
    serves both their removal and the join.  Rows are then dealt by month in pieces of the
    advised size, before the bounded catalog widens them.
    """
    customers = t.customers.select("customer_id", F.col("country").alias("customer_country"), "segment")
    orders = (t.orders.join(customers, "customer_id", "left")
              .select("order_id", "customer_id", "order_date", month_label(F.col("order_date")).alias("order_month"),
                      F.lower("status").alias("status"), "shipping_country", "customer_country", "segment"))
    products = t.products.select("product_id", "category", F.col("price").alias("list_price"),
                                 F.col("cost").alias("unit_cost"))
    lines = t.order_items.repartition("order_id").dropDuplicates(["order_id", "item_id"])
    return (lines.join(orders, "order_id", "left").hint("rebalance", "order_month")
            .join(F.broadcast(products), "product_id", "left")
            .select("item_id", "order_id", "customer_id", "product_id", "order_date", "order_month", "status",
                    "shipping_country", "customer_country", "segment", "category", "quantity", "unit_price",
                    "list_price", "unit_cost", "subtotal"))


def build_sales_fact(t: ShopTables, path: str) -> DataFrame:
    """Replace the table at ``path``, one folder per order month, and return it read back.

    As the rows come dealt by month, a month is a few large files and a busy month no single task.
    """
    fact = sales_fact(t)
    fact.write.mode("overwrite").partitionBy("order_month").parquet(path)
    return read_sales_fact(t.orders.sparkSession, path, fact.schema)


def read_sales_fact(spark: SparkSession, path: str, schema) -> DataFrame:
    """The stored table with its columns in order; a filter on ``order_month`` reads only those months."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)
