"""Staging models and the monthly revenue mart.

The models differ from the business reports on purpose:

* status is compared after lower-casing only, so ``'Completed'`` counts while
  ``' completed'`` (leading blank) does not;
* outer joins keep orders without lines and customers without orders, so a
  customer who never bought has 0 orders, null spend and is not churned.

The mart is computed from the order staging model alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.money import growth_pct, money
from shoplens.operators.facts import month_label, order_rollup
from shoplens.sources.tables import ShopTables

AS_OF = dt.date(2024, 12, 31)
CHURN_DAYS = 180


def stg_orders(t: ShopTables) -> DataFrame:
    """Every order, any status, with lower-cased status, line count and total.

    ``item_count`` is 0 and ``order_total`` null for an order without lines;
    lines of unknown orders are ignored.
    """
    lines = order_rollup(t.order_items).select("order_id", "line_count", "revenue")
    return (t.orders.join(lines, "order_id", "left")
            .select("order_id", "customer_id", "order_date",
                    F.lower("status").alias("status"), "shipping_country",
                    F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("item_count"),
                    money(F.col("revenue")).alias("order_total")))


def stg_customers(t: ShopTables, as_of: dt.date = AS_OF, days: int = CHURN_DAYS) -> DataFrame:
    """Every customer with totals over their case-folded completed orders.

    Orders without lines still count as orders and still move the last
    order date.  ``is_churned`` is true only for more than ``days`` days of
    silence before ``as_of``; no orders means not churned.
    """
    done = (t.orders.where(F.lower("status") == F.lit("completed"))
            .select("order_id", "customer_id", "order_date"))
    lines = order_rollup(t.order_items).select("order_id", "revenue")
    per_customer = (done.join(lines, "order_id", "left")
                    .groupBy("customer_id").agg(
                        F.count(F.lit(1)).alias("total_orders"),
                        F.sum("revenue").alias("revenue"),
                        F.min("order_date").alias("first_order_date"),
                        F.max("order_date").alias("last_order_date")))
    silent = F.datediff(F.lit(as_of), F.col("last_order_date"))
    return (t.customers.join(per_customer, "customer_id", "left")
            .select("customer_id", "name", "email", "country", "segment", "age", "signup_date",
                    F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
                    money(F.col("revenue")).alias("total_spent"),
                    "first_order_date", "last_order_date",
                    silent.alias("days_since_last_order"),
                    F.coalesce(silent > days, F.lit(False)).alias("is_churned")))


def mart_revenue_summary(staged_orders: DataFrame) -> DataFrame:
    """Monthly revenue mart over the order staging model.

    Keeps orders whose lower-cased status is ``'completed'``, including
    orders without lines.  Null dates form one row with a null month, last.
    Previous revenue is the previous row's (missing months are not filled).
    """
    monthly = (staged_orders.where(F.col("status") == F.lit("completed"))
               .groupBy(month_label(F.col("order_date")).alias("month"))
               .agg(F.count(F.lit(1)).alias("total_orders"),
                    F.countDistinct("customer_id").alias("unique_customers"),
                    money(F.sum("order_total")).alias("revenue")))
    w = Window.orderBy(F.asc_nulls_last("month"))
    return (monthly.withColumn("prev_month_revenue", F.lag("revenue").over(w))
            .withColumn("mom_growth_pct", growth_pct(F.col("revenue"), F.col("prev_month_revenue")))
            .orderBy(F.asc_nulls_last("month")))
