"""The ten business reports over completed sales.

Every report keeps orders whose status is exactly ``'completed'`` and uses
inner joins, so lines of unknown orders, products or customers drop out.
Repeated lines count each time.

``avg_order_value`` / ``avg_item_value`` are *line* means (mean non-null line
subtotal), not means of order totals; the name is kept because downstream
dashboards and models use it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.money import (growth_pct, mean_half_up, money,
                                      pct_half_up)
from shoplens.operators.facts import (buyer_rollup, completed_lines,
                                      completed_order_facts, month_label)
from shoplens.sources.tables import ShopTables

AS_OF = dt.date(2024, 12, 31)
CHURN_DAYS = 180


def sales_overview(t: ShopTables) -> DataFrame:
    """One row: revenue, orders, buyers and mean line value of completed sales.

    With no completed lines the row still exists, with null amounts and zero
    counts (a global aggregate always yields one row).
    """
    f = completed_order_facts(t.orders, t.order_items)
    return f.agg(
        money(F.sum("revenue")).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.countDistinct("customer_id").alias("unique_customers"),
        mean_half_up(F.sum("revenue"), F.sum("priced_lines")).alias("avg_item_value"),
    )


def category_lines(t: ShopTables) -> DataFrame:
    """Completed lines with their product's catalog columns.

    The catalog is bounded in size (it grows with the assortment, not with
    sales), so Spark's size-checked broadcast join applies and the hot
    product that sits on a tenth of all lines causes no skewed shuffle.
    """
    products = t.products.select("product_id", "category", "price", "cost", "name")
    return completed_lines(t.orders, t.order_items).join(products, "product_id")


def category_order_rollup(t: ShopTables) -> DataFrame:
    """Completed lines rolled up to one row per (category, order).

    The rollup keeps the hash partitioning on ``order_id`` from the join, so
    counting distinct orders per category costs no extra shuffle of lines.
    """
    return category_lines(t).groupBy("category", "order_id").agg(
        F.sum("quantity").alias("units"),
        F.sum("subtotal").alias("revenue"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_lines"),
    )


def category_sales(t: ShopTables) -> DataFrame:
    """Per category: orders, units, revenue, mean catalog price and revenue share.

    ``avg_price`` averages the catalog price once per sold line (weighted by
    lines, not units).  ``revenue_pct`` is the share of all categories'
    revenue, to 1 place.  Revenue descending.
    """
    per_cat = category_order_rollup(t).groupBy("category").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("units").alias("units_sold"),
        F.sum("revenue").alias("revenue_raw"),
        mean_half_up(F.sum("price_sum"), F.sum("price_lines")).alias("avg_price"),
    )
    everything = Window.partitionBy()
    return (per_cat
            .withColumn("revenue_pct",
                        pct_half_up(F.col("revenue_raw"),
                                    F.sum("revenue_raw").over(everything)))
            .select("category", "total_orders", "units_sold",
                    money(F.col("revenue_raw")).alias("revenue"),
                    "avg_price", "revenue_pct")
            .orderBy(F.desc_nulls_first("revenue"), F.asc_nulls_first("category")))


def _with_previous(df: DataFrame, value: str, order_col: str, partition: list[str] | None = None,
                   prev_name: str = "prev_month_revenue",
                   growth_name: str = "mom_growth_pct") -> DataFrame:
    w = Window.partitionBy(*(partition or [])).orderBy(F.asc_nulls_last(order_col))
    return (df.withColumn(prev_name, F.lag(value).over(w))
              .withColumn(growth_name, growth_pct(F.col(value), F.col(prev_name))))


def monthly_sales_trend(t: ShopTables) -> DataFrame:
    """Completed revenue and orders per month, with the previous row's revenue.

    Months without completed lines are skipped, not filled, so "previous" is
    the previous row.  Orders without a date form one null month, last.
    """
    f = completed_order_facts(t.orders, t.order_items)
    monthly = f.groupBy(month_label(F.col("order_date")).alias("month")).agg(
        money(F.sum("revenue")).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
    )
    return (_with_previous(monthly, "revenue", "month")
            .select("month", "revenue", "orders", "prev_month_revenue", "mom_growth_pct")
            .orderBy(F.asc_nulls_last("month")))


def customer_spend(t: ShopTables) -> DataFrame:
    """Completed-sales figures per known customer, joined to their profile.

    Orders are rolled up per customer first, so the join with ``customers``
    is one row to one row whatever the skew of orders across accounts.
    """
    per_buyer = buyer_rollup(completed_order_facts(t.orders, t.order_items))
    return per_buyer.join(t.customers, "customer_id")


def top_customers(t: ShopTables, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest completed spend.

    A null total ranks above all others; ties go to the smaller id.
    """
    c = customer_spend(t).select(
        "customer_id", "name", "segment", "country", "total_orders",
        money(F.col("revenue")).alias("total_spent"),
        mean_half_up(F.col("revenue"), F.col("priced_lines")).alias("avg_order_value"),
        F.col("first_order_date").alias("first_order"),
        F.col("last_order_date").alias("last_order"),
    )
    return c.orderBy(F.desc_nulls_first("total_spent"), F.asc("customer_id")).limit(n)


def product_profitability(t: ShopTables) -> DataFrame:
    """Per product sold: catalog price, cost, unit profit, margin and total profit.

    Figures use the catalog price and cost; charged prices play no part.
    Lines are summed per product before the catalog join.  A zero price
    gives a null margin, a null cost null profit figures.
    """
    units = (completed_lines(t.orders, t.order_items)
             .groupBy("product_id").agg(F.sum("quantity").alias("units_sold")))
    p = t.products.select("product_id", "name", "category", "price", "cost")
    gross = (F.col("price") - F.col("cost"))
    return (units.join(p, "product_id")
            .select("product_id", "name", "category",
                    F.col("price").alias("selling_price"), "cost",
                    gross.cast("decimal(18,2)").alias("gross_profit"),
                    pct_half_up(gross, F.col("price")).alias("margin_pct"),
                    "units_sold",
                    (F.col("units_sold") * gross).cast("decimal(18,2)").alias("total_profit"))
            .orderBy(F.desc_nulls_first("total_profit"), F.asc("product_id")))


def customer_churn_status(t: ShopTables, as_of: dt.date = AS_OF,
                          days: int = CHURN_DAYS) -> DataFrame:
    """Per buyer: last order, totals, days silent before ``as_of`` and status.

    ``Churned`` is strictly more than ``days`` days of silence; day ``days``
    and unknown dates are ``Active``.  Later orders give negative days.
    """
    silent = F.datediff(F.lit(as_of), F.col("last_order_date"))
    return (customer_spend(t)
            .select("customer_id", "name", "segment", "country", "last_order_date",
                    "total_orders", money(F.col("revenue")).alias("total_spent"),
                    silent.alias("days_since_order"))
            .withColumn("churn_status",
                        F.when(F.col("days_since_order") > days, F.lit("Churned"))
                         .otherwise(F.lit("Active")))
            .orderBy(F.desc_nulls_first("days_since_order"), F.asc("customer_id")))


def repeat_vs_one_time(t: ShopTables) -> DataFrame:
    """Buyers with more than one completed order against one-time buyers.

    Customers are not looked up: unknown ids are buyers, and all orders with a
    null customer id form one buyer.
    """
    per_buyer = buyer_rollup(completed_order_facts(t.orders, t.order_items)).select(
        F.when(F.col("total_orders") > 1, F.lit("Repeat"))
         .otherwise(F.lit("One-Time")).alias("customer_type"),
        money(F.col("revenue")).alias("total_spent"))
    return (per_buyer.groupBy("customer_type").agg(
                F.count(F.lit(1)).alias("customer_count"),
                mean_half_up(F.sum("total_spent"), F.count("total_spent")).alias("avg_spending"))
            .orderBy("customer_type"))


def country_sales(t: ShopTables) -> DataFrame:
    """Completed orders and revenue per customer home country, revenue descending."""
    return (customer_spend(t).groupBy("country").agg(
                F.sum("total_orders").alias("total_orders"),
                money(F.sum("revenue")).alias("total_revenue"))
            .orderBy(F.desc_nulls_first("total_revenue"), F.asc_nulls_first("country")))


def segment_sales(t: ShopTables) -> DataFrame:
    """Per segment: buyers, orders, revenue, mean line value and revenue per buyer."""
    return (customer_spend(t).groupBy("segment").agg(
                F.count(F.lit(1)).alias("customers"),
                F.sum("total_orders").alias("total_orders"),
                F.sum("revenue").alias("revenue_raw"),
                mean_half_up(F.sum("revenue"), F.sum("priced_lines")).alias("avg_order_value"))
            .select("segment", "customers", "total_orders",
                    money(F.col("revenue_raw")).alias("total_revenue"), "avg_order_value",
                    mean_half_up(F.col("revenue_raw"), F.col("customers")).alias("revenue_per_customer"))
            .orderBy(F.desc_nulls_first("total_revenue"), F.asc_nulls_first("segment")))


def quarterly_segment_sales(t: ShopTables) -> DataFrame:
    """Completed orders, revenue and mean line value per year, quarter and segment.

    Orders are first summed per (customer, year, quarter), so the join with
    ``customers`` never sees one row per order of a shared account.
    """
    f = completed_order_facts(t.orders, t.order_items)
    per_cq = f.groupBy("customer_id",
                       F.year("order_date").alias("year"),
                       F.quarter("order_date").alias("quarter")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("priced_lines").alias("priced_lines"))
    joined = per_cq.join(t.customers.select("customer_id", "segment"), "customer_id")
    return (joined.groupBy("year", "quarter", "segment").agg(
                F.sum("orders").alias("orders"),
                money(F.sum("revenue")).alias("revenue"),
                mean_half_up(F.sum("revenue"), F.sum("priced_lines")).alias("avg_order_value"))
            .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("quarter"),
                     F.desc_nulls_first("revenue"), F.asc_nulls_first("segment")))
