"""Shared building blocks: completed orders rolled up before any wide join.

Most reports look at order lines of completed orders.  Rolling the lines up to
one row per order first (a partial-then-final hash aggregate on ``order_id``)
shrinks the largest table before it meets ``orders``, and the rollup's hash
partitioning on ``order_id`` is reused by the join that follows.  Reports keyed
by customer aggregate again to one row per customer *before* joining
``customers``, so shared accounts with huge order counts never form a skewed
join key.

"Completed" here means ``status`` exactly equal to ``'completed'``: case and
surrounding blanks matter.  The staging models use a case-folded rule instead
(see ``operators.models``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPLETED = "completed"


def month_label(date_col: Column) -> Column:
    """Calendar month as ``'YYYY-MM'``; null for a null date."""
    return F.date_format(date_col, "yyyy-MM")


def completed_orders(orders: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Orders whose stored status is exactly ``status``."""
    return orders.where(F.col("status") == F.lit(status))


def order_rollup(order_items: DataFrame) -> DataFrame:
    """One row per ``order_id`` found in the lines.

    ``line_count`` counts every line (repeated lines each time),
    ``priced_lines`` the lines with a subtotal, ``revenue`` their exact sum
    (null when no line has a subtotal) and ``units`` the summed quantities.
    """
    return order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count("subtotal").alias("priced_lines"),
        F.sum("subtotal").alias("revenue"),
        F.sum("quantity").alias("units"),
    )


def completed_order_facts(orders: DataFrame, order_items: DataFrame,
                          status: str = COMPLETED) -> DataFrame:
    """One row per completed order that has at least one line.

    Columns: ``order_id, customer_id, order_date, line_count, priced_lines,
    revenue, units``.  Lines of unknown orders drop out.
    """
    done = completed_orders(orders, status).select("order_id", "customer_id", "order_date")
    return done.join(order_rollup(order_items), "order_id")


def completed_lines(orders: DataFrame, order_items: DataFrame,
                    status: str = COMPLETED) -> DataFrame:
    """Order lines of completed orders, every line kept (repeats included)."""
    done = completed_orders(orders, status).select("order_id")
    return order_items.join(done, "order_id", "left_semi")


def buyer_rollup(facts: DataFrame) -> DataFrame:
    """Completed-order facts rolled up to one row per ``customer_id``.

    Columns: ``customer_id, total_orders, revenue, priced_lines, line_count,
    first_order_date, last_order_date``.  A null customer id is its own row.
    """
    return facts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("priced_lines").alias("priced_lines"),
        F.sum("line_count").alias("line_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
