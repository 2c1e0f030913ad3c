"""Which status every order had at any moment, and what orders were worth by status.

The change feed names single events.  Folded into periods, it answers what an
order's status was on a given day, which the latest status alone can't.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.money import money
from shoplens.operators.facts import month_label, order_rollup
from shoplens.plans.status_merge import latest_events
from shoplens.sources.tables import ShopTables

MONTHS = (dt.date(2023, 1, 1), dt.date(2024, 12, 1))


def status_periods(updates: DataFrame) -> DataFrame:
    """One row per order and period of unchanged status, open at the end.

    Statuses are trimmed and lower-cased, null ones ignored.  Events take their
    place by ``updated_at`` however late they arrive, and of several statuses at
    one instant the last in alphabetical order counts.  A late event can cut an
    earlier period in two, so periods always come from all of an order's events.
    """
    at_once = (updates.withColumn("status", F.lower(F.trim("status"))).where("status IS NOT NULL")
               .groupBy("order_id", F.col("updated_at").alias("valid_from")).agg(F.max("status").alias("status")))
    by_time = Window.partitionBy("order_id").orderBy("valid_from")
    changes = (at_once.withColumn("_before", F.lag("status").over(by_time))
               .where(~F.col("status").eqNullSafe(F.col("_before"))))
    return changes.select("order_id", "status", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"))


def _months_since(start: dt.date, day: Column) -> Column:
    return (F.year(day) - start.year) * 12 + F.month(day) - start.month


def month_end_status_revenue(t: ShopTables, periods: DataFrame,
                             months: tuple[dt.date, dt.date] = MONTHS) -> DataFrame:
    """Orders to date and their value by the status that each had at every month end.

    ``periods`` is the result of ``status_periods``.  An order enters in the month of
    its date and moves only in months in which a period starts, so each order is
    written as a few entries and exits instead of once a month; the entries and
    exits summed per month and status are then added up over the months.
    An order before its first period has the null status, one without any period keeps its
    stored status.
    """
    start, last = months[0], (months[1].year - months[0].year) * 12 + months[1].month - months[0].month
    orders = (t.orders.where(F.col("order_date").isNotNull())
              .withColumn("_enters", F.greatest(_months_since(start, F.col("order_date")), F.lit(0)))
              .where(F.col("_enters") <= last)
              .join(order_rollup(t.order_items).select("order_id", "revenue"), "order_id", "left")
              .select("order_id", "_enters", F.coalesce("revenue", F.lit(0)).alias("_value"),
                      F.lower(F.trim("status")).alias("_stored")))
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("valid_from") / 86_400_000_000).cast("int"))
    starts = periods.select("order_id", "status", "valid_from", _months_since(start, utc_day).alias("_from"))
    first = Window.partitionBy("order_id").orderBy("valid_from")
    known = orders.join(starts, "order_id", "left").withColumn("_n", F.row_number().over(first))
    # The first row of an order with periods also stands for the time before them.
    steps = (known.withColumn("_step", F.explode(F.when(F.col("valid_from").isNull(), F.array(
                 F.struct(F.col("_enters").alias("month"), F.col("_stored").alias("status"), F.lit(1).alias("rank"))))
             .otherwise(F.filter(F.array(
                 F.struct(F.col("_enters").alias("month"), F.lit(None).cast("string").alias("status"),
                          F.when(F.col("_n") == 1, 0).alias("rank")),
                 F.struct(F.greatest("_enters", "_from").alias("month"), F.col("status"), F.lit(1).alias("rank"))),
                 lambda s: s["rank"].isNotNull()))))
             .select("order_id", "_value", "valid_from", "_step.*"))
    in_turn = Window.partitionBy("order_id").orderBy("month", "rank", "valid_from")
    held = (steps.withColumn("until", F.lead("month").over(in_turn))
            .where((F.col("until").isNull() | (F.col("until") > F.col("month"))) & (F.col("month") <= last)))
    moves = (held.select("status", F.col("_value").alias("value"), F.explode(F.array(
                 F.struct(F.col("month"), F.lit(1).alias("sign")),
                 F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign")))).alias("move"))
             .where(F.col("move.month") <= last)
             .groupBy("status", "move.month")
             .agg(F.sum("move.sign").alias("orders"), F.sum(F.col("value") * F.col("move.sign")).alias("value")))
    # At most one row per status and month: spread over the months that follow and add up.
    return (moves.withColumn("month", F.explode(F.sequence("month", F.lit(last))))
            .groupBy(F.last_day(F.add_months(F.lit(start), F.col("month"))).alias("month_end"), "status")
            .agg(F.sum("orders").alias("orders"), money(F.sum("value")).alias("value"))
            .where("orders > 0"))


def revenue_restatement_monthly(t: ShopTables, updates: DataFrame) -> DataFrame:
    """Per month: revenue as booked, and after the latest statuses of the change feed.

    An order counts under a status that equals ``'completed'`` after lower-casing; lines
    are summed once per order before the join.  Orders without a date form the null month.
    """
    booked = F.coalesce(F.lower("status") == "completed", F.lit(False))
    restated = F.coalesce(F.lower(F.coalesce("_new_status", "status")) == "completed", F.lit(False))
    counted = (t.orders.join(latest_events(updates), "order_id", "left")
               .select("order_id", month_label(F.col("order_date")).alias("month"),
                       booked.alias("_booked"), restated.alias("_restated"))
               .where("_booked OR _restated")
               .join(order_rollup(t.order_items).select("order_id", "revenue"), "order_id", "left"))

    def revenue(counts: str) -> Column:
        return money(F.coalesce(F.sum(F.when(F.col(counts), F.col("revenue"))), F.lit(0)))

    return (counted.groupBy("month").agg(
                revenue("_booked").alias("booked_revenue"), revenue("_restated").alias("restated_revenue"),
                F.count(F.when(F.expr("_booked AND NOT _restated"), 1)).alias("orders_lost"),
                F.count(F.when(F.expr("_restated AND NOT _booked"), 1)).alias("orders_gained"))
            .select("month", "booked_revenue", "restated_revenue",
                    money(F.col("restated_revenue") - F.col("booked_revenue")).alias("revenue_change"),
                    "orders_lost", "orders_gained"))
