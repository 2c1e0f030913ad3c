"""When buyers buy again, what they buy next, and how many buyers a span of days had."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.facts import completed_order_facts
from shoplens.sources.tables import ShopTables

AS_OF = dt.date(2024, 12, 31)
#: Buckets of a day's sketch as a power of two: a standard error of 0.8%, so 5% lies six errors away.
SKETCH_BITS = 14


def repurchase_time_by_segment(t: ShopTables, as_of: dt.date = AS_OF) -> DataFrame:
    """Kaplan-Meier estimate of the share of buyers still waiting ``days`` after a purchase day.

    Every purchase day starts a wait until the next one; the last wait is still
    unfinished at ``as_of`` and counts as waiting for as long as it has lasted.
    One row per segment and length at which a wait ended.
    """
    purchases = (completed_order_facts(t.orders, t.order_items).where(F.col("order_date") <= F.lit(as_of))
                 .select("customer_id", "order_date").distinct())
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    waits = purchases.select("customer_id", "order_date", following.alias("_next"))
    # Waits are counted per customer first, so an account with very many purchase days is joined once a length.
    lengths = (waits.groupBy("customer_id", F.datediff(F.coalesce("_next", F.lit(as_of)), "order_date").alias("days"))
               .agg(F.count(F.lit(1)).alias("waits"), F.count("_next").alias("ended"))
               .join(t.customers.select("customer_id", "segment"), "customer_id")
               .groupBy("segment", "days").agg(F.sum("waits").alias("waits"), F.sum("ended").alias("bought")))
    # At most one row per segment and day from here on.
    longest_first = Window.partitionBy("segment").orderBy(F.desc("days"))
    shortest_first = Window.partitionBy("segment").orderBy("days")
    at_risk = lengths.withColumn("waiting", F.sum("waits").over(longest_first)).where("bought > 0")
    return at_risk.select(
        "segment", "days", "waiting", "bought",
        F.product(1 - F.col("bought") / F.col("waiting")).over(shortest_first).alias("still_waiting"))


def next_purchase_patterns(t: ShopTables, min_support: float = 0.02) -> DataFrame:
    """Product sequences over successive purchase days that at least ``min_support`` of buyers follow.

    Mined by prefix-projected growth, which extends only frequent sequences.
    A pattern without its last set is frequent too, so its count, needed for
    the confidence, is always among the mined ones.
    """
    buyers = t.orders.where((F.col("status") == "completed") & F.col("customer_id").isNotNull()
                            & F.col("order_date").isNotNull())
    days = (t.order_items.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
            .join(buyers.select("order_id", "customer_id", "order_date"), "order_id")
            .groupBy("customer_id", "order_date").agg(F.array_sort(F.collect_set("product_id")).alias("bought")))
    histories = (days.groupBy("customer_id")
                 .agg(F.array_sort(F.collect_list(F.struct("order_date", "bought"))).alias("h"))
                 .select(F.col("h.bought").alias("sequence")).checkpoint(eager=True))
    total = histories.count()
    empty = "pattern array<array<bigint>>, buyers bigint, support double, confidence double"
    if not total:
        return t.orders.sparkSession.createDataFrame([], empty)
    least = max(1, ceil(Fraction(str(min_support)) * total))
    # Half a buyer below the whole threshold, so that rounding can't lose a pattern.
    mined = (PrefixSpan(minSupport=(least - 0.5) / total, maxPatternLength=2**31 - 1)
             .findFrequentSequentialPatterns(histories)
             .select(F.transform("sequence", lambda bought: F.array_sort(bought)).alias("pattern"), F.col("freq").alias("buyers"))
             .checkpoint(eager=True))
    shorter = mined.select(F.col("pattern").alias("_start"), F.col("buyers").alias("_followed"))
    return (mined.where(F.size("pattern") > 1)
            .withColumn("_start", F.expr("slice(pattern, 1, size(pattern) - 1)")).join(shorter, "_start")
            .select("pattern", "buyers", (F.col("buyers") / F.lit(float(total))).alias("support"),
                    (F.col("buyers") / F.col("_followed")).alias("confidence")))


def buyer_sketches(t: ShopTables) -> DataFrame:
    """Mergeable sketches of the distinct buyers of completed orders, for days and for runs of days.

    ``level`` 0 holds one sketch a day and level k one for every 2**k days; ``block`` is the
    day number since 1970 divided by 2**k.  Every level is merged from the days.
    """
    daily = (completed_order_facts(t.orders, t.order_items)
             .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
             .groupBy(F.unix_date("order_date").cast("long").alias("day"))
             .agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch")))
    # A span of n days needs blocks of up to n days; ten levels reach almost three years.
    return (daily.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(10))))
            .groupBy("level", F.expr("shiftright(day, level)").alias("block"))
            .agg(F.hll_union_agg("sketch").alias("sketch")))


def buyers_in_spans(sketches: DataFrame, spans: DataFrame) -> DataFrame:
    """Approximate distinct buyers for each (span_end, span_days) from the stored ``sketches`` alone.

    A span is put together from the largest blocks that fit into it, about two per
    level, instead of one sketch a day.
    """
    blocks = spans.withColumns({
        "_to": F.unix_date("span_end").cast("long") + 1, "_from": F.unix_date("span_end") + 1 - F.col("span_days"),
    }).withColumn("_b", F.explode(F.expr("""
        filter(flatten(transform(sequence(0, 10), k -> transform(
            -- Below the top level only blocks without a partner inside the span are taken.
            CASE WHEN shiftright(_from + shiftleft(1L, k) - 1, k) >= shiftright(_to, k) THEN array()
                 WHEN k = 10 THEN sequence(shiftright(_from + shiftleft(1L, k) - 1, k), shiftright(_to, k) - 1)
                 ELSE array(if(shiftright(_from + shiftleft(1L, k) - 1, k) % 2 <> 0,
                               shiftright(_from + shiftleft(1L, k) - 1, k), NULL),
                            if(shiftright(_to, k) % 2 <> 0, shiftright(_to, k) - 1, NULL)) END,
            b -> struct(k AS level, b AS block)))), x -> x.block IS NOT NULL)""")))
    merged = (blocks.select("span_end", "span_days", "_b.*").join(sketches, ["level", "block"])
              .groupBy("span_end", "span_days").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n")))
    return (spans.join(merged, ["span_end", "span_days"], "left")
            .select("span_end", "span_days", F.coalesce("n", F.lit(0)).cast("bigint").alias("approx_buyers")))


def daily_spans(spark: SparkSession, first: dt.date, last: dt.date, lengths: tuple[int, ...]) -> DataFrame:
    """One span of each length ending on every day from ``first`` to ``last``."""
    return (spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("span_end"))
            .withColumn("span_days", F.explode(F.array(*map(F.lit, lengths)))))
