"""Load rules, quarantines, deduplication and data profiles.

Each quarantine returns the failing rows with the names of every rule they
break, in a fixed rule order, and the passing rows for the clean table.
Existence checks reduce a repeating key to its distinct values before the
lookup (customer ids of orders, order ids of lines), so a shared account is
looked up once; the orders then meet only the dangling ids.  Lines are
checked against the bounded catalog by broadcast, so the hot product causes
no skewed shuffle, and against orders on ``order_id``, which repeats only a
few times per order.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.money import mean_half_up, money
from shoplens.sources.tables import ShopTables

VALID_STATUSES = ["completed", "returned", "cancelled"]
#: Parts into which the orders of one customer id, or of none, are spread for the customer check.
CUSTOMER_PARTS = 32


def _reasons(rules: list[tuple[str, Column]]) -> Column:
    """Names of the rules whose condition holds, in the order given."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def _known(ids: DataFrame, column: str, flag: str, unique: bool = False) -> DataFrame:
    """Non-null values of ``column`` with a marker, for existence checks by left join.

    ``unique`` skips the deduplication (and its shuffle) for the id columns
    that hold each value at most once: customer, product and order ids of
    their own tables.
    """
    keys = ids.select(F.col(column)).where(F.col(column).isNotNull())
    return (keys if unique else keys.distinct()).withColumn(flag, F.lit(True))


def order_items_quarantine(t: ShopTables, store: Callable[[DataFrame], DataFrame] = lambda checked: checked
                           ) -> tuple[DataFrame, DataFrame]:
    """Split order lines into clean lines (one per item id) and quarantined ones.

    Rules, in order: ``repeated`` (the item id occurs more than once),
    ``unknown_order``, ``null_product``, ``unknown_product``, ``bad_quantity``
    (null or not above 0), ``null_subtotal``, ``subtotal_mismatch`` (subtotal
    differs from quantity x unit price).  A price below the list price is a
    discount, not a fault.  Repeated item ids always carry identical rows, so
    one row per item id represents them all.  ``store`` may write the checked
    rows and return them read back, so that both results share one computation.
    """
    # Copies of an item id are identical rows, so they share their order id:
    # grouping by (order_id, item_id) right after the join on order_id reuses
    # that join's partitioning, and the lines are shuffled once.
    checked = (t.order_items
               .join(_known(t.orders, "order_id", "_order_known", unique=True), "order_id", "left")
               .groupBy("order_id", "item_id").agg(
                   F.count(F.lit(1)).alias("copies"),
                   F.first("_order_known").alias("_order_known"),
                   *[F.first(c).alias(c) for c in ("product_id", "quantity", "unit_price", "subtotal")])
               .join(F.broadcast(_known(t.products, "product_id", "_product_known", unique=True)),
                     "product_id", "left"))
    reasons = _reasons([
        ("repeated", F.col("copies") > 1),
        ("unknown_order", F.col("_order_known").isNull()),
        ("null_product", F.col("product_id").isNull()),
        ("unknown_product", F.col("product_id").isNotNull() & F.col("_product_known").isNull()),
        ("bad_quantity", F.col("quantity").isNull() | (F.col("quantity") <= 0)),
        ("null_subtotal", F.col("subtotal").isNull()),
        ("subtotal_mismatch", F.col("subtotal").isNotNull() & F.col("quantity").isNotNull()
         & (F.col("subtotal") != F.col("quantity") * F.col("unit_price"))),
    ])
    flagged = store(checked.select(*t.order_items.columns, "copies", reasons.alias("reasons")))
    bad = flagged.where(F.size("reasons") > 0).select("item_id", "order_id", "copies", "reasons")
    good = flagged.where(F.size("reasons") == 0).select(*t.order_items.columns)
    return good, bad


def orders_quarantine(t: ShopTables, store: Callable[[DataFrame], DataFrame] = lambda checked: checked
                      ) -> tuple[DataFrame, DataFrame]:
    """Split orders into passing rows (status trimmed and lower-cased) and failures.

    Rules, in order: ``null_customer``, ``unknown_customer``, ``null_date``,
    ``bad_status`` (null, or not completed/returned/cancelled after trimming
    blanks and lower-casing), ``null_shipping_country``, ``no_lines``.
    ``store`` works as in ``order_items_quarantine``.
    """
    norm_status = F.lower(F.trim(F.col("status")))
    with_lines = _known(t.order_items, "order_id", "_has_lines")
    # Dangling customer ids are found among the distinct ids first (shared
    # accounts collapse map-side); orders then meet only that set, which
    # adaptive execution broadcasts when it is small.  When it is not, the orders
    # of a shared account, or of no account, are spread over several tasks.
    dangling = (_known(t.orders, "customer_id", "_unknown_customer")
                .join(t.customers.select("customer_id"), "customer_id", "left_anti")
                .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(CUSTOMER_PARTS - 1)))))
    checked = (t.orders.withColumn("_part", F.pmod(F.hash("order_id"), F.lit(CUSTOMER_PARTS)))
               .join(dangling, ["customer_id", "_part"], "left")
               .join(with_lines, "order_id", "left"))
    reasons = _reasons([
        ("null_customer", F.col("customer_id").isNull()),
        ("unknown_customer", F.col("_unknown_customer").isNotNull()),
        ("null_date", F.col("order_date").isNull()),
        ("bad_status", F.col("status").isNull() | ~norm_status.isin(*VALID_STATUSES)),
        ("null_shipping_country", F.col("shipping_country").isNull()),
        ("no_lines", F.col("_has_lines").isNull()),
    ])
    flagged = store(checked.select(*t.orders.columns, reasons.alias("reasons")))
    bad = flagged.where(F.size("reasons") > 0).select("order_id", "reasons")
    good = (flagged.where(F.size("reasons") == 0)
            .withColumn("status", norm_status).select(*t.orders.columns))
    return good, bad


def customers_quarantine(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split customer records into passing rows and failures with reasons.

    Rules, in order: ``null_name`` (null or empty after trimming blanks),
    ``bad_email`` (null, not exactly one '@' with text on both sides, or
    containing a blank), ``null_country``, ``null_segment``, ``null_signup``,
    ``bad_age`` (null, below 18 or above 100).  Case, accents and non-Latin
    script are never faults.  Row-local checks only: no shuffle at all.
    """
    email = F.col("email")
    parts = F.split(email, "@", -1)
    bad_email = (email.isNull() | (F.size(parts) != 2)
                 | (F.length(F.try_element_at(parts, F.lit(1))) == 0)
                 | (F.length(F.try_element_at(parts, F.lit(2))) == 0)
                 | email.contains(" "))
    reasons = _reasons([
        ("null_name", F.col("name").isNull() | (F.length(F.trim(F.col("name"))) == 0)),
        ("bad_email", bad_email),
        ("null_country", F.col("country").isNull()),
        ("null_segment", F.col("segment").isNull()),
        ("null_signup", F.col("signup_date").isNull()),
        ("bad_age", F.col("age").isNull() | (F.col("age") < 18) | (F.col("age") > 100)),
    ])
    flagged = customers.withColumn("reasons", reasons)
    bad = flagged.where(F.size("reasons") > 0).select("customer_id", "reasons")
    good = flagged.where(F.size("reasons") == 0).select(*customers.columns)
    return good, bad


def dedup_order_items(order_items: DataFrame) -> DataFrame:
    """One row per distinct line: rows equal in every column (nulls equal) are copies.

    Idempotent: deduplicating the output changes nothing.
    """
    return order_items.dropDuplicates()


def referential_integrity_report(t: ShopTables, order_updates: DataFrame) -> DataFrame:
    """Null and dangling references for each id link between the shop tables.

    Referring ids are counted per distinct value first, so the join with the
    target keys sees one row per id however often it repeats.
    """
    links = [
        ("orders.customer_id", t.orders, "customer_id", t.customers, "customer_id"),
        ("order_items.order_id", t.order_items, "order_id", t.orders, "order_id"),
        ("order_items.product_id", t.order_items, "product_id", t.products, "product_id"),
        ("order_updates.order_id", order_updates, "order_id", t.orders, "order_id"),
    ]
    parts = []
    for name, src, col, target, tcol in links:
        per_id = src.groupBy(F.col(col).alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
        # Targets are id columns of their own tables: each value at most once.
        known = target.select(F.col(tcol).alias("_id")).where(F.col("_id").isNotNull()) \
                      .withColumn("_known", F.lit(True))
        j = per_id.join(known, "_id", "left")
        dangling = F.col("_id").isNotNull() & F.col("_known").isNull()
        parts.append(j.agg(
            F.lit(name).alias("link"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
            F.coalesce(F.sum(F.when(F.col("_id").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_refs"),
            F.coalesce(F.sum(F.when(dangling, F.col("_n"))), F.lit(0)).cast("bigint").alias("dangling"),
            F.count(F.when(dangling, F.lit(1))).cast("bigint").alias("distinct_dangling")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls and exact distinct non-null values per column of each table.

    Every column is grouped by its own typed values.  A scan then reads that
    column alone, frequent values collapse before the shuffle, and all value
    counts of a column add up to the table's rows.
    """
    parts = []
    for table_name, df in tables.items():
        for column in df.columns:
            per_value = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
            parts.append(per_value.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
                F.count("value").alias("distinct_values"),
            ).select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                     "total_rows", "nulls", "distinct_values"))
    return reduce(DataFrame.unionByName, parts)


def line_price_audit(t: ShopTables) -> DataFrame:
    """Per catalog product: lines charged at, below or above the list price.

    Lines of any order status; the bounded catalog is broadcast to the lines.
    """
    p = t.products.select("product_id", F.col("price").alias("list_price"))
    lines = t.order_items.join(p, "product_id")
    return lines.groupBy("product_id", "list_price").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("unit_price") < F.col("list_price"), 1)).alias("discounted_lines"),
        F.count(F.when(F.col("unit_price") > F.col("list_price"), 1)).alias("above_list_lines"),
        mean_half_up(F.sum("unit_price"), F.count("unit_price")).alias("mean_unit_price"),
    ).select("product_id", "list_price", "lines", "discounted_lines", "above_list_lines", "mean_unit_price")


def dataset_profile(t: ShopTables) -> DataFrame:
    """One row over all statuses: line revenue, true mean order value, order date range.

    Every line counts, orphans and repeats included.  The order mean is over
    the order ids found in the lines, each order's total being its non-null
    subtotals (0 when all are null).  Both inputs reduce to a single row
    before they are paired.
    """
    per_order = t.order_items.groupBy("order_id").agg(F.sum("subtotal").alias("_total"))
    lines = per_order.agg(
        F.sum("_total").alias("_rev"),
        F.sum(F.coalesce(F.col("_total"), F.lit(0))).alias("_sum"),
        F.count(F.lit(1)).alias("_orders"))
    dates = t.orders.agg(F.min("order_date").alias("min_order_date"),
                         F.max("order_date").alias("max_order_date"))
    return lines.crossJoin(dates).select(
        money(F.col("_rev")).alias("total_revenue"),
        mean_half_up(F.col("_sum"), F.col("_orders")).alias("avg_order_value"),
        "min_order_date", "max_order_date")


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` per table, one global count each, stacked."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
