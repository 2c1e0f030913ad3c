"""Time trends and multi-dimensional rollups of completed revenue.

Time series are aggregated first (a day, month or country-month grain holds a
bounded number of rows), and only then run through windows, so the window
stages stay small whatever the size of the order tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.money import growth_pct, money, pct_half_up
from shoplens.operators.facts import completed_order_facts, completed_orders, month_label
from shoplens.sources.tables import ShopTables


def country_month_revenue(t: ShopTables) -> DataFrame:
    """Completed revenue and orders per (customer home country, month).

    Orders are summed per (customer, month) before the join with
    ``customers``, so a shared account contributes one row per month.
    """
    f = (completed_order_facts(t.orders, t.order_items)
         .where(F.col("order_date").isNotNull()))
    per = f.groupBy("customer_id", month_label(F.col("order_date")).alias("month")).agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    j = per.join(t.customers.select("customer_id", "country"), "customer_id")
    return j.groupBy("country", "month").agg(money(F.sum("revenue")).alias("revenue"),
                                             F.sum("orders").cast("bigint").alias("orders"))


def country_monthly_growth(t: ShopTables) -> DataFrame:
    """Revenue per country and month with the country's previous month and growth."""
    cm = country_month_revenue(t)
    w = Window.partitionBy("country").orderBy("month")
    return (cm.withColumn("prev_month_revenue", F.lag("revenue").over(w))
            .withColumn("mom_growth_pct", growth_pct(F.col("revenue"), F.col("prev_month_revenue")))
            .select("country", "month", "revenue", "orders", "prev_month_revenue", "mom_growth_pct")
            .orderBy(F.asc_nulls_first("country"), "month"))


def _months_since(month: str, origin: str) -> F.Column:
    return F.months_between(F.to_date(F.concat(F.col(month), F.lit("-01"))),
                            F.to_date(F.lit(origin + "-01"))).cast("int")


def market_trend_classification(t: ShopTables, origin: str = "2023-01") -> DataFrame:
    """Growing, declining or flat market per country from its monthly revenue slope.

    The slope is the least-squares slope of revenue on months since
    ``origin``, over the months with revenue (months without sales are absent,
    not zero).
    """
    cm = (country_month_revenue(t).where(F.col("revenue").isNotNull())
          .withColumn("t", _months_since("month", origin).cast("double"))
          .withColumn("y", F.col("revenue").cast("double")))
    g = cm.groupBy("country").agg(
        F.count(F.lit(1)).alias("months"), F.min("month").alias("first_month"),
        F.max("month").alias("last_month"), F.regr_slope("y", "t").alias("_slope"))
    slope = F.when(F.col("months") >= 2, F.col("_slope"))
    return (g.withColumn("slope_per_month", slope)
            .withColumn("trend", F.when(F.col("slope_per_month") > 0, "growing")
                        .when(F.col("slope_per_month") < 0, "declining").otherwise("flat"))
            .select("country", "months", "first_month", "last_month", "slope_per_month", "trend"))


def yoy_monthly_growth(t: ShopTables) -> DataFrame:
    """Completed revenue per month against the same month a year earlier."""
    f = completed_order_facts(t.orders, t.order_items).where(F.col("order_date").isNotNull())
    m = f.groupBy(F.trunc("order_date", "month").alias("_m")).agg(money(F.sum("revenue")).alias("revenue"))
    prev = m.select(F.add_months("_m", 12).alias("_m"), F.col("revenue").alias("prev_year_revenue"))
    return (m.join(prev, "_m", "left")
            .select(month_label(F.col("_m")).alias("month"), "revenue", "prev_year_revenue",
                    growth_pct(F.col("revenue"), F.col("prev_year_revenue")).alias("yoy_growth_pct"))
            .orderBy("month"))


def cumulative_revenue(t: ShopTables) -> DataFrame:
    """Daily completed revenue with running all-time and year-to-date totals."""
    f = completed_order_facts(t.orders, t.order_items).where(F.col("order_date").isNotNull())
    d = f.groupBy("order_date").agg(F.sum("revenue").cast("decimal(18,2)").alias("revenue"))
    run = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    ytd = Window.partitionBy(F.year("order_date")).orderBy("order_date") \
                .rowsBetween(Window.unboundedPreceding, 0)
    return (d.withColumn("running_revenue", F.sum("revenue").over(run).cast("decimal(18,2)"))
            .withColumn("ytd_revenue", F.sum("revenue").over(ytd).cast("decimal(18,2)"))
            .orderBy("order_date"))


def revenue_forecast_next_month(mart: DataFrame) -> DataFrame:
    """Next month's revenue from the least-squares line through the mart's months.

    Months with revenue are numbered 0, 1, ... in order; with one month the
    slope is 0 and the forecast is that month's revenue; with none, no row.
    """
    m = (mart.where(F.col("month").isNotNull() & F.col("revenue").isNotNull())
         .withColumn("t", (F.row_number().over(Window.orderBy("month")) - 1).cast("double"))
         .withColumn("y", F.col("revenue").cast("double")))
    g = m.agg(F.count(F.lit(1)).alias("months_used"), F.max("month").alias("_last"),
              F.max("t").alias("_tmax"), F.avg("t").alias("_tbar"), F.avg("y").alias("_ybar"),
              F.regr_slope("y", "t").alias("_b"))
    b = F.when(F.col("months_used") >= 2, F.col("_b")).otherwise(F.lit(0.0))
    return (g.where(F.col("months_used") > 0)
            .withColumn("slope_per_month", b)
            .select(F.date_format(F.add_months(F.to_date(F.concat("_last", F.lit("-01"))), 1), "yyyy-MM")
                    .alias("forecast_month"),
                    (F.col("_ybar") - F.col("slope_per_month") * F.col("_tbar")
                     + F.col("slope_per_month") * (F.col("_tmax") + 1)).alias("forecast_revenue"),
                    "slope_per_month", F.col("months_used").cast("bigint").alias("months_used")))


def revenue_rollup_cube(t: ShopTables) -> DataFrame:
    """Completed revenue and orders for every grouping of country, segment, category.

    ``rolled_up`` is a bitmask: 4 when country is totalled over, 2 for
    segment, 1 for category.  A stored null with its bit clear is a real
    group.

    Distinct order counts become plain counts: an order has one customer, so
    one (country, segment), and an (order, category) pair is one leaf.  Sets
    that keep the category count leaves; sets that total over it count
    orders.  Both are rolled up to customer grain (per customer and
    category, and per customer) before ``customers`` is joined, so shared
    accounts with a large share of all orders meet that join as a handful of
    rows, and every aggregate combines map-side.
    """
    p = t.products.select("product_id", "category")
    done = t.orders.where(F.col("status") == "completed").select("order_id", "customer_id")
    per_order_cat = (t.order_items.join(done, "order_id").join(p, "product_id")
                     .groupBy("order_id", "customer_id", "category")
                     .agg(F.sum("subtotal").alias("revenue")))
    profile = t.customers.select("customer_id", "country", "segment")
    per_customer_cat = (per_order_cat.groupBy("customer_id", "category")
                        .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
                        .join(profile, "customer_id"))
    per_customer = (per_order_cat.groupBy("order_id", "customer_id").agg(F.sum("revenue").alias("revenue"))
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
                    .join(profile, "customer_id"))
    with_category = (per_customer_cat.groupingSets(
                         [["country", "segment", "category"], ["country", "category"],
                          ["segment", "category"], ["category"]],
                         "country", "segment", "category")
                     .agg(F.grouping_id().cast("int").alias("rolled_up"),
                          F.sum("revenue").alias("_rev"), F.sum("orders").alias("orders")))
    without_category = (per_customer.groupingSets([["country", "segment"], ["country"], ["segment"], []],
                                                  "country", "segment")
                        .agg((F.grouping_id() * 2 + 1).cast("int").alias("rolled_up"),
                             F.sum("revenue").alias("_rev"), F.sum("orders").alias("orders"))
                        .withColumn("category", F.lit(None).cast("string")))
    return (with_category.unionByName(without_category)
            .select("country", "segment", "category", "rolled_up",
                    money(F.col("_rev")).alias("revenue"), F.col("orders").cast("bigint").alias("orders")))


def status_mix_by_country(orders: DataFrame) -> DataFrame:
    """Orders per (shipping country, status) as stored, with the status's share."""
    g = orders.groupBy("shipping_country", "status").agg(F.count(F.lit(1)).alias("orders"))
    return g.withColumn("share_pct", pct_half_up(
        F.col("orders"), F.sum("orders").over(Window.partitionBy("shipping_country"))))


def monthly_buyers_approx(t: ShopTables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per month (HyperLogLog++, relative error ``rsd``)."""
    f = (completed_order_facts(t.orders, t.order_items)
         .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()))
    return (f.groupBy(month_label(F.col("order_date")).alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_buyers"))
            .orderBy("month"))


def order_value_quantiles_approx(t: ShopTables, quantiles=(0.5, 0.9, 0.99),
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of completed order values (rank error below n/accuracy)."""
    f = completed_order_facts(t.orders, t.order_items).where(F.col("revenue").isNotNull())
    qs = list(quantiles)
    return (f.agg(F.percentile_approx("revenue", qs, accuracy).alias("_v"))
            .select(F.posexplode("_v").alias("_i", "order_value"))
            .select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
                    F.col("order_value").cast("decimal(18,2)").alias("order_value")))


def order_status_durations(t: ShopTables, order_updates: DataFrame) -> DataFrame:
    """Per shipping country and final status: days from order placement to its first event.

    Days are whole calendar days in UTC, negative when the event precedes the
    order.  Events are reduced to the first per order and status before they
    meet the orders.
    """
    status = F.lower(F.trim("status"))
    first = (order_updates.where(status.isin("completed", "returned", "cancelled"))
             .groupBy("order_id", status.alias("status")).agg(F.min(F.unix_micros("updated_at")).alias("_at")))
    day = F.date_from_unix_date(F.floor(F.col("_at") / F.lit(86_400_000_000)).cast("int"))
    days = (first.join(t.orders.where(F.col("order_date").isNotNull())
                       .select("order_id", "order_date", "shipping_country"), "order_id")
            .select("shipping_country", "status", F.date_diff(day, F.col("order_date")).alias("days")))
    return days.groupBy("shipping_country", "status").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("days").alias("mean_days"),
        F.percentile("days", F.lit(0.5)).alias("median_days"), F.max("days").alias("max_days"))


def discount_depth_by_segment(t: ShopTables) -> DataFrame:
    """Per customer segment: completed lines below list price, their share and mean discount.

    Lines are summed per order and then per customer before the joins, so a
    shared account contributes one row.
    """
    lines = (t.order_items
             .join(t.products.where(F.col("price") > 0).select("product_id", "price"), "product_id"))
    low = F.col("unit_price") < F.col("price")
    off = (F.col("price") - F.col("unit_price")).cast("double") * 100 / F.col("price").cast("double")
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"), F.count(F.when(low, 1)).alias("_low"),
                                              F.sum(F.when(low, off)).alias("_off"))
    per = (per_order.join(completed_orders(t.orders).select("order_id", "customer_id"), "order_id")
           .groupBy("customer_id").agg(*[F.sum(c).alias(c) for c in ("_lines", "_low", "_off")]))
    return (per.join(t.customers.select("customer_id", "segment"), "customer_id").groupBy("segment")
            .agg(F.sum("_lines").alias("lines"), F.sum("_low").alias("discounted_lines"), F.sum("_off").alias("_off"))
            .select("segment", "lines", "discounted_lines",
                    pct_half_up(F.col("discounted_lines"), F.col("lines")).alias("discounted_pct"),
                    F.when(F.col("discounted_lines") > 0, F.col("_off") / F.col("discounted_lines"))
                    .alias("mean_discount_pct")))
