"""Ready-to-run reports over a folder of shop tables.

Each function takes a session and the folder holding the stored tables
(``shop_customers.parquet`` and so on), reads what it needs with the declared
schemas and returns the report as a lazy DataFrame.  Nothing runs until the
caller acts on the result.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import (churn, customers, dashboard, features, models, products,
                                quality, repurchase, sales, status_history, trends)
from shoplens.plans import (churn_job, load, mart_refresh, models_job, outlook_job, quality_job,
                            sales_fact, status_merge)
from shoplens.session import output_path
from shoplens.sources.sinks import read_stored, replace_parquet, write_version
from shoplens.streaming import bursts, feeds
from shoplens.sources.tables import (SHOP_TABLES, UPDATES_TABLE, read_order_updates,
                                     read_shop_tables, table_path)

LOG = logging.getLogger(__name__)


def _job_dir(spark: SparkSession, job: str, folder: str) -> str:
    """Output folder of ``job`` for the tables in ``folder``, under the shared folder."""
    tag = "".join(ch if ch.isalnum() else "_" for ch in os.path.abspath(folder))
    return output_path(spark, job, tag)


def _stream_dir(spark: SparkSession, job: str, folder: str, *tables: str) -> str:
    """Where the job may resume, or a new folder if files of ``tables`` that it has read were changed."""
    return feeds.resumable_dir(spark, _job_dir(spark, os.path.join("streams", job), folder),
                               *(table_path(folder, name) for name in tables))


def sales_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One row: revenue, orders, buyers and mean line value of completed sales."""
    return sales.sales_overview(read_shop_tables(spark, folder))


def category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: orders, units, revenue, mean catalog price and revenue share."""
    return sales.category_sales(read_shop_tables(spark, folder))


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue and orders per month, with the previous row's revenue."""
    return sales.monthly_sales_trend(read_shop_tables(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the highest completed spend."""
    return sales.top_customers(read_shop_tables(spark, folder))


def product_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Per product sold: catalog price, cost, unit profit, margin and total profit."""
    return sales.product_profitability(read_shop_tables(spark, folder))


def customer_churn_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer: last order, totals, days silent before ``as_of`` and status."""
    return sales.customer_churn_status(read_shop_tables(spark, folder))


def repeat_vs_one_time(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers with more than one completed order against one-time buyers."""
    return sales.repeat_vs_one_time(read_shop_tables(spark, folder))


def country_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Completed orders and revenue per customer home country, revenue descending."""
    return sales.country_sales(read_shop_tables(spark, folder))


def segment_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment: buyers, orders, revenue, mean line value and revenue per buyer."""
    return sales.segment_sales(read_shop_tables(spark, folder))


def quarterly_segment_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Completed orders, revenue and mean line value per year, quarter and segment."""
    return sales.quarterly_segment_sales(read_shop_tables(spark, folder))


# Staging models and mart ---------------------------------------------------

def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every order, any status, with lower-cased status, line count and total."""
    return models.stg_orders(read_shop_tables(spark, folder))


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer with totals over their case-folded completed orders."""
    return models.stg_customers(read_shop_tables(spark, folder))


def mart_revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue mart over the order staging model."""
    return models.mart_revenue_summary(models.stg_orders(read_shop_tables(spark, folder)))


# Dashboard datasets ---------------------------------------------------------

def dash_revenue_series(spark: SparkSession, folder: str) -> DataFrame:
    """Month and revenue from the monthly mart, in month order (null month last)."""
    return dashboard.dash_revenue_series(mart_revenue_summary(spark, folder))


def dash_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue, orders and revenue share per product category."""
    return dashboard.dash_category_revenue(read_shop_tables(spark, folder))


def dash_country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue and orders per customer home country."""
    return dashboard.dash_country_revenue(read_shop_tables(spark, folder))


def dash_segment_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue and buyer count per customer segment."""
    return dashboard.dash_segment_revenue(read_shop_tables(spark, folder))


def dash_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline cards from the mart and the true churn labels of every buyer."""
    t = read_shop_tables(spark, folder)
    return dashboard.dash_kpis(models.mart_revenue_summary(models.stg_orders(t)),
                               features.churn_base_features(t))


# Churn features ---------------------------------------------------------------

def churn_base_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer: profile, orders, spend, line mean, order dates, silence and label."""
    return features.churn_base_features(read_shop_tables(spark, folder))


def churn_derived_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each buyer's customer lifetime in days and orders per 30-day month."""
    return features.churn_derived_features(churn_base_features(spark, folder))


def churn_label_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers and share per churn label present."""
    return features.churn_label_summary(churn_base_features(spark, folder))


def _stored_base_features(spark: SparkSession, folder: str) -> DataFrame:
    """Buyer features stored once in the shared folder, for reports that read them repeatedly."""
    return churn_base_features(spark, folder).checkpoint(eager=True)


def churn_category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinal codes of each buyer's segment and country (sorted position of the value)."""
    return features.churn_category_codes(_stored_base_features(spark, folder))


def churn_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer the eight-number feature list (null becomes NaN) and the label."""
    return features.churn_feature_vectors(_stored_base_features(spark, folder))


def churn_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable stratified 80/20 split of buyers, with exact class-proportional test sizes."""
    return (features.stratified_split(_stored_base_features(spark, folder))
            .select("customer_id", "churned", "split"))


def churn_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weight ``m / (k * m_c)`` for each training buyer."""
    train = churn_train_test_split(spark, folder).where(F.col("split") == "train")
    return features.balanced_class_weights(train).select("customer_id", "churned", "weight")


def churn_rate_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers, churned buyers and churn rate per (segment, country)."""
    return churn.churn_rate_by_group(churn_base_features(spark, folder))


# Churn model ------------------------------------------------------------------

def train_churn_forest(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted forest, one row per tree (depth, node count, weight)."""
    return churn.forest_summary(spark, churn_job.fit_churn(spark, folder).model)


def score_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Every buyer scored by the forest trained on the training split."""
    return churn_job.scored_buyers(churn_job.fit_churn(spark, folder)).select(
        "customer_id", "split", "churned", "churn_probability", "churn_prediction")


def churn_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity-based importance per feature (sums to 1), largest first."""
    return churn.feature_importance(spark, churn_job.fit_churn(spark, folder).model)


def churn_holdout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Classification report of the trained forest on its own hold-out buyers."""
    scored = churn_job.scored_buyers(churn_job.fit_churn(spark, folder))
    return churn.classification_report(scored.where(F.col("split") == "test"))


def churn_holdout_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of the trained forest on its own hold-out buyers."""
    scored = churn_job.scored_buyers(churn_job.fit_churn(spark, folder))
    return churn.roc_auc(scored.where(F.col("split") == "test"))


def churn_calibration_by_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Observed churn rate against the forest's probability, per decile, over all buyers."""
    return churn.calibration_by_decile(churn_job.scored_buyers(churn_job.fit_churn(spark, folder)))


def churn_model_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole churn job; returns the published predictions table."""
    return churn_job.run(spark, folder, _job_dir(spark, "churn", folder))["predictions"]


# Data quality -----------------------------------------------------------------

def order_items_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Store clean and quarantined order lines; return the quarantine table."""
    return quality_job.split_order_items(read_shop_tables(spark, folder), _job_dir(spark, "quality", folder))[1]


def orders_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Store passing orders (status normalised) and failures; return the failures."""
    return quality_job.split_orders(read_shop_tables(spark, folder), _job_dir(spark, "quality", folder))[1]


def customers_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Store passing and failing customer records; return the failures."""
    return quality_job.split_customers(read_shop_tables(spark, folder), _job_dir(spark, "quality", folder))[1]


def order_items_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Store the deduplicated order lines and log how many rows went; return the lines read back."""
    path = os.path.join(_job_dir(spark, "quality", folder), "order_items_dedup")
    stored, removed = quality_job.write_deduplicated_lines(read_shop_tables(spark, folder).order_items, path)
    LOG.warning("order_items_dedup removed %d repeated rows", removed)
    return stored


def referential_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Null and dangling references for each id link between the shop tables."""
    return quality.referential_integrity_report(read_shop_tables(spark, folder),
                                                read_order_updates(spark, folder))


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, nulls and exact distinct non-null values per column of each table."""
    t = read_shop_tables(spark, folder)
    tables = {stored: t.as_dict()[logical] for logical, (stored, _) in SHOP_TABLES.items()}
    tables[UPDATES_TABLE[0]] = read_order_updates(spark, folder)
    return quality.column_null_profile(tables)


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row over all statuses: line revenue, true mean order value, order date range."""
    return quality.dataset_profile(read_shop_tables(spark, folder))


def line_price_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog product: lines charged at, below or above the list price."""
    return quality.line_price_audit(read_shop_tables(spark, folder))


# Products and baskets ---------------------------------------------------------

def category_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog-price revenue, profit and margin per category over completed lines."""
    return products.category_profitability(read_shop_tables(spark, folder))


def category_margin_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per category and month: charged revenue, catalog-price revenue, profit and margins."""
    return products.category_margin_monthly(read_shop_tables(spark, folder))


def return_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: delivered orders, returned orders and the return rate."""
    return products.return_rate_by_product(read_shop_tables(spark, folder))


def top_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` best-selling products by units in each category."""
    return products.top_products_by_category(read_shop_tables(spark, folder))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many completed orders (with lines) have one, two, three... lines."""
    return products.basket_size_distribution(read_shop_tables(spark, folder))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Every product set found together in at least ``min_support`` of completed baskets."""
    return products.frequent_product_sets(read_shop_tables(spark, folder))


def product_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` completed baskets."""
    return products.product_pair_affinity(read_shop_tables(spark, folder))


def product_heavy_hitters_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Products on at least ``share`` of completed lines, with their line counts."""
    return products.product_heavy_hitters(read_shop_tables(spark, folder))


# Customer behaviour -------------------------------------------------------------

def top_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` biggest completed spenders per home country (null totals left out)."""
    return customers.top_customers_by_country(read_shop_tables(spark, folder))


def customer_value_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: completed spend, orders, tenure, active months and spend per month."""
    return customers.customer_value_summary(read_shop_tables(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers of each first-purchase month active again N months later."""
    return customers.customer_cohort_retention(read_shop_tables(spark, folder))


def signup_cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per signup month: customers, buyers and the completed revenue they brought."""
    return customers.signup_cohort_revenue(read_shop_tables(spark, folder))


def new_vs_returning_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, completed revenue and buyers of first-time against returning customers."""
    return customers.new_vs_returning_monthly(read_shop_tables(spark, folder))


def purchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Per repeat buyer: purchase days and the mean, shortest and longest gap."""
    return customers.purchase_intervals(read_shop_tables(spark, folder))


def winback_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Every return of a buyer after more than ``days`` days without a completed order."""
    return customers.winback_customers(read_shop_tables(spark, folder))


def rolling_churn_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Churn as it stood at each month end: buyers to date, silent buyers, rate."""
    return customers.rolling_churn_snapshots(read_shop_tables(spark, folder))


def first_purchase_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment: days from signup to the first completed order."""
    return customers.first_purchase_lag(read_shop_tables(spark, folder))


def repeat_purchase_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment: buyers, and those who bought again within ``within_days`` of their first order."""
    return customers.repeat_purchase_rate_by_segment(read_shop_tables(spark, folder))


def status_feed_discrepancies(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per (stored status, latest feed status), flagging disagreements."""
    return status_merge.status_feed_discrepancies(read_shop_tables(spark, folder).orders,
                                                  read_order_updates(spark, folder))


def shipping_home_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Per home country: orders of any status shipped abroad against home."""
    return customers.shipping_home_mismatch(read_shop_tables(spark, folder))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores 1-5 for every buyer."""
    return customers.rfm_scores(churn_base_features(spark, folder))


def customer_segmentation_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Four behaviour clusters from standardised recency, frequency and spend."""
    return customers.customer_segmentation_kmeans(churn_base_features(spark, folder))


# Trends and rollups ---------------------------------------------------------------

def country_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per country and month with the country's previous month and growth."""
    return trends.country_monthly_growth(read_shop_tables(spark, folder))


def market_trend_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Growing, declining or flat market per country from its monthly revenue slope."""
    return trends.market_trend_classification(read_shop_tables(spark, folder))


def yoy_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue per month against the same month a year earlier."""
    return trends.yoy_monthly_growth(read_shop_tables(spark, folder))


def cumulative_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily completed revenue with running all-time and year-to-date totals."""
    return trends.cumulative_revenue(read_shop_tables(spark, folder))


def revenue_forecast_next_month(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's revenue from the least-squares line through the mart's months."""
    return trends.revenue_forecast_next_month(mart_revenue_summary(spark, folder))


def revenue_rollup_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue and orders for every grouping of country, segment, category."""
    return trends.revenue_rollup_cube(read_shop_tables(spark, folder))


def status_mix_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per (shipping country, status) as stored, with the status's share."""
    return trends.status_mix_by_country(read_shop_tables(spark, folder).orders)


def monthly_buyers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buyers per month (HyperLogLog++, relative error ``rsd``)."""
    return trends.monthly_buyers_approx(read_shop_tables(spark, folder))


def order_value_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of completed order values (rank error below n/accuracy)."""
    return trends.order_value_quantiles_approx(read_shop_tables(spark, folder))


# Streaming jobs, run to the end of the stored input ---------------------------------



def daily_revenue_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Daily completed revenue, streamed from the order lines stored in ``folder``."""
    out = _stream_dir(spark, "settled_revenue", folder, "shop_order_items", "shop_orders")
    t = read_shop_tables(spark, folder)
    feeds.run_to_end(feeds.start_daily_revenue(
        spark, table_path(folder, "shop_order_items") + "*", t.orders, out))
    feeds.settle_daily_revenue(spark, t.orders, out)
    return feeds.read_daily_revenue(spark, out)


def status_changes_daily_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Status changes per UTC day and status, streamed from the change feed in ``folder``."""
    out = _stream_dir(spark, "status_changes", folder, UPDATES_TABLE[0])
    feeds.run_to_end(feeds.start_status_changes_daily(
        spark, table_path(folder, UPDATES_TABLE[0]) + "*", out))
    return feeds.read_status_changes_daily(spark, out)


def order_status_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Latest status per order, streamed from the change feed in ``folder``."""
    out = _stream_dir(spark, "order_status", folder, UPDATES_TABLE[0])
    feeds.run_to_end(feeds.start_order_status(
        spark, table_path(folder, UPDATES_TABLE[0]) + "*", out))
    return feeds.read_order_status(spark, out)


def order_status_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Per shipping country and final status: days from order placement to its first event."""
    return trends.order_status_durations(read_shop_tables(spark, folder), read_order_updates(spark, folder))


def discount_depth_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer segment: the share of completed lines below list price and the mean discount."""
    return trends.discount_depth_by_segment(read_shop_tables(spark, folder))


# Loading, export, models and refresh jobs ----------------------------------------------

def load_shop_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the four extracts in ``folder`` into base tables under the shared folder."""
    return load.load_shop_tables(spark, folder, _job_dir(spark, "base_tables", folder))


def export_shop_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the four shop tables as headered CSV folders and verify the read-back."""
    return load.export_shop_csv(spark, load.stored_tables(spark, folder),
                                _job_dir(spark, "csv_export", folder))


def build_analytics_models(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the staging views and store the monthly mart; return the stored mart."""
    return models_job.build_analytics_models(
        spark, folder, os.path.join(_job_dir(spark, "models", folder), "mart_revenue_summary"))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh every dashboard dataset from the stored mart and predictions; return the headline row.

    The two are built first only where no run of their jobs has stored them.
    """
    mart = (read_stored(spark, os.path.join(_job_dir(spark, "models", folder), "mart_revenue_summary"))
            or build_analytics_models(spark, folder))
    predictions = (read_stored(spark, os.path.join(_job_dir(spark, "churn", folder), "churn_predictions"))
                   or churn_model_run(spark, folder))
    return models_job.dashboard_refresh(spark, folder, mart, predictions,
                                        os.path.join(_job_dir(spark, "dashboard", folder), "datasets"))["dash_kpis"]


def order_status_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the orders into a versioned table and merge the change feed into it."""
    root = _job_dir(spark, "status_upsert", folder)
    orders_path, unknown_path = status_merge.status_upsert_paths(root)
    write_version(read_shop_tables(spark, folder).orders, orders_path)
    return status_merge.apply_status_feed(spark, orders_path, read_order_updates(spark, folder),
                                          unknown_path)


# Order status over time -------------------------------------------------------------------

def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store the periods of unchanged status of every order and return the stored table."""
    return replace_parquet(status_history.status_periods(read_order_updates(spark, folder)),
                           os.path.join(_job_dir(spark, "status_history", folder), "periods"))


def month_end_status_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders to date and their value by the status that each had at every month end."""
    return status_history.month_end_status_revenue(
        read_shop_tables(spark, folder), status_history.status_periods(read_order_updates(spark, folder)))


def revenue_restatement_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue as booked against revenue after the latest statuses of the change feed."""
    return status_history.revenue_restatement_monthly(read_shop_tables(spark, folder),
                                                      read_order_updates(spark, folder))


def mart_incremental_refresh(spark: SparkSession, folder: str,
                             cutoff: dt.datetime = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Build the monthly mart from the events before ``cutoff``, then refresh it with all others."""
    root = _job_dir(spark, "mart_refresh", folder)
    updates = read_order_updates(spark, folder)
    late = F.col("updated_at") >= F.lit(cutoff)
    mart_refresh.start_mart(read_shop_tables(spark, folder), updates.where(~late), root)
    return mart_refresh.refresh_mart(spark, updates.where(late), root)


# Recommendations, stock and the wide sales table ---------------------------------------------

def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five products for every buyer that they haven't bought, with the purchase suggesting each."""
    return products.product_recommendations(read_shop_tables(spark, folder))


def stock_cover_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog product: days that the stock lasts at the pace of the last 90 days."""
    return products.stock_cover_days(read_shop_tables(spark, folder))


def sales_fact_build(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the wide sales table, one row per order line, stored by order month."""
    return sales_fact.build_sales_fact(read_shop_tables(spark, folder),
                                       os.path.join(_job_dir(spark, "sales_fact", folder), "lines"))


# What buyers do next -----------------------------------------------------------------------

def repurchase_time_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment: the share of buyers still waiting a number of days after a purchase."""
    return repurchase.repurchase_time_by_segment(read_shop_tables(spark, folder))


def next_purchase_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Product sequences over successive purchase days that at least 2% of buyers follow."""
    return repurchase.next_purchase_patterns(read_shop_tables(spark, folder))


def rolling_buyers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily buyer sketches; return the buyers of the last 7, 30 and 365 days for every day of two years."""
    sketches = replace_parquet(repurchase.buyer_sketches(read_shop_tables(spark, folder)),
                               os.path.join(_job_dir(spark, "buyer_sketches", folder), "sketches"))
    return repurchase.buyers_in_spans(sketches, repurchase.daily_spans(
        spark, dt.date(2023, 1, 1), dt.date(2024, 12, 31), (7, 30, 365)))


def churn_outlook_run(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from past snapshots who stops buying, check it, and publish today's outlook."""
    return outlook_job.run(read_shop_tables(spark, folder), _job_dir(spark, "churn_outlook", folder))["outlook"]


def status_bursts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose status changed several times within days, streamed from the change feed in ``folder``."""
    out = _stream_dir(spark, "status_bursts", folder, UPDATES_TABLE[0])
    feeds.run_to_end(bursts.start_status_bursts(spark, table_path(folder, UPDATES_TABLE[0]) + "*", out))
    return bursts.read_status_bursts(spark, out)
