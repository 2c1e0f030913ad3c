"""Building the analytics models and refreshing the dashboard datasets.

The staging models are published as views, recomputed whenever read; the
monthly mart is stored as a table and rebuilt whole on each run, reading
only the order staging view.  The dashboard refresh reads the stored mart and
the published churn predictions and writes one small dataset per widget.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import dashboard, models
from shoplens.sources.sinks import publish_view, replace_parquet
from shoplens.sources.tables import read_shop_tables

DASHBOARD_DATASETS = ("dash_revenue_series", "dash_category_revenue", "dash_country_revenue",
                      "dash_segment_revenue", "dash_churn_histogram", "dash_high_risk", "dash_kpis")


def build_analytics_models(spark: SparkSession, folder: str, mart_path: str) -> DataFrame:
    """Publish ``stg_orders`` and ``stg_customers`` as views and store the mart at ``mart_path``."""
    t = read_shop_tables(spark, folder)
    staged_orders = publish_view(models.stg_orders(t), "stg_orders")
    publish_view(models.stg_customers(t), "stg_customers")
    return replace_parquet(models.mart_revenue_summary(staged_orders), mart_path)


def dashboard_refresh(spark: SparkSession, folder: str, mart: DataFrame, predictions: DataFrame,
                      out_dir: str) -> dict[str, DataFrame]:
    """Write every dashboard dataset under ``out_dir`` and return them read back."""
    t = read_shop_tables(spark, folder)
    frames = {
        "dash_revenue_series": dashboard.dash_revenue_series(mart),
        "dash_category_revenue": dashboard.dash_category_revenue(t),
        "dash_country_revenue": dashboard.dash_country_revenue(t),
        "dash_segment_revenue": dashboard.dash_segment_revenue(t),
        "dash_churn_histogram": dashboard.dash_churn_histogram(spark, predictions),
        "dash_high_risk": dashboard.dash_high_risk(predictions),
        "dash_kpis": dashboard.dash_kpis(mart, predictions),
    }
    return {name: replace_parquet(df, os.path.join(out_dir, name)) for name, df in frames.items()}
