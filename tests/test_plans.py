"""Publishing jobs: views, stored tables and reruns."""

import os

from shoplens import reports
from shoplens.plans import churn_job, models_job, quality_job
from shoplens.sources.tables import read_shop_tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_models_publish_views_and_a_rebuildable_mart(spark, sf0001, scratch):
    mart_path = os.path.join(scratch, "mart")
    first = _rows(models_job.build_analytics_models(spark, sf0001, mart_path))
    assert spark.catalog.tableExists("stg_orders") and spark.catalog.tableExists("stg_customers")
    assert spark.table("stg_customers").count() == read_shop_tables(spark, sf0001).customers.count()
    again = _rows(models_job.build_analytics_models(spark, sf0001, mart_path))
    assert first == again == _rows(reports.mart_revenue_summary(spark, sf0001))


def test_dashboard_refresh_writes_every_dataset(spark, sf0001, scratch):
    mart = models_job.build_analytics_models(spark, sf0001, os.path.join(scratch, "mart"))
    predictions = churn_job.run(spark, sf0001, os.path.join(scratch, "churn"))["predictions"]
    out = models_job.dashboard_refresh(spark, sf0001, mart, predictions, os.path.join(scratch, "dash"))
    assert set(out) == set(models_job.DASHBOARD_DATASETS)
    assert all(os.path.isdir(os.path.join(scratch, "dash", name)) for name in out)
    assert out["dash_churn_histogram"].count() == 20
    assert out["dash_kpis"].count() == 1


def test_quarantine_tables_are_written(spark, sf0001, scratch):
    written = quality_job.quarantine_all(read_shop_tables(spark, sf0001), scratch)
    for name, (good, bad) in written.items():
        assert os.path.isdir(os.path.join(scratch, f"{name}_clean"))
        assert os.path.isdir(os.path.join(scratch, f"{name}_quarantine"))
        assert good.count() + bad.count() > 0
