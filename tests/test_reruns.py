"""Jobs that run again: late events, changed inputs, and later applications."""

import datetime as dt
import os
import shutil
import subprocess
import sys

from shoplens import reports

EVENTS = "order_id long, status string, updated_at timestamp, source string"


def event(order_id, status, day):
    return order_id, status, dt.datetime(2024, 6, 30) - dt.timedelta(days=day), "web"


def test_changed_tables_give_new_results(spark, scratch, sf0001, odd_dir):
    folder = os.path.join(scratch, "tables")
    shutil.copytree(sf0001, folder, copy_function=shutil.copyfile)
    os.chmod(folder, 0o755)
    jobs = (reports.order_status_stream, reports.status_changes_daily_stream, reports.daily_revenue_stream,
            reports.churn_model_run)
    before = [job(spark, folder).count() for job in jobs]
    assert before == [job(spark, folder).count() for job in jobs]
    for name in os.listdir(odd_dir):
        shutil.copyfile(os.path.join(odd_dir, name), os.path.join(folder, name))
    spark.catalog.clearCache()
    after = [sorted(map(str, job(spark, folder).collect())) for job in jobs]
    other = [sorted(map(str, job(spark, odd_dir).collect())) for job in jobs]
    assert after[:3] == other[:3]
    assert len(after[3]) == len(other[3]) != before[3]


def test_a_later_application_replaces_the_tables(scratch, sf0001):
    code = ("import sys; from shoplens.session import build_session; from shoplens import reports; "
            "s = build_session('local[2]', shuffle_partitions=2, extra={'spark.checkpoint.dir': sys.argv[1]}); "
            "reports.build_analytics_models(s, sys.argv[2]).count(); print('FILES', *reports.build_analytics_models("
            "s, sys.argv[2]).inputFiles())")
    folders = []
    for _ in range(2):
        run = subprocess.run([sys.executable, "-c", code, scratch, sf0001], capture_output=True, text=True, timeout=200,
                             cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
        folders.append(os.path.dirname(run.stdout.split("FILES ")[1].split()[0]))
    assert folders[0] == folders[1]
