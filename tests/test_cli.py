import os

from shoplens.__main__ import main, report_names


def test_lists_reports(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.split()
    assert "category_sales" in out and "churn_model_run" in out and out == report_names()


def test_runs_a_report_to_csv(spark, sf0001, scratch):
    out = os.path.join(scratch, "category_sales")
    assert main(["category_sales", "--input", sf0001, "--output", out, "--format", "csv"]) == 0
    assert any(f.endswith(".csv") for f in os.listdir(out))
