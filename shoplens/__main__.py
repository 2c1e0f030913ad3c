"""Run one report from the command line and store its rows.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/ckpt \\
        -m shoplens category_sales --input s3://bucket/shop --output s3://bucket/out/category_sales

``--format`` is ``parquet`` (default) or ``csv``; ``--list`` prints the
report names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shoplens import reports
from shoplens.session import build_session
from shoplens.sources.sinks import write_csv


def report_names() -> list[str]:
    return sorted(name for name, fn in vars(reports).items()
                  if inspect.isfunction(fn) and fn.__module__ == reports.__name__
                  and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplens", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?", help="report to run")
    parser.add_argument("--input", help="folder holding the shop tables")
    parser.add_argument("--output", help="where to store the report's rows")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--list", action="store_true", help="print the report names and exit")
    args = parser.parse_args(argv)
    if args.list or not args.report:
        print("\n".join(report_names()))
        return 0
    if args.report not in report_names():
        parser.error(f"unknown report {args.report!r}")
    if not (args.input and args.output):
        parser.error("--input and --output are required")
    spark = build_session(app_name=f"shoplens-{args.report}")
    df = getattr(reports, args.report)(spark, args.input)
    if args.format == "csv":
        write_csv(df, args.output)
    else:
        df.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
