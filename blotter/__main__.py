"""Command line: list the queries, or run one over a tables folder.

    python -m blotter list
    python -m blotter run category_counts /data/incidents --show 20
    python -m blotter sql questions.sql /data/incidents /data/answers
    python -m blotter report /data/export_csv /data/report
    spark-submit --py-files blotter.zip blotter/__main__.py run rolling_district_daily /data/incidents \
        --output /data/out/rolling

With ``--output`` the result is written as Parquet (replacing an earlier
result); otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from blotter import catalog

# Helpers of the catalog that are not queries.
_NOT_QUERIES = {"raw_incidents", "typed_incidents"}


def query_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(catalog, inspect.isfunction):
        if fn.__module__ == catalog.__name__ and not name.startswith("_") and name not in _NOT_QUERIES:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="blotter", description="Incident analytics on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("tables_dir", help="folder holding <table>.parquet files")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    report = sub.add_parser("report", help="write every report table from a folder of export CSV files")
    report.add_argument("export_folder")
    report.add_argument("out_folder")
    script = sub.add_parser("sql", help="run a file of SQL statements over incident_reports and store each result")
    script.add_argument("script")
    script.add_argument("tables_dir")
    script.add_argument("out_folder")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(query_names()))
        return 0
    if args.command == "report":
        from blotter.plans.jobs import report_from_export
        spark = SparkSession.builder.appName("blotter report").getOrCreate()
        report_from_export(spark, args.export_folder, args.out_folder).show(100, truncate=False)
        return 0
    if args.command == "sql":
        from blotter.plans.scripts import run_script
        spark = SparkSession.builder.appName("blotter sql").getOrCreate()
        with open(args.script, encoding="utf-8") as file:
            run_script(spark, catalog.raw_incidents(spark, args.tables_dir), file.read(), args.out_folder).show(1000, truncate=80)
        return 0
    if args.query not in query_names():
        parser.error(f"unknown query {args.query!r}; see 'python -m blotter list'")
    spark = SparkSession.builder.appName(f"blotter {args.query}").getOrCreate()
    result = getattr(catalog, args.query)(spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
