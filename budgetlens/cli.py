"""Command line: run and publish the budget report, or run any named job, with ``spark-submit`` or python.

    python -m budgetlens budget-report --data-dir DIR --output-dir OUT [--year 2025] [--month-end 12] \\
        [--mapping-csv FILE] [--revenue-forecast-csv FILE] [--expense-forecast-csv FILE] [--relabel 'ACCOUNT=GROUP']
    python -m budgetlens publish --data-dir DIR --publish-dir TABLES [--year 2025] [--month-end 12]
    python -m budgetlens run JOB --data-dir DIR --output-dir OUT [--set year=2024 --set month_end=6]

With ``--jdbc-url`` the report reads the ledger and both plan tables from a database. Any error
ends the run with exit status 1 after logging it.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable
from dataclasses import replace
from typing import Any

from budgetlens.functions.months import validate_month_end
from budgetlens.plans.inputs import DEFAULT_MONTH_END, DEFAULT_SNAPSHOT, DEFAULT_YEAR, BudgetInputs

log = logging.getLogger("budgetlens")


def job_parameters(job: Callable, settings: list[str]) -> dict[str, Any]:
    """``name=value`` texts as arguments of a job, each of the type that the parameter's default has."""
    known = {name: x.default for name, x in inspect.signature(job).parameters.items() if x.default is not inspect.Parameter.empty}
    found = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in known:
            raise ValueError(f"the job has no parameter {name!r}; known: {', '.join(known) or 'none'}")
        kind = type(known[name]) if isinstance(known[name], (int, float)) else int if name.endswith("years") else str
        found[name] = kind(value)
    return found


def report_inputs(spark, args: argparse.Namespace) -> BudgetInputs:
    """The report's tables, each from where the arguments say."""
    from budgetlens.sources import csv, tables
    from budgetlens.sources.jdbc import read_jdbc

    if args.jdbc_url:
        split = {}
        if args.jdbc_split:
            column, low, high, parts = args.jdbc_split
            split = {"partition_column": column, "lower_bound": low, "upper_bound": high, "num_partitions": int(parts)}
        src = BudgetInputs(read_jdbc(spark, args.jdbc_url, table="ledger_postings", **split),
                           *[read_jdbc(spark, args.jdbc_url, table=x) for x in ("expense_plan", "revenue_plan")],
                           tables.nature_mapping(spark, args.data_dir), tables.forecast_lines(spark, args.data_dir))
    else:
        src = BudgetInputs.from_dir(spark, args.data_dir, args.current_ledger, (args.year, args.year))
    if args.mapping_csv:
        src = replace(src, mapping=csv.read_mapping_csv(spark, args.mapping_csv))
    if args.revenue_forecast_csv or args.expense_forecast_csv:
        files = [csv.read_forecast_csv(spark, path, flow) for flow, path in (
            ("revenue", args.revenue_forecast_csv), ("expense", args.expense_forecast_csv)) if path]
        src = replace(src, forecast_lines=files[0] if len(files) == 1 else files[0].unionByName(files[1]))
    if args.relabel:
        src = replace(src, relabels=dict(x.split("=", 1) for x in args.relabel))
    return src


def parser() -> argparse.ArgumentParser:
    found = argparse.ArgumentParser(prog="budgetlens")
    commands = found.add_subparsers(dest="command", required=True)
    report = commands.add_parser("budget-report", help="cells, surplus/deficit, KPIs and report tables")
    publish = commands.add_parser("publish", help="the same tables, as the current run of a publishing folder")
    run = commands.add_parser("run", help="run one named job and write its result as Parquet")
    for command in (report, publish, run):
        command.add_argument("--data-dir", required=True)
        command.add_argument("--master", default=None)
    for command in (report, publish):
        command.add_argument("--year", type=int, default=DEFAULT_YEAR)
        command.add_argument("--snapshot", default=DEFAULT_SNAPSHOT)
        command.add_argument("--month-end", type=int, default=DEFAULT_MONTH_END)
    for command in (report, run):
        command.add_argument("--output-dir", required=True)
    publish.add_argument("--publish-dir", required=True)
    report.add_argument("--current-ledger", default=None, help="maintained current ledger (partitioned by posting month) to read instead")
    report.add_argument("--jdbc-url", default=None, help="database that holds the ledger and both plan tables")
    report.add_argument("--jdbc-split", nargs=4, metavar=("COLUMN", "LOW", "HIGH", "PARTS"),
                        help="read the ledger over several connections, cut by a numeric column")
    report.add_argument("--mapping-csv", default=None, help="mapping sheet to read instead of the table")
    report.add_argument("--revenue-forecast-csv", default=None, help="forecast file; with one given, the forecast table is not read")
    report.add_argument("--expense-forecast-csv", default=None)
    report.add_argument("--relabel", action="append", metavar="ACCOUNT=GROUP", help="group of a revenue account, in place of the built-in exception")
    run.add_argument("job")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    return found


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    try:
        if args.command != "run":
            validate_month_end(args.month_end)
        from pyspark.sql import SparkSession

        from budgetlens.plans.catalog import JOBS
        from budgetlens.plans.publish import publish_report, run_budget_report
        from budgetlens.session import RECOMMENDED_CONF
        if args.command == "run" and args.job not in JOBS:
            raise ValueError(f"unknown job {args.job!r}; known: {', '.join(sorted(JOBS))}")
        parameters = job_parameters(JOBS[args.job], args.set) if args.command == "run" else {}
        builder = SparkSession.builder.appName("budgetlens")
        if args.master:
            builder = builder.master(args.master)
        for key, value in RECOMMENDED_CONF.items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
        if args.command == "budget-report":
            written = run_budget_report(spark, args.data_dir, args.year, args.snapshot, args.month_end, args.output_dir,
                                        inputs=report_inputs(spark, args))
            log.info("wrote %s under %s", ", ".join(written), args.output_dir)
        elif args.command == "publish":
            publish_report(spark, args.data_dir, args.publish_dir, args.year, args.snapshot, args.month_end)
            log.info("published year %s through month %s in %s", args.year, args.month_end, args.publish_dir)
        else:
            JOBS[args.job](spark, args.data_dir, **parameters).write.mode("overwrite").parquet(args.output_dir)
            log.info("wrote %s to %s", args.job, args.output_dir)
        return 0
    except Exception:
        log.exception("budget report run failed")
        return 1


if __name__ == "__main__":
    sys.exit(main())
