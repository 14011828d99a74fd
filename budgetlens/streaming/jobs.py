"""Stream jobs over the ledger table of a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from budgetlens.plans.inputs import DEFAULT_SNAPSHOT, BudgetInputs
from budgetlens.session import run_folder
from budgetlens.sources.tables import is_folder, table_path
from budgetlens.streaming.ledger import ACTUALS_FROM, run_ledger_stream
from budgetlens.streaming.report import run_live_report


def _loads(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """The folder that holds the ledger's files, and which of its files they are."""
    ledger = table_path(data_dir, "ledger_postings")
    return (ledger, "*.parquet") if is_folder(spark, ledger) else (data_dir, ledger.rpartition("/")[2])


def ledger_merge(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The current ledger (one row per posting, newest load wins) maintained from the load stream."""
    source, files = _loads(spark, data_dir)
    return run_ledger_stream(spark, source, root or run_folder(spark, "ledger_stream"), files).current()


def ledger_stream_actuals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Actuals per entity, year, month, flow and group maintained from the load stream."""
    source, files = _loads(spark, data_dir)
    ledger = run_ledger_stream(spark, source, root or run_folder(spark, "ledger_stream"), files, columns=ACTUALS_FROM)
    return ledger.actuals().drop("postings")


def live_report_all_years(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT, root: str | None = None) -> DataFrame:
    """Every entity's budget report for every year, brought up to date with the load stream."""
    source, files = _loads(spark, data_dir)
    report = run_live_report(spark, source, root or run_folder(spark, "live_report"), BudgetInputs.from_dir(spark, data_dir), snapshot, files)
    return report.rows().select("entity_id", "year_num", "flow", "grp", "month_num", "planned", "actual", "forecast", "final_value")
