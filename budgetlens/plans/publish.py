"""Jobs that write their outputs: the whole budget report, its per-entity form, run publishing
and the validated inputs."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from budgetlens.functions.keys import normalize_key
from budgetlens.functions.months import validate_month_end
from budgetlens.operators import drivers as dr
from budgetlens.operators import forecast as fc
from budgetlens.operators import ledger as lg
from budgetlens.operators import mapping as mp
from budgetlens.operators import outliers as ol
from budgetlens.operators import plan as pl
from budgetlens.operators import previews as pv
from budgetlens.operators import report as rp
from budgetlens.operators import reversals as rv
from budgetlens.operators import spread as sp
from budgetlens.operators import summary as sm
from budgetlens.plans.inputs import DEFAULT_MONTH_END, DEFAULT_SNAPSHOT, DEFAULT_YEAR, BudgetInputs
from budgetlens.schemas import TABLES, TOTAL
from budgetlens.session import run_folder
from budgetlens.sources import csv, sinks, tables
from budgetlens.sources.tables import exists

CELL_COLUMNS = ["flow", "grp", "month_num", "planned", "actual", "forecast", "final_value"]


def budget_report_outputs(cells: DataFrame, month_end: int) -> dict[str, DataFrame]:
    """The side outputs of one run, all derived from the same reconciled cells."""
    surplus = sm.surplus_deficit(cells)
    return {
        "surplus_deficit": surplus,
        "kpis": sm.kpi_totals(cells),
        "matrix_revenue": rp.report_matrix(cells, "revenue", month_end),
        "matrix_expense": rp.report_matrix(cells, "expense", month_end),
        "matrix_summary": rp.summary_matrix(surplus, month_end),
    }


def run_budget_report(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                      snapshot: str = DEFAULT_SNAPSHOT, month_end: int = DEFAULT_MONTH_END,
                      output_dir: str | None = None, current_ledger: str | None = None,
                      inputs: BudgetInputs | None = None) -> dict[str, DataFrame]:
    """The whole budget-versus-actuals run: cells, surplus/deficit, KPIs and three report tables.

    The cutoff is validated before any table is read. The reconciled cells are
    written first and every side output is computed from the written cells, so
    the six outputs agree with each other and the expensive ledger work runs
    once. ``current_ledger`` names a maintained current ledger to read (only
    the report year's partitions) instead of resolving the ledger's loads.
    ``inputs`` gives the tables themselves, wherever they were read, in place of ``data_dir``.
    Returns each written table, read back.
    """
    validate_month_end(month_end)
    out = (output_dir or run_folder(spark, "budget_report")).rstrip("/")
    src = inputs or BudgetInputs.from_dir(spark, data_dir, current_ledger, (year, year))
    cells = sinks.write_and_read(spark, src.cells(year, snapshot, month_end).select(*CELL_COLUMNS), f"{out}/cells")
    outputs = budget_report_outputs(cells, month_end)
    written = {"cells": cells}
    written.update(sinks.write_all(spark, {name: (df, f"{out}/{name}") for name, df in outputs.items()}))
    return written


def budget_report(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                  snapshot: str = DEFAULT_SNAPSHOT, month_end: int = DEFAULT_MONTH_END) -> DataFrame:
    """Run the whole report into a fresh folder under the shared folder and return its cells."""
    return run_budget_report(spark, data_dir, year, snapshot, month_end)["cells"]


def run_budget_report_by_entity(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                                snapshot: str = DEFAULT_SNAPSHOT, month_end: int = DEFAULT_MONTH_END,
                                output_dir: str | None = None) -> dict[str, DataFrame]:
    """The report for every entity in one run: per-entity cells, KPI rows and surplus/deficit."""
    validate_month_end(month_end)
    out = (output_dir or run_folder(spark, "budget_report_by_entity")).rstrip("/")
    src = BudgetInputs.from_dir(spark, data_dir)
    cells = sinks.write_and_read(spark, src.cells(year, snapshot, month_end, by=["entity_id"])
                                 .select("entity_id", *CELL_COLUMNS), f"{out}/cells")
    surplus = sm.surplus_deficit(cells, by=["entity_id"]).select(
        "entity_id", "month_num", "grp", "planned", "actual", "forecast", "final_value")
    written = sinks.write_all(spark, {"kpis": (sm.entity_kpi_totals(cells), f"{out}/kpis"),
                                      "surplus_deficit": (surplus, f"{out}/surplus_deficit")})
    return {"cells": cells, **written}


def budget_report_by_entity(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                            snapshot: str = DEFAULT_SNAPSHOT, month_end: int = DEFAULT_MONTH_END) -> DataFrame:
    """Run the per-entity report into a fresh folder and return its cells."""
    return run_budget_report_by_entity(spark, data_dir, year, snapshot, month_end)["cells"]


PUBLISHED_TABLES = ("cells", "surplus_deficit", "kpis", "matrix_revenue", "matrix_expense", "matrix_summary")


HISTORY = "run_no int, run_id string, year_num int, snapshot string, month_end int, table_name string, row_count bigint"


def publish_report(spark: SparkSession, data_dir: str, publish_dir: str, year: int = DEFAULT_YEAR,
                   snapshot: str = DEFAULT_SNAPSHOT, month_end: int = DEFAULT_MONTH_END) -> DataFrame:
    """Publish one run's six report tables beside those of earlier runs.

    Every run writes its tables to folders of its own; recording the run in the
    history is the last step and makes it the current one for its parameters. A
    run that fails is not recorded, so readers (:func:`published_table`) go on
    seeing all six earlier tables. Runs of one publishing folder follow each
    other, as a run's number is one more than the last. Returns one row per
    table with the rows written.
    """
    validate_month_end(month_end)
    root, run_id = publish_dir.rstrip("/"), uuid.uuid4().hex
    cells = BudgetInputs.from_dir(spark, data_dir).cells(year, snapshot, month_end).select(*CELL_COLUMNS)
    written = {"cells": sinks.write_and_read(spark, cells, f"{root}/cells/run_id={run_id}")}
    outputs = budget_report_outputs(written["cells"], month_end)
    written.update(sinks.write_all(spark, {name: (df, f"{root}/{name}/run_id={run_id}") for name, df in outputs.items()}))
    last = publish_history(spark, root).agg(F.coalesce(F.max("run_no"), F.lit(0))).first()[0]
    rows = [(last + 1, run_id, year, snapshot, month_end, name, written[name].count()) for name in PUBLISHED_TABLES]
    record = spark.createDataFrame(rows, HISTORY)
    record.coalesce(1).write.mode("append").parquet(f"{root}/history")
    return record.select("table_name", "row_count")


def publish_history(spark: SparkSession, publish_dir: str) -> DataFrame:
    """Every published run and table; ``replaced_by`` is the next run with the same parameters."""
    path = f"{publish_dir.rstrip('/')}/history"
    runs = spark.read.schema(HISTORY).parquet(path) if exists(spark, path) else spark.createDataFrame([], HISTORY)
    same = Window.partitionBy("year_num", "snapshot", "month_end", "table_name").orderBy("run_no")
    return runs.withColumn("replaced_by", F.lead("run_no").over(same))


def published_table(spark: SparkSession, publish_dir: str, name: str) -> DataFrame:
    """Rows of one published table from all current runs, with each run's parameters."""
    current = publish_history(spark, publish_dir).where((F.col("table_name") == name) & F.col("replaced_by").isNull())
    runs = current.select("run_id", "year_num", "snapshot", "month_end").collect()
    rows = None
    for run in runs:
        table = spark.read.parquet(f"{publish_dir.rstrip('/')}/{name}/run_id={run.run_id}").select(
            "*", F.lit(run.year_num).alias("year"), F.lit(run.snapshot).alias("snapshot"), F.lit(run.month_end).alias("month_end"))
        rows = table if rows is None else rows.unionByName(table, allowMissingColumns=True)
    if rows is None:
        raise ValueError(f"{publish_dir} has no published {name}")
    return rows


def report_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the default run into a publishing folder under the shared folder."""
    return publish_report(spark, data_dir, run_folder(spark, "report_publish"))


DEFAULT_RUNS = ((2025, DEFAULT_SNAPSHOT, 12), (2024, DEFAULT_SNAPSHOT, 6), (2025, DEFAULT_SNAPSHOT, 12))


def report_publish_history(spark: SparkSession, data_dir: str, runs: Sequence[tuple[int, str, int]] = DEFAULT_RUNS) -> DataFrame:
    """Publish some runs in order into a new publishing folder and return their history."""
    folder = run_folder(spark, "report_publish_history")
    for year, snapshot, month_end in runs:
        publish_report(spark, data_dir, folder, year, snapshot, month_end)
    return publish_history(spark, folder).drop("run_id")


def ingest_forecast(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate forecast lines; write the validated table and the quarantine; return the former."""
    out = (output_dir or run_folder(spark, "forecast_ingest")).rstrip("/")
    valid, quarantine = fc.forecast_ingest(tables.forecast_lines(spark, data_dir))
    sinks.write_table(quarantine, f"{out}/quarantine")
    return sinks.write_and_read(spark, valid, f"{out}/forecast")


def ingest_mapping(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate the mapping; write distinct usable mappings, the quarantine and the conflicts."""
    out = (output_dir or run_folder(spark, "mapping_ingest")).rstrip("/")
    mapping = tables.nature_mapping(spark, data_dir)
    valid, quarantine = mp.mapping_ingest(mapping)
    sinks.write_table(quarantine, f"{out}/quarantine")
    sinks.write_table(mp.mapping_conflicts(mapping), f"{out}/conflicts")
    return sinks.write_and_read(spark, valid, f"{out}/mapping")


def ingest_plan(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT, year: int = DEFAULT_YEAR,
                output_dir: str | None = None) -> DataFrame:
    """Stack and validate one snapshot and year of plan lines; write the lines and the quarantine."""
    out = (output_dir or run_folder(spark, "plan_ingest")).rstrip("/")
    lines = pl.stack_plan(tables.expense_plan(spark, data_dir), tables.revenue_plan(spark, data_dir))
    usable, quarantine = pl.plan_ingest(pl.snapshot_lines(lines, snapshot, year))
    sinks.write_table(quarantine, f"{out}/quarantine")
    return sinks.write_and_read(spark, usable, f"{out}/plan_lines")


def ingest_forecast_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate the lines of all forecast CSV files; write them and the quarantine; return the former."""
    out = (output_dir or run_folder(spark, "forecast_csv_ingest")).rstrip("/")
    lines = csv.parse_sheets(tables.read_optional_table(spark, data_dir, "forecast_files"), "grp string, month_label string, typed string")
    valid, quarantine = fc.typed_forecast_ingest(lines)
    sinks.write_table(quarantine, f"{out}/quarantine")
    return sinks.write_and_read(spark, valid, f"{out}/forecast")


def ingest_mapping_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate the mapping typed as a CSV sheet; write the usable mappings and the quarantine."""
    out = (output_dir or run_folder(spark, "mapping_csv_ingest")).rstrip("/")
    lines = csv.parse_sheets(tables.read_table(spark, data_dir, "mapping_sheet"), "nature string, grp string, flow string")
    valid, quarantine = mp.mapping_ingest(lines)
    sinks.write_table(quarantine, f"{out}/quarantine")
    return sinks.write_and_read(spark, valid, f"{out}/mapping")


def budget_report_from_csv(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, snapshot: str = DEFAULT_SNAPSHOT,
                           month_end: int = DEFAULT_MONTH_END, relabels: dict[str, str] | None = None) -> DataFrame:
    """Run the whole report with the mapping and the forecasts as people typed them, and return its cells."""
    validate_month_end(month_end)
    inputs = BudgetInputs.from_sheets(spark, data_dir, relabels)
    return run_budget_report(spark, data_dir, year, snapshot, month_end, inputs=inputs)["cells"]


def variance_drivers(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, snapshot: str = DEFAULT_SNAPSHOT,
                     month_end: int = DEFAULT_MONTH_END) -> DataFrame:
    """The few groups, entities or months that explain each flow's gap between actual and plan."""
    validate_month_end(month_end)
    cells = BudgetInputs.from_dir(spark, data_dir).cells(year, snapshot, month_end, by=["entity_id"])
    return dr.variance_drivers(sinks.write_and_read(spark, cells, run_folder(spark, "variance_drivers")))


def reversal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reversal with the posting that it cancels."""
    return rv.reversal_pairs(tables.ledger(spark, data_dir), lambda rows: sinks.write_and_read(spark, rows, run_folder(spark, "reversal_pairs")))


def unusual_postings(spark: SparkSession, data_dir: str, k: float = 5.0) -> DataFrame:
    """Postings far larger or smaller than their account usually has."""
    rows = lg.current_postings(tables.ledger(spark, data_dir), None, ["posting_id", "entity_id", "level4", "amount"]).where("amount != 0")
    named = rows.select("posting_id", "entity_id", normalize_key("level4").alias("account"), "amount")
    return ol.unusual_postings(sinks.write_and_read(spark, named, run_folder(spark, "unusual_postings")), k)


def plan_spread_to_months(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT, year: int = DEFAULT_YEAR,
                          output_dir: str | None = None) -> DataFrame:
    """Write both plan tables with a month in every line, and return the lines' months and amounts.

    The folder written holds ``expense_plan.parquet`` and ``revenue_plan.parquet``, which a report can
    read in place of the original plan tables.
    """
    out = (output_dir or run_folder(spark, "plan_spread")).rstrip("/")
    src = BudgetInputs.from_dir(spark, data_dir)
    weights = sp.month_weights(src.actual_cells(year - 1), src.mapping)
    lines = sinks.write_and_read(spark, sp.spread_to_months(pl.snapshot_lines(src.plan_lines(), snapshot, year), weights), f"{out}/plan_lines")
    for source in ("expense", "revenue"):
        own = lines.where(F.col("source_table") == source).select(*TABLES[f"{source}_plan"].names)
        sinks.write_table(own, tables.table_path(out, f"{source}_plan"))
    return lines.select("source_table", "line_id", "month_num", "amount")


def projection_backtest(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, snapshot: str = DEFAULT_SNAPSHOT,
                        close_days: int = 10, output_dir: str | None = None) -> DataFrame:
    """Compare each monthly preview, taken as a projection of the whole year, with what the year became.

    Writes the comparison to ``projections``, and its total absolute error per preview month and rule to ``errors``.
    """
    out = (output_dir or run_folder(spark, "projection_backtest")).rstrip("/")
    src = BudgetInputs.from_dir(spark, data_dir)
    found = sinks.write_and_read(spark, pv.projection_backtest(
        src.ledger, src.planned_cells(snapshot, year), src.forecast_cells(), src.actual_cells(year), year, close_days, src.relabels), f"{out}/projections")
    errors = found.groupBy("preview_month", "rule").agg(F.sum(F.abs("error")).cast(TOTAL).alias("absolute_error"))
    sinks.write_table(errors, f"{out}/errors")
    return found
