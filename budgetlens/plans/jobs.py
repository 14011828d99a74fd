"""Report and analysis jobs over the input tables of one folder.

Each job takes the Spark session and the folder holding the input tables
(``<data_dir>/<table>.parquet``), plus its own parameters with defaults, and
returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetlens.functions.formatting import format_compact, format_currency
from budgetlens.functions.keys import normalize_key
from budgetlens.functions.months import validate_month_end
from budgetlens.functions.rules import actual_first_value, remaining
from budgetlens.operators import analysis as an
from budgetlens.operators import cube as cb
from budgetlens.operators import forecast as fc
from budgetlens.operators import learn
from budgetlens.operators import ledger as lg
from budgetlens.operators import mapping as mp
from budgetlens.operators import plan as pl
from budgetlens.operators import previews as pv
from budgetlens.operators import reconcile as rc
from budgetlens.operators import report as rp
from budgetlens.operators import risk as rk
from budgetlens.operators import similar as sl
from budgetlens.operators import summary as sm
from budgetlens.operators import tie_out as to
from budgetlens.plans.inputs import DEFAULT_MONTH_END, DEFAULT_SNAPSHOT, DEFAULT_YEAR, BudgetInputs
from budgetlens.schemas import TOTAL
from budgetlens.sources import tables

CELL_COLUMNS = ["flow", "grp", "month_num", "planned", "actual", "forecast", "final_value"]


def _inputs(spark: SparkSession, data_dir: str) -> BudgetInputs:
    return BudgetInputs.from_dir(spark, data_dir)


# --- actuals ---------------------------------------------------------------------------------

def actuals_by_group_month(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Ledger actuals per flow, reporting group and month of one year, from current postings."""
    return _inputs(spark, data_dir).actual_cells(year).select("flow", "grp", "month_num", "actual")


def actual_revenue(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Revenue actuals per account, stored group and month, with the group relabel; keys repeat.

    Ordered by group, then month, as the extract is read.
    """
    return lg.actual_revenue_extract(tables.ledger(spark, data_dir), year).orderBy("grp", "month_num")


def actual_expense(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Expense actuals per stored group spelling and month; keys repeat across spellings."""
    return lg.actual_expense_extract(tables.ledger(spark, data_dir), year).orderBy("grp", "month_num")


def ledger_year_extract(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every load of one year's revenue and expense postings, unchanged, plus the flow."""
    return lg.year_extract(tables.ledger(spark, data_dir), year)


def actuals_as_of(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                  instant: dt.datetime = dt.datetime(2026, 1, 31, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Actuals of one year as the warehouse knew them at a past instant."""
    known = tables.ledger(spark, data_dir).where(F.col("loaded_at") <= F.lit(instant))
    return lg.actuals(known, year).select("flow", "grp", "month_num", "actual")


def late_postings(spark: SparkSession, data_dir: str, close_days: int = 10) -> DataFrame:
    """Per entity and posting month, current postings loaded after the month's close."""
    return lg.late_postings(tables.ledger(spark, data_dir), close_days)


def ledger_exclusion_audit(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Rows and money of one year that each report rule drops or keeps, by reason."""
    return lg.exclusion_audit(tables.ledger(spark, data_dir), year)


def account_hierarchy_rollup(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """One year's current postings rolled up the four account levels with subtotals."""
    return lg.hierarchy_rollup(tables.ledger(spark, data_dir), year)


def cell_drilldown(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, flow: str = "expense",
                   grp: str = "CUSTOS OPERACIONAIS", month: int = 3) -> DataFrame:
    """The current postings behind one actual cell, with all their columns."""
    ledger = tables.ledger(spark, data_dir)
    scope = (lg.in_year("posting_date", year) & (F.month("posting_date") == month)
             & F.col("level1").isin(*lg.REPORT_CLASSES))
    rows = lg.current_postings(ledger, scope).withColumn("flow", lg.flow_of_class())
    in_cell = ((F.col("flow") == flow) & (F.month("posting_date") == month)
               & (lg.report_group(F.col("flow"), F.col("level3"), F.col("level4")) == grp))
    return rows.where(in_cell).select(*ledger.columns)


def year_over_year_actuals(spark: SparkSession, data_dir: str, year: int = 2026) -> DataFrame:
    """Actuals of a year beside the previous year, with the change, in one pass over the ledger."""
    both = lg.actuals_by_year(tables.ledger(spark, data_dir), year - 1, year)
    return an.year_over_year(both, year)


def posting_amount_quantiles(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Approximate median, 90th and 99th percentile of posting amounts per group of one year."""
    return an.amount_quantiles(tables.ledger(spark, data_dir), year)


def approx_distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads and approximate distinct postings per entity and posting month."""
    return an.distinct_postings(tables.ledger(spark, data_dir))


def format_compact_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct ledger amount with its compact report text."""
    amounts = tables.ledger(spark, data_dir).where(F.col("amount").isNotNull()).select("amount").distinct()
    return amounts.select("amount", format_compact("amount").alias("compact"))


def format_currency_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct ledger amount with its currency text."""
    amounts = tables.ledger(spark, data_dir).where(F.col("amount").isNotNull()).select("amount").distinct()
    return amounts.select("amount", format_currency("amount").alias("currency"))


# --- plan, mapping and forecast --------------------------------------------------------------

def map_plan(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
             year: int = DEFAULT_YEAR) -> DataFrame:
    """Planned amounts per flow, group and month of one snapshot and year, through the mapping."""
    return _inputs(spark, data_dir).planned_cells(snapshot, year)


def unmapped_plan_natures(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
                          year: int = DEFAULT_YEAR) -> DataFrame:
    """Plan natures reaching no reporting group, with the money that drops."""
    src = _inputs(spark, data_dir)
    return pl.unmapped_natures(pl.snapshot_lines(src.plan_lines(), snapshot, year), src.mapping)


def plan_by_unit_action(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
                        year: int = DEFAULT_YEAR) -> DataFrame:
    """Planned expense per unit, initiative, action and month, before any mapping."""
    lines = tables.expense_plan(spark, data_dir)
    return pl.plan_by_unit_action(pl.snapshot_lines(lines, snapshot, year))


def plan_snapshot_diff(spark: SparkSession, data_dir: str, snapshot_a: str = "PLANO 2024-2027 REV 1",
                       snapshot_b: str = DEFAULT_SNAPSHOT, year: int = DEFAULT_YEAR) -> DataFrame:
    """Two plan revisions side by side per flow, group and month, in one pass over the plan."""
    src = _inputs(spark, data_dir)
    lines = pl.snapshot_lines(src.plan_lines(), [snapshot_a, snapshot_b], year)
    return an.snapshot_diff(pl.map_plan(lines, src.mapping, by=["snapshot"]), snapshot_a, snapshot_b)


def plan_ingest(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
                year: int = DEFAULT_YEAR) -> DataFrame:
    """Usable plan lines of both tables for one snapshot and year (quarantine in the publishing job)."""
    src = _inputs(spark, data_dir)
    usable, _ = pl.plan_ingest(pl.snapshot_lines(src.plan_lines(), snapshot, year))
    return usable


def mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natures the mapping sends to more than one group or flow."""
    return mp.mapping_conflicts(tables.nature_mapping(spark, data_dir))


def mapping_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct usable mappings with their line counts."""
    valid, _ = mp.mapping_ingest(tables.nature_mapping(spark, data_dir))
    return valid


def forecast_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manual forecasts per flow, group and month, month labels decoded."""
    return _inputs(spark, data_dir).forecast_cells()


def forecast_month_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct forecast month label with the month it decodes to."""
    return fc.month_label_numbers(tables.forecast_lines(spark, data_dir))


def forecast_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated forecast lines (quarantine in the publishing job)."""
    valid, _ = fc.forecast_ingest(tables.forecast_lines(spark, data_dir))
    return valid


# --- reconciliation and reports --------------------------------------------------------------

def reconcile_cells(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                    snapshot: str = DEFAULT_SNAPSHOT, month_end: int = DEFAULT_MONTH_END) -> DataFrame:
    """One reconciled row per flow, group and month through the cutoff, ordered by month then group."""
    return sort_cells(_cells(spark, data_dir, year, snapshot, month_end))


def sort_cells(cells: DataFrame) -> DataFrame:
    """Cells in report order: month, then group (null last), then flow."""
    return cells.orderBy(F.col("month_num").asc_nulls_last(), F.col("grp").asc_nulls_last(), "flow")


def reconcile_keep_duplicates(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                              snapshot: str = DEFAULT_SNAPSHOT,
                              month_end: int = DEFAULT_MONTH_END) -> DataFrame:
    """Reconciliation where revenue actuals stay split by account and repeated keys multiply."""
    validate_month_end(month_end)
    src = _inputs(spark, data_dir)
    actual_rows = rc.keep_duplicate_actuals(lg.actual_expense_extract(src.ledger, year),
                                            lg.actual_revenue_extract(src.ledger, year))
    forecast_rows = rc.keep_duplicate_forecasts(fc.decoded_lines(src.forecast_lines))
    return rc.reconcile_keep_duplicates(src.planned_cells(snapshot, year), actual_rows, forecast_rows,
                                        month_end).select(*CELL_COLUMNS)


def resolve_actual_first(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                         snapshot: str = DEFAULT_SNAPSHOT, month_end: int = DEFAULT_MONTH_END) -> DataFrame:
    """Reconciled cells under the alternative rule: actual, else forecast, else plan."""
    validate_month_end(month_end)
    return _inputs(spark, data_dir).cells(year, snapshot, month_end, rule=actual_first_value).select(*CELL_COLUMNS)


def remaining_projection(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                         snapshot: str = DEFAULT_SNAPSHOT, month_end: int = DEFAULT_MONTH_END) -> DataFrame:
    """Reconciled cells plus what remains of the plan where an actual exists and no forecast."""
    cells = _cells(spark, data_dir, year, snapshot, month_end)
    return cells.withColumn("remaining", remaining(F.col("planned"), F.col("actual"), F.col("forecast")))


def _cells(spark, data_dir, year, snapshot, month_end):
    validate_month_end(month_end)
    return _inputs(spark, data_dir).cells(year, snapshot, month_end).select(*CELL_COLUMNS)


def monthly_totals(spark: SparkSession, data_dir: str, flow: str = "revenue", year: int = DEFAULT_YEAR,
                   snapshot: str = DEFAULT_SNAPSHOT, month_end: int = DEFAULT_MONTH_END) -> DataFrame:
    """The four measures of one flow summed per month, the two halves of the surplus/deficit."""
    return sm.monthly_totals(_cells(spark, data_dir, year, snapshot, month_end), flow)


def group_period_totals(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                        snapshot: str = DEFAULT_SNAPSHOT, month_end: int = DEFAULT_MONTH_END) -> DataFrame:
    """Final value per flow and group summed through the cutoff, the report tables' period total."""
    return sm.group_period_totals(_cells(spark, data_dir, year, snapshot, month_end))


def plan_lines(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
               year: int = DEFAULT_YEAR) -> DataFrame:
    """Both plan tables stacked by column name for one snapshot and year, duplicates kept."""
    return pl.snapshot_lines(_inputs(spark, data_dir).plan_lines(), snapshot, year)


def surplus_deficit(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                    snapshot: str = DEFAULT_SNAPSHOT, month_end: int = DEFAULT_MONTH_END) -> DataFrame:
    """Monthly revenue minus expense for all four measures, after cell resolution."""
    return sm.surplus_deficit(_cells(spark, data_dir, year, snapshot, month_end))


def kpi_totals(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
               snapshot: str = DEFAULT_SNAPSHOT, month_end: int = DEFAULT_MONTH_END) -> DataFrame:
    """Year-to-date final revenue, final expense and result."""
    return sm.kpi_totals(_cells(spark, data_dir, year, snapshot, month_end))


def kpi_by_cutoff(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                  snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """KPI totals for every cutoff 1 to 12 from one reconciliation."""
    return sm.kpi_by_cutoff(spark, _cells(spark, data_dir, year, snapshot, 12))


def report_matrix_revenue(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                          snapshot: str = DEFAULT_SNAPSHOT, month_end: int = DEFAULT_MONTH_END) -> DataFrame:
    """Revenue report table with a grand-total row."""
    return rp.report_matrix(_cells(spark, data_dir, year, snapshot, month_end), "revenue", month_end)


def report_matrix_expense(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                          snapshot: str = DEFAULT_SNAPSHOT, month_end: int = DEFAULT_MONTH_END) -> DataFrame:
    """Expense report table with a grand-total row."""
    return rp.report_matrix(_cells(spark, data_dir, year, snapshot, month_end), "expense", month_end)


def report_matrix_summary(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                          snapshot: str = DEFAULT_SNAPSHOT, month_end: int = DEFAULT_MONTH_END) -> DataFrame:
    """The surplus/deficit pivoted into one row, with a total row repeating it."""
    return rp.summary_matrix(surplus_deficit(spark, data_dir, year, snapshot, month_end), month_end)


def display_table(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                  snapshot: str = DEFAULT_SNAPSHOT, month_end: int = DEFAULT_MONTH_END) -> DataFrame:
    """The expense report table as compact money text."""
    return rp.display_table(report_matrix_expense(spark, data_dir, year, snapshot, month_end))


def kpi_display(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                snapshot: str = DEFAULT_SNAPSHOT, month_end: int = DEFAULT_MONTH_END) -> DataFrame:
    """KPI card texts in Brazilian currency format and the sign of the result."""
    return rp.kpi_display(kpi_totals(spark, data_dir, year, snapshot, month_end))


def final_value_branches(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                         snapshot: str = DEFAULT_SNAPSHOT, month_end: int = DEFAULT_MONTH_END) -> DataFrame:
    """Cells counted by the branch of the final-value rule that decided them."""
    return an.final_value_branches(_cells(spark, data_dir, year, snapshot, month_end))


def net_zero_cells(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                   snapshot: str = DEFAULT_SNAPSHOT, month_end: int = DEFAULT_MONTH_END) -> DataFrame:
    """Cells with postings netting to zero and no forecast, which fall back to plan."""
    validate_month_end(month_end)
    src = _inputs(spark, data_dir)
    return an.net_zero_cells(src.cells(year, snapshot, month_end), src.actual_cells(year))


def forecast_accuracy(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                      snapshot: str = DEFAULT_SNAPSHOT, month_end: int = DEFAULT_MONTH_END) -> DataFrame:
    """Forecast error in cells that have both a forecast and an actual."""
    return an.forecast_accuracy(_cells(spark, data_dir, year, snapshot, month_end))


def execution_rate(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                   snapshot: str = DEFAULT_SNAPSHOT, month_end: int = DEFAULT_MONTH_END) -> DataFrame:
    """Share of the plan executed per flow and group through the cutoff."""
    return an.execution_rate(_cells(spark, data_dir, year, snapshot, month_end))


def top_variance_groups(spark: SparkSession, data_dir: str, k: int = 5, year: int = DEFAULT_YEAR,
                        snapshot: str = DEFAULT_SNAPSHOT, month_end: int = DEFAULT_MONTH_END) -> DataFrame:
    """Per flow, the k groups whose final value departs most from plan."""
    return an.top_variance_groups(_cells(spark, data_dir, year, snapshot, month_end), k)


def ytd_running_totals(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                       snapshot: str = DEFAULT_SNAPSHOT, month_end: int = DEFAULT_MONTH_END) -> DataFrame:
    """Year-to-date running final value per flow and group."""
    return an.ytd_running_totals(_cells(spark, data_dir, year, snapshot, month_end))


def forecast_coverage(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                      snapshot: str = DEFAULT_SNAPSHOT) -> DataFrame:
    """Which groups appear in forecast, plan and actuals, per flow."""
    src = _inputs(spark, data_dir)
    return an.forecast_coverage(src.forecast_cells(), src.planned_cells(snapshot, year), src.actual_cells(year))


def duplicate_key_audit(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Cell keys that repeat before summing, in the revenue extract and in forecast lines."""
    src = _inputs(spark, data_dir)
    return an.duplicate_keys(lg.actual_revenue_extract(src.ledger, year), fc.decoded_lines(src.forecast_lines))


def normalize_group_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw group label of ledger, mapping and forecast with its normalised key."""
    src = _inputs(spark, data_dir)
    return an.group_label_sources(src.ledger, src.mapping, src.forecast_lines)


def near_duplicate_group_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group keys that differ only in spacing or punctuation, with the sources holding each.

    Ledger keys are the groups the actuals give for any year; mapping and
    forecast keys are their normalised group labels.
    """
    src = _inputs(spark, data_dir)
    current = (lg.current_postings(src.ledger, F.col("level1").isin(*lg.REPORT_CLASSES),
                                   ["level1", "level3", "level4"])
               .withColumn("flow", lg.flow_of_class()))
    ledger_keys = (current.select("flow", "level3", "level4").distinct()
                   .select(F.lit("ledger").alias("source"),
                           lg.report_group(F.col("flow"), F.col("level3"), F.col("level4")).alias("key")))
    mapping_keys = src.mapping.select(F.lit("mapping").alias("source"), normalize_key("grp").alias("key"))
    forecast_keys = src.forecast_lines.select(F.lit("forecast").alias("source"), normalize_key("grp").alias("key"))
    return an.near_duplicate_keys(ledger_keys.unionByName(mapping_keys).unionByName(forecast_keys))


# --- per entity ------------------------------------------------------------------------------

def _entity_cells(spark, data_dir, year, snapshot, month_end):
    validate_month_end(month_end)
    return _inputs(spark, data_dir).cells(year, snapshot, month_end, by=["entity_id"])


def budget_report_by_entity_cells(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                                  snapshot: str = DEFAULT_SNAPSHOT,
                                  month_end: int = DEFAULT_MONTH_END) -> DataFrame:
    """Reconciled cells with the entity as an extra key in every source."""
    return _entity_cells(spark, data_dir, year, snapshot, month_end).select("entity_id", *CELL_COLUMNS)


def entity_kpi_totals(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                      snapshot: str = DEFAULT_SNAPSHOT, month_end: int = DEFAULT_MONTH_END) -> DataFrame:
    """KPI totals per entity."""
    return sm.entity_kpi_totals(_entity_cells(spark, data_dir, year, snapshot, month_end))


def entity_surplus_deficit(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                           snapshot: str = DEFAULT_SNAPSHOT, month_end: int = DEFAULT_MONTH_END) -> DataFrame:
    """Monthly surplus or deficit per entity."""
    out = sm.surplus_deficit(_entity_cells(spark, data_dir, year, snapshot, month_end), by=["entity_id"])
    return out.select("entity_id", "month_num", "grp", "planned", "actual", "forecast", "final_value")


def entity_report_matrices(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                           snapshot: str = DEFAULT_SNAPSHOT, month_end: int = DEFAULT_MONTH_END) -> DataFrame:
    """Revenue and expense report tables per entity, each with its own total row."""
    cells = _entity_cells(spark, data_dir, year, snapshot, month_end)
    return rp.report_matrix(cells.where(F.col("flow").isin("revenue", "expense")), None, month_end, by=["entity_id", "flow"])


# --- plan cube -------------------------------------------------------------------------------

def cube_export_ingest(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT,
                       year: int = DEFAULT_YEAR) -> DataFrame:
    """Typed plan lines of one snapshot and year from the flattened cube export."""
    return cb.cube_ingest(tables.cube_export(spark, data_dir), snapshot, year)


def cube_period_aggregate(spark: SparkSession, data_dir: str, start: int = 202001,
                          end: int = 202612) -> DataFrame:
    """Total adjusted plan value per entity and revision over an inclusive year-month range."""
    return cb.period_aggregate(cb.parse_cube_export(tables.cube_export(spark, data_dir)), start, end)


def cube_slice(spark: SparkSession, data_dir: str, entity_code: str = "26", start: int = 202001,
               end: int = 202612) -> DataFrame:
    """Non-empty plan cells of one entity over a period, by the eight attribute captions."""
    return cb.cube_slice(cb.parse_cube_export(tables.cube_export(spark, data_dir)), entity_code, start, end)


def cube_vs_plan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube export against the expense plan per revision, year and nature code."""
    lines = cb.parse_cube_export(tables.cube_export(spark, data_dir))
    return cb.cube_vs_plan(lines, tables.expense_plan(spark, data_dir))


def coerce_month_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct month captions of the cube export with the month each parses to."""
    return cb.month_caption_values(tables.cube_export(spark, data_dir))


# --- learned forecast ------------------------------------------------------------------------

def learned_month_forecast(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month_end: int = 6,
                           history_years: int | None = None) -> DataFrame:
    """Each entity's actuals per flow and group predicted for the months after the cutoff."""
    return learn.seasonal_forecast(tables.ledger(spark, data_dir), year, month_end, history_years)


def plan_execution_by_unit(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, snapshot: str = DEFAULT_SNAPSHOT,
                           month_end: int = DEFAULT_MONTH_END) -> DataFrame:
    """Planned against actual expense per unit and action through the cutoff."""
    lines = pl.snapshot_lines(tables.expense_plan(spark, data_dir), snapshot, year)
    return an.plan_execution_by_unit(lines, tables.read_table(spark, data_dir, "unit_postings"), year, month_end)


def missing_group_suggestions(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Postings without a reporting group, each with the group its account usually has."""
    return an.missing_group_suggestions(tables.ledger(spark, data_dir), year)


def cube_period_aggregate_by_entity_range(spark: SparkSession, data_dir: str, start: int = 202407, end: int = 202606) -> DataFrame:
    """Cube total beside expense-plan total per entity and revision over any year-month range."""
    return cb.period_comparison(cb.parse_cube_export(tables.cube_export(spark, data_dir)), tables.expense_plan(spark, data_dir), start, end)


def report_preview_history(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, snapshot: str = DEFAULT_SNAPSHOT,
                           close_days: int = 10) -> DataFrame:
    """The year's twelve monthly previews as they stood at each close, and how cells changed between them."""
    src = _inputs(spark, data_dir)
    return pv.preview_history(src.ledger, src.planned_cells(snapshot, year), src.forecast_cells(), year, close_days, src.relabels)


def unmapped_nature_suggestions(spark: SparkSession, data_dir: str, snapshot: str = DEFAULT_SNAPSHOT, year: int = DEFAULT_YEAR,
                                least: float = 0.5) -> DataFrame:
    """For each plan nature that reaches no group, the mapped nature whose text is most alike."""
    lost = unmapped_plan_natures(spark, data_dir, snapshot, year).where("nature_key IS NOT NULL")
    summed = lost.groupBy("nature_key").agg(F.sum("amount").cast(TOTAL).alias("amount"))
    return sl.suggest_mappings(summed, mapping_ingest(spark, data_dir), least)


def report_tie_out(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, snapshot: str = DEFAULT_SNAPSHOT,
                   month_end: int = DEFAULT_MONTH_END) -> DataFrame:
    """Per entity and source, the money lost, counted again, decisive or overruled between the sources and the report."""
    validate_month_end(month_end)
    return to.report_tie_out(*_inputs(spark, data_dir).lines_and_cells(year, snapshot, month_end))


def year_end_deficit_risk(spark: SparkSession, data_dir: str, year: int = 2026, snapshot: str = DEFAULT_SNAPSHOT,
                          last_closed: int = 6) -> DataFrame:
    """Each entity's chance to close the year in deficit, and the range of its result."""
    validate_month_end(last_closed)
    return rk.year_end_deficit_risk(_inputs(spark, data_dir).monthly_results(year - 2, year, snapshot), year, last_closed)
