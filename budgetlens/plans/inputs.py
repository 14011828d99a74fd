"""The report's input tables and the per-source cells every report is built from."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetlens.functions.keys import normalize_key
from budgetlens.functions.rules import final_value
from budgetlens.operators import forecast as fc
from budgetlens.operators import ledger as lg
from budgetlens.operators import plan as pl
from budgetlens.operators.reconcile import Rule, reconcile
from budgetlens.operators.summary import surplus_deficit
from budgetlens.schemas import TOTAL
from budgetlens.sources import csv, tables

DEFAULT_YEAR = 2025
DEFAULT_SNAPSHOT = "PLANO 2024-2027 REV 2"
DEFAULT_MONTH_END = 12


@dataclass(frozen=True)
class BudgetInputs:
    """The five tables a budget report reads."""

    ledger: DataFrame
    expense_plan: DataFrame
    revenue_plan: DataFrame
    mapping: DataFrame
    forecast_lines: DataFrame
    ledger_resolved: bool = False
    """True when ``ledger`` is a maintained current ledger (one row per posting)."""
    relabels: dict[str, str] = field(default_factory=lambda: dict(lg.REVENUE_GROUP_OVERRIDES))
    """Upper-cased revenue account -> reporting group that replaces its own."""

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, current_ledger: str | None = None,
                 years: tuple[int, int] | None = None) -> BudgetInputs:
        """Tables of a folder; ``current_ledger`` names a maintained current ledger to use
        instead of resolving the ledger's loads, read only for ``years`` when given."""
        if current_ledger is None:
            ledger, resolved = tables.ledger(spark, data_dir), False
        else:
            first, last = years if years else (None, None)
            ledger, resolved = lg.read_current_ledger(spark, current_ledger, first, last), True
        return cls(ledger, tables.expense_plan(spark, data_dir), tables.revenue_plan(spark, data_dir),
                   tables.nature_mapping(spark, data_dir), tables.forecast_lines(spark, data_dir), resolved)

    @classmethod
    def from_sheets(cls, spark: SparkSession, data_dir: str, relabels: dict[str, str] | None = None) -> BudgetInputs:
        """Ledger and plans of a folder, with the mapping and the forecasts from the CSV texts beside them.

        Every typed line counts, repeated ones too, whichever file of its flow it stands in.
        """
        mapping = csv.parse_sheets(tables.read_table(spark, data_dir, "mapping_sheet"), "nature string, grp string, flow string")
        files = tables.read_optional_table(spark, data_dir, "forecast_files")
        typed = csv.parse_sheets(files, "grp string, month_label string, typed string", number="line_id")
        line = F.shiftleft("file_id", 32) + F.col("line_id")
        forecasts = typed.select(line.alias("line_id"), "entity_id", "flow", "grp", "month_label", fc.typed_amount("typed").alias("amount"))
        found = cls(tables.ledger(spark, data_dir), tables.expense_plan(spark, data_dir), tables.revenue_plan(spark, data_dir), mapping, forecasts)
        return found if relabels is None else replace(found, relabels=relabels)

    def plan_lines(self) -> DataFrame:
        return pl.stack_plan(self.expense_plan, self.revenue_plan)

    def actual_cells(self, year: int, by: Sequence[str] = ()) -> DataFrame:
        return lg.actuals(self.ledger, year, by, self.relabels, self.ledger_resolved)

    def planned_cells(self, snapshot: str, year: int, by: Sequence[str] = ()) -> DataFrame:
        return pl.map_plan(pl.snapshot_lines(self.plan_lines(), snapshot, year), self.mapping, by)

    def forecast_cells(self, by: Sequence[str] = ()) -> DataFrame:
        return fc.forecast_cells(self.forecast_lines, by)

    def cells(self, year: int, snapshot: str, month_end: int, by: Sequence[str] = (),
              rule: Rule = final_value) -> DataFrame:
        """Reconciled cells per ``(*by, flow, grp, month_num)`` through ``month_end``.

        The reconciliation sums every measure per cell, so each source is handed
        over at its finest pre-aggregated level (per raw label, mapping route or
        forecast line) and the single grouping of the reconciliation does the
        rest: one shuffle of partial sums instead of one per source and another
        for the cells.
        """
        planned = pl.map_plan(pl.snapshot_lines(self.plan_lines(), snapshot, year), self.mapping, by, summed=False)
        actual = lg.actuals(self.ledger, year, by, self.relabels, self.ledger_resolved, summed=False).drop("postings")
        forecast = fc.forecast_cells(self.forecast_lines, by, summed=False)
        return reconcile(planned, actual, forecast, month_end, by, rule)

    def lines_and_cells(self, year: int, snapshot: str, month_end: int) -> tuple[DataFrame, DataFrame]:
        """Money of each source's lines per entity, in total and as far as it reaches the report, and the report's cells.

        Ledger lines are those whose class is a report class but for case and outer white space. They
        are resolved once, and both results are built from them.
        """
        scope = lg.in_year("posting_date", year) & normalize_key("level1").isin(*lg.REPORT_CLASSES)
        current = lg.current_postings(self.ledger, scope, ["entity_id", *lg.ACTUAL_COLUMNS], self.ledger_resolved)
        cells = replace(self, ledger=current, ledger_resolved=True).cells(year, snapshot, month_end, ["entity_id"])
        mapped = pl.usable_mapping(self.mapping).select(F.col("nature_key").alias("_mapped")).distinct()
        plan = pl.snapshot_lines(self.plan_lines(), snapshot, year).groupBy("entity_id", "nature", "month_num").agg(F.sum("amount").alias("amount"))
        plan = plan.join(mapped, normalize_key("nature") == F.col("_mapped"), "left")

        def told(lines: DataFrame, source: str, reaches: Column) -> DataFrame:
            return lines.groupBy("entity_id").agg(F.sum("amount").alias("total"), F.sum(F.when(reaches, F.col("amount"))).alias("reached")).select(
                "entity_id", F.lit(source).alias("source"), F.col("total").cast(TOTAL), F.col("reached").cast(TOTAL))

        return told(current, "ledger", F.col("level1").isin(*lg.REPORT_CLASSES) & (F.month("posting_date") <= month_end)).unionByName(
            told(plan, "plan", F.col("_mapped").isNotNull() & (F.col("month_num") <= month_end))).unionByName(
            told(fc.decoded_lines(self.forecast_lines), "forecast", F.col("month_num") <= month_end)), cells

    def monthly_results(self, first_year: int, last_year: int, snapshot: str) -> DataFrame:
        """Planned and actual result (revenue less expense) per ``entity_id``, ``year_num`` and ``month_num``.

        All years are read in one pass. Forecasts carry no year; they add their months to the last one.
        """
        by = ["entity_id", "year_num"]
        lines = self.plan_lines().where((F.col("snapshot") == snapshot) & F.col("year_num").between(first_year, last_year))
        actual = lg.actuals_by_year(self.ledger, first_year, last_year, ["entity_id"], self.relabels, self.ledger_resolved, summed=False)
        forecast = fc.forecast_cells(self.forecast_lines, ["entity_id"], summed=False).withColumn("year_num", F.lit(last_year))
        cells = reconcile(pl.map_plan(lines, self.mapping, by, summed=False), actual, forecast, by=by)
        return surplus_deficit(cells, by).select(*by, "month_num", "planned", "actual")
