"""Summaries of reconciled cells: monthly surplus or deficit and KPI totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetlens.schemas import TOTAL

SUMMARY_GROUP = "SUPERÁVIT/DÉFICIT"  # label of the surplus/deficit row
CELL_MEASURES = ("planned", "actual", "forecast", "final_value")


def _signed(measure: str):
    sign = F.when(F.col("flow") == "revenue", F.lit(1)).when(F.col("flow") == "expense", F.lit(-1))
    return sign * F.col(measure)


def surplus_deficit(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue minus expense per ``(*by, month_num)`` for all four measures.

    Cells are resolved first and the rule is never re-applied to the totals.
    One aggregate with signed measures equals summing each flow and aligning
    the months with a missing side as 0, without the join.
    """
    by = list(by)
    flows = cells.where(F.col("flow").isin("revenue", "expense"))
    return (flows.groupBy(*by, "month_num")
            .agg(*[F.sum(_signed(m)).cast(TOTAL).alias(m) for m in CELL_MEASURES])
            .select(*by, F.lit(SUMMARY_GROUP).alias("grp"), "month_num", *CELL_MEASURES))


def monthly_totals(cells: DataFrame, flow: str) -> DataFrame:
    """The four measures of one flow summed per month (months with cells of that flow only)."""
    return (cells.where(F.col("flow") == flow).groupBy("month_num")
            .agg(*[F.sum(m).cast(TOTAL).alias(m) for m in CELL_MEASURES]))


def group_period_totals(cells: DataFrame) -> DataFrame:
    """Final value per flow and group summed over the cells given (through the cutoff)."""
    return cells.groupBy("flow", "grp").agg(F.sum("final_value").cast(TOTAL).alias("period_total"))


def _kpi_columns():
    revenue = F.coalesce(F.sum(F.when(F.col("flow") == "revenue", F.col("final_value"))), F.lit(0))
    expense = F.coalesce(F.sum(F.when(F.col("flow") == "expense", F.col("final_value"))), F.lit(0))
    return [revenue.cast(TOTAL).alias("revenue_total"), expense.cast(TOTAL).alias("expense_total"),
            (revenue - expense).cast(TOTAL).alias("net_result")]


def kpi_totals(cells: DataFrame) -> DataFrame:
    """Exactly one row: final revenue, final expense and their difference; 0 without cells."""
    return cells.agg(*_kpi_columns())


def entity_kpi_totals(cells: DataFrame) -> DataFrame:
    """KPI totals per entity with at least one cell."""
    return cells.groupBy("entity_id").agg(*_kpi_columns())


def kpi_by_cutoff(spark: SparkSession, cells: DataFrame) -> DataFrame:
    """KPI totals for every cutoff 1 to 12 from cells reconciled through December.

    Cells do not depend on the cutoff except through the month filter, so each
    month's totals are summed once and every cutoff adds up the months before
    it: a cell contributes to cutoffs ``month_num`` to 12, one with a month below 1 to all. A twelve-row spine of
    cutoffs keeps months without cells as zeros.
    """
    monthly = (cells.where(F.col("month_num") <= 12)
               .groupBy("month_num").agg(*_kpi_columns()[:2]))
    spread = (monthly.withColumn("month_end", F.explode(F.sequence(F.greatest(F.col("month_num"), F.lit(1)), F.lit(12))))
              .groupBy("month_end")
              .agg(F.sum("revenue_total").alias("revenue_total"),
                   F.sum("expense_total").alias("expense_total")))
    spine = spark.range(1, 13).select(F.col("id").cast("int").alias("month_end"))
    joined = spine.join(F.broadcast(spread), "month_end", "left")
    revenue = F.coalesce(F.col("revenue_total"), F.lit(0))
    expense = F.coalesce(F.col("expense_total"), F.lit(0))
    return joined.select("month_end", revenue.cast(TOTAL).alias("revenue_total"),
                         expense.cast(TOTAL).alias("expense_total"),
                         (revenue - expense).cast(TOTAL).alias("net_result"))
