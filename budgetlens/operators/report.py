"""Report tables: one row per group with each month's measures, a period total and a total row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.functions.formatting import format_compact, format_currency, result_sign
from budgetlens.functions.months import MONTH_LABELS, validate_month_end
from budgetlens.operators.summary import SUMMARY_GROUP
from budgetlens.schemas import TOTAL

TOTAL_ROW = "TOTAL GERAL"  # label of the grand-total row
MATRIX_METRICS = ("actual", "planned", "forecast")


def matrix_columns(month_end: int) -> list[str]:
    """Month columns in report order: months 1 to ``month_end``, each as actual, planned, forecast."""
    return [f"{MONTH_LABELS[m - 1]}_{x}" for m in range(1, month_end + 1) for x in MATRIX_METRICS]


def _month_sums(month_end: int) -> list:
    # One conditional sum per month and metric: a pivot with its values given up front,
    # so no extra job discovers them and absent months come out as 0.
    return [F.coalesce(F.sum(F.when(F.col("month_num") == m, F.col(x))), F.lit(0)).cast(TOTAL)
            .alias(f"{MONTH_LABELS[m - 1]}_{x}")
            for m in range(1, month_end + 1) for x in MATRIX_METRICS]


def report_matrix(cells: DataFrame, flow: str | None, month_end: int, by: Sequence[str] = ()) -> DataFrame:
    """Report table for one flow; with ``by`` (for example entity) one table per key.

    Without a flow the cells of all flows count; with ``flow`` among the keys each has its own table.

    Group rows skip a null group. The ``TOTAL GERAL`` row of each table sums
    every numeric column over its group rows. ``period_total`` sums final
    values through the cutoff, not the shown columns. Rows are ordered by
    group in code-point order, the total row last. No cells give no rows.
    """
    validate_month_end(month_end)
    by = list(by)
    rows = cells.where(F.col("grp").isNotNull() & (F.col("month_num") <= month_end))
    if flow is not None:
        rows = rows.where(F.col("flow") == flow)
    aggs = [*_month_sums(month_end),
            F.coalesce(F.sum("final_value"), F.lit(0)).cast(TOTAL).alias("period_total")]
    if by:
        grouped = rows.groupingSets([[*by, "grp"], by], *by, "grp").agg(
            *aggs, F.grouping("grp").alias("_total"))
    else:
        grouped = rows.rollup("grp").agg(*aggs, F.grouping("grp").alias("_total"))
    is_total = F.col("_total") == 1
    return (grouped.select(*by, F.when(is_total, F.lit(TOTAL_ROW)).otherwise(F.col("grp")).alias("grp"),
                           *matrix_columns(month_end), "period_total", is_total.alias("is_total"))
            .orderBy(*by, "is_total", "grp"))


def summary_matrix(surplus: DataFrame, month_end: int) -> DataFrame:
    """The monthly surplus/deficit pivoted into one row, followed by a total row repeating it.

    Two rows when the summary has any row, else none.
    """
    validate_month_end(month_end)
    rows = surplus.where(F.col("month_num") <= month_end)
    one = rows.agg(*_month_sums(month_end),
                   F.coalesce(F.sum("final_value"), F.lit(0)).cast(TOTAL).alias("period_total"),
                   F.count(F.lit(1)).alias("_months")).where(F.col("_months") > 0)
    labels = F.array(F.struct(F.lit(SUMMARY_GROUP).alias("grp"), F.lit(False).alias("is_total")),
                     F.struct(F.lit(TOTAL_ROW).alias("grp"), F.lit(True).alias("is_total")))
    return (one.withColumn("_row", F.explode(labels))
            .select("_row.grp", *matrix_columns(month_end), "period_total", "_row.is_total")
            .orderBy("is_total"))


def display_table(matrix: DataFrame) -> DataFrame:
    """A report table with every amount rendered in compact money text; group and total flag kept.

    The amounts of a row are formatted as one array through a single
    ``transform``, so the formatting expression is planned and compiled once
    rather than once per month column.
    """
    keep = {"grp", "is_total", "entity_id", "flow"}
    amounts = [c for c in matrix.columns if c not in keep]
    texts = F.transform(F.array(*[F.col(c).cast("double") for c in amounts]), format_compact)
    staged = matrix.select(*[c for c in matrix.columns if c in keep], texts.alias("_texts"))
    position = {c: i for i, c in enumerate(amounts)}
    return staged.select(*[F.col(c) if c in keep else F.col("_texts")[position[c]].alias(c)
                           for c in matrix.columns])


def kpi_display(kpis: DataFrame) -> DataFrame:
    """KPI card texts: the three totals as currency text and whether the result is positive."""
    return kpis.select(format_currency("revenue_total").alias("revenue_text"),
                       format_currency("expense_total").alias("expense_text"),
                       format_currency("net_result").alias("net_text"),
                       result_sign("net_result").alias("result_sign"))
