"""Reconciliation: one row per cell with planned, actual, forecast and the resolved final value."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetlens.functions.keys import normalize_key
from budgetlens.functions.rules import final_value
from budgetlens.schemas import TOTAL

MEASURES = ("planned", "actual", "forecast")

Rule = Callable[[Column, Column, Column], Column]


def _tagged(df: DataFrame, keys: list[str], measure: str) -> DataFrame:
    cols = [F.col(k) for k in keys]
    cols += [(F.col(measure) if m == measure else F.lit(None)).cast(TOTAL).alias(m) for m in MEASURES]
    return df.select(*cols)


def reconcile(planned: DataFrame, actual: DataFrame, forecast: DataFrame, month_end: int = 12,
              by: Sequence[str] = (), rule: Rule = final_value) -> DataFrame:
    """Cells per ``(*by, flow, grp, month_num)`` found in any source, through ``month_end``.

    A source may hold several rows per key; their amounts are summed, so the
    result equals joining sources that hold one summed row per key. Instead of
    two full outer joins the three sources are stacked and grouped once:
    grouping matches null keys to each other, needs one shuffle of
    pre-aggregated rows and is unaffected by a hot group. A measure absent for
    a key is 0. The cutoff filter is pushed below the union into each source.
    """
    keys = [*by, "flow", "grp", "month_num"]
    stacked = (_tagged(planned, keys, "planned").unionByName(_tagged(actual, keys, "actual"))
               .unionByName(_tagged(forecast, keys, "forecast")))
    cells = (stacked.where(F.col("month_num") <= month_end)
             .groupBy(*keys)
             .agg(*[F.coalesce(F.sum(m), F.lit(0)).cast(TOTAL).alias(m) for m in MEASURES]))
    return cells.withColumn("final_value", rule(F.col("planned"), F.col("actual"), F.col("forecast")))


def reconcile_keep_duplicates(planned: DataFrame, actual_rows: DataFrame, forecast_rows: DataFrame,
                              month_end: int = 12) -> DataFrame:
    """Reconciliation where repeated keys multiply across sources.

    ``planned`` holds one row per key, ``actual_rows`` may repeat a key once per
    account or stored spelling and ``forecast_rows`` once per forecast line.
    Planned is joined to actual and the result to forecast with full outer
    joins on ``(flow, grp, month_num)``, null matching null, so every matching
    pair gives a row. Each side is aggregated before the joins; the cutoff is
    applied to each side first.
    """
    keys = ["flow", "grp", "month_num"]

    def side(df: DataFrame, measure: str, tag: str) -> DataFrame:
        return (df.where(F.col("month_num") <= month_end)
                .select(*[F.col(k).alias(f"{tag}_{k}") for k in keys], F.col(measure).cast(TOTAL)))

    p, a, f = side(planned, "planned", "p"), side(actual_rows, "actual", "a"), side(forecast_rows, "forecast", "f")
    pa = p.join(a, [F.col(f"p_{k}").eqNullSafe(F.col(f"a_{k}")) for k in keys], "full")
    pa = pa.select(*[F.coalesce(f"p_{k}", f"a_{k}").alias(k) for k in keys], "planned", "actual")
    # Forecast lines can pile up on one key. A full outer join cannot be split by adaptive skew
    # handling, so it is written as its three parts: matched pairs (inner), plan/actual rows
    # without a forecast and forecast rows without either (anti joins). Same rows, and Spark
    # may split a hot key's partition in each part.
    on = [F.col(k).eqNullSafe(F.col(f"f_{k}")) for k in keys]
    matched = pa.join(f, on, "inner").select(*keys, "planned", "actual", "forecast")
    pa_only = pa.join(f, on, "left_anti").select(*keys, "planned", "actual", F.lit(None).alias("forecast"))
    f_only = f.join(pa, on, "left_anti").select(*[F.col(f"f_{k}").alias(k) for k in keys],
                                               F.lit(None).alias("planned"), F.lit(None).alias("actual"),
                                               "forecast")
    paf = matched.unionByName(pa_only).unionByName(f_only)
    cells = paf.select(*keys, *[F.coalesce(m, F.lit(0)).cast(TOTAL).alias(m) for m in MEASURES])
    return cells.withColumn("final_value", final_value(F.col("planned"), F.col("actual"), F.col("forecast")))


def keep_duplicate_actuals(expense_extract: DataFrame, revenue_extract: DataFrame) -> DataFrame:
    """Actual rows as the ledger extracts give them, with ``grp`` normalised and the flow attached."""
    return (expense_extract.withColumn("flow", F.lit("expense"))
            .unionByName(revenue_extract.withColumn("flow", F.lit("revenue")))
            .select("flow", normalize_key("grp").alias("grp"), "month_num", "actual"))


def keep_duplicate_forecasts(decoded_lines: DataFrame) -> DataFrame:
    """One forecast row per line (each ``line_id`` once), not summed; a null amount is 0."""
    return decoded_lines.where(F.col("flow").isin("revenue", "expense")).select(
        "flow", "grp", "month_num",
        F.coalesce(F.col("amount"), F.lit(0)).cast(TOTAL).alias("forecast"))
