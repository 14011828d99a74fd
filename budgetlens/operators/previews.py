"""The monthly previews of a year's report, each as it stood when its month was closed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.functions.rules import actual_first_value, final_value
from budgetlens.operators import ledger as lg
from budgetlens.operators.reconcile import reconcile
from budgetlens.schemas import TOTAL

LAST = 12


def close_of(year: int, month: int, close_days: int) -> dt.datetime:
    """The first instant that no longer counts for a month: 00:00 UTC of day ``close_days`` + 1 of the next month."""
    following = dt.datetime(year + month // 12, month % 12 + 1, 1, tzinfo=dt.timezone.utc)
    return following + dt.timedelta(days=close_days)


def load_spans(ledger: DataFrame, year: int, close_days: int) -> DataFrame:
    """In which previews each load counts: ``_id``, ``_loaded``, ``seen_from`` and ``seen_until``.

    A load counts from the first preview that closes after it arrived until the one before the
    posting's next load counts. Loads that no preview ever shows are left out. Only two narrow columns of the ledger are shuffled.
    """
    closes = [close_of(year, month, close_days) for month in range(1, LAST + 1)]
    first: Column = F.lit(1)
    for close in closes[:-1]:
        first = first + F.when(F.col("loaded_at") >= F.lit(close), 1).otherwise(0)
    shown = ledger.where(F.col("loaded_at") < F.lit(closes[-1])).groupBy(F.col("posting_id").alias("_id"), first.alias("seen_from")).agg(
        F.max("loaded_at").alias("_loaded"))
    following = F.lead("seen_from").over(Window.partitionBy("_id").orderBy("seen_from"))
    return shown.withColumn("seen_until", F.coalesce(following - 1, F.lit(LAST)))


def preview_actuals(ledger: DataFrame, year: int, close_days: int, relabels: dict[str, str]) -> DataFrame:
    """The year's actuals as each preview knew them, per ``preview_month``, flow, group and month up to it.

    The ledger is summed once, by the previews in which its loads count; only these sums are then
    repeated for each preview. A cell may span several rows.
    """
    scope = lg.in_year("posting_date", year) & F.col("level1").isin(*lg.REPORT_CLASSES)
    loads = ledger.where(scope).select("posting_id", "loaded_at", *lg.ACTUAL_COLUMNS).distinct()
    counted = loads.join(load_spans(ledger, year, close_days), (F.col("posting_id") == F.col("_id")) & (F.col("loaded_at") == F.col("_loaded")))
    sums = lg.actuals_by_year(counted, year, year, ["seen_from", "seen_until"], relabels, resolved=True, summed=False)
    months = F.explode(F.sequence("seen_from", "seen_until")).alias("preview_month")
    return sums.select(months, "flow", "grp", "month_num", "actual").where("month_num <= preview_month")


def preview_history(ledger: DataFrame, planned: DataFrame, forecast: DataFrame, year: int, close_days: int = 10,
                    relabels: dict[str, str] = lg.REVENUE_GROUP_OVERRIDES) -> DataFrame:
    """Reconciled cells of the year's twelve previews, each beside the cell's value in the preview before.

    Preview p holds the months up to p and the postings as loaded by the close of month p.
    ``planned`` and ``forecast`` are the same in all.
    """
    every = F.explode(F.sequence(F.lit(1), F.lit(LAST))).alias("preview_month")
    planned, forecast = (x.select("*", every).where("month_num <= preview_month") for x in (planned, forecast))
    cells = reconcile(planned, preview_actuals(ledger, year, close_days, relabels), forecast, LAST, ["preview_month"], final_value)
    earlier = Window.partitionBy("flow", "grp", "month_num").orderBy("preview_month")
    previous = F.when(F.lag("preview_month").over(earlier) == F.col("preview_month") - 1, F.lag("final_value").over(earlier))
    return cells.withColumn("previous_value", previous).select(
        "preview_month", "flow", "grp", "month_num", "actual", "final_value", "previous_value",
        (F.col("final_value") - F.col("previous_value")).cast(TOTAL).alias("change"))


def projection_backtest(ledger: DataFrame, planned: DataFrame, forecast: DataFrame, became: DataFrame, year: int, close_days: int = 10,
                        relabels: dict[str, str] = lg.REVENUE_GROUP_OVERRIDES) -> DataFrame:
    """How far each preview, taken as a projection of the whole year, was from what the year became.

    Preview p knows the actuals of months 1 to p as loaded by the close of month p, and the plan and
    the forecasts of all twelve months. ``rule`` tells how a cell's value was chosen: ``coded`` is the
    report's rule, ``documented`` takes the actual first, ``plan`` the plan alone. ``became`` holds the
    year's actuals from the whole ledger. Every flow and group of a preview's cells or of the year's
    actuals has a row; a missing side is 0.
    """
    every = F.explode(F.sequence(F.lit(1), F.lit(LAST - 1))).alias("preview_month")
    known = preview_actuals(ledger, year, close_days, relabels).where(F.col("preview_month") < LAST)
    cells = reconcile(planned.select("*", every), known, forecast.select("*", every), LAST, ["preview_month"], final_value)
    measures = [F.col(x) for x in ("planned", "actual", "forecast")]
    values = {"coded": F.col("final_value"), "documented": actual_first_value(*measures), "plan": F.col("planned")}
    none = F.lit(0).cast(TOTAL)
    # Previews and outcome are stacked and summed once, which also matches null groups.
    keys = ["preview_month", "flow", "grp"]
    stacked = cells.select(*keys, *[x.alias(rule) for rule, x in values.items()], none.alias("actual")).unionByName(
        became.select(every, "flow", "grp", *[none.alias(rule) for rule in values], "actual"))
    summed = stacked.groupBy(*keys).agg(*[F.sum(x).cast(TOTAL).alias(x) for x in (*values, "actual")])
    rules = F.inline(F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("projected")) for rule in values]))
    return summed.select(*keys, "actual", rules).select(
        "preview_month", "rule", "flow", "grp", "projected", "actual", (F.col("projected") - F.col("actual")).cast(TOTAL).alias("error"))
