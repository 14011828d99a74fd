"""A robust forecast of monthly actuals learned from earlier years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.functions.months import validate_month_end
from budgetlens.operators.ledger import actuals_by_year
from budgetlens.schemas import TOTAL

SERIES = ["entity_id", "flow", "grp"]


def seasonal_forecast(ledger: DataFrame, year: int, month_end: int, history_years: int | None = None) -> DataFrame:
    """Predict each series' monthly actuals for the months after ``month_end`` of ``year``.

    A series is an entity's actuals of one flow and group. Its monthly level is
    the median of its actuals over every month of the earlier years in which it
    had postings and every month of ``year`` through the cutoff, a month
    without postings counting as 0; each month after the cutoff is predicted
    at that level. On held-out months the median beats both predicting zero
    and mean-based seasonal profiles, which the rare very large postings and
    restatements swing.

    Most series are zero in most months, and so is their median. ``chance`` is therefore the share
    of months with an actual other than zero, ``usual`` the median of those months, and
    ``expected`` their product: what a month brings on average, to add up over months or series.

    Only postings dated and loaded by the end of the cutoff month count, from all earlier years
    or the last ``history_years``. Each series' median runs over one value per month of that
    history; the rest is grouped aggregates
    and a join of per-month actuals, null groups matching null.
    """
    validate_month_end(month_end)
    close = F.add_months(F.make_date(F.lit(year), F.lit(month_end), F.lit(1)), 1)
    known = ledger.where((F.col("posting_date") < close) & (F.col("loaded_at") < close))
    first_year = None if history_years is None else year - history_years
    monthly = actuals_by_year(known, first_year, year, by=["entity_id"]).select(
        *SERIES, "year_num", "month_num", "actual")
    series = monthly.groupBy(*SERIES).agg(
        F.array_sort(F.collect_set(F.when(F.col("year_num") < year, F.col("year_num")))).alias("past_years"))
    past_cells = (series.withColumn("year_num", F.explode("past_years"))
                  .withColumn("month_num", F.explode(F.sequence(F.lit(1), F.lit(12)))))
    ytd_cells = (series.withColumn("year_num", F.lit(year))
                 .withColumn("month_num", F.explode(F.sequence(F.lit(1), F.lit(month_end)))))
    keys = [*SERIES, "year_num", "month_num"]
    cells = past_cells.unionByName(ytd_cells).select(*keys, F.size("past_years").alias("history_years"))
    values = monthly.select(*[F.col(k).alias(f"_{k}") for k in keys], "actual")
    joined = cells.join(values, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left")
    amount = F.coalesce(F.col("actual"), F.lit(0)).cast("double")
    level = (joined.groupBy(*SERIES).agg(
        F.median(amount).alias("level"),
        F.avg((amount != 0).cast("int")).alias("chance"),
        F.coalesce(F.median(F.when(amount != 0, amount)), F.lit(0.0)).alias("usual"),
        F.max("history_years").alias("history_years")))
    ahead = level.withColumn("month_num", F.explode(F.sequence(F.lit(min(month_end + 1, 12)), F.lit(12))))
    return (ahead.where(F.col("month_num") > month_end)
            .select(*SERIES, "month_num", F.col("level").cast(TOTAL).alias("predicted"),
                    F.col("history_years").cast("int"), "chance", F.col("usual").cast(TOTAL).alias("usual"),
                    (F.col("chance") * F.col("usual")).cast(TOTAL).alias("expected")))
