"""The rules that resolve one final value per reconciled cell."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from budgetlens.schemas import TOTAL


def final_value(planned: Column, actual: Column, forecast: Column) -> Column:
    """Default rule; the first matching branch wins.

    * forecast > 0: the greater of forecast and actual;
    * forecast = 0 and actual <> 0: actual;
    * otherwise planned, so a negative forecast hides an actual and actuals
      netting to 0 fall back to plan.
    """
    return (F.when(forecast > 0, F.greatest(forecast, actual))
            .when((forecast == 0) & (actual != 0), actual)
            .otherwise(planned)).cast(TOTAL)


def actual_first_value(planned: Column, actual: Column, forecast: Column) -> Column:
    """Alternative rule: actual when non-zero, else forecast when non-zero, else planned."""
    return (F.when(actual != 0, actual)
            .when(forecast != 0, forecast)
            .otherwise(planned)).cast(TOTAL)


def remaining(planned: Column, actual: Column, forecast: Column) -> Column:
    """What remains of the plan where an actual exists and no forecast: planned - actual, else null."""
    return F.when((actual != 0) & (forecast == 0), planned - actual).cast(TOTAL)


def final_value_branch(actual: Column, forecast: Column) -> Column:
    """Name of the branch of :func:`final_value` that decides a cell."""
    return (F.when(forecast < 0, "negative_forecast")
            .when((forecast > 0) & (forecast >= actual), "forecast_wins")
            .when(forecast > 0, "actual_beats_forecast")
            .when(actual != 0, "actual_only")
            .otherwise("plan_fallback"))
