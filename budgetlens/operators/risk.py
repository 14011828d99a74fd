"""How a year may end, from its plan and from how far earlier months departed from theirs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.schemas import TOTAL

MONTHS = 12
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def sums_of_draws(values: np.ndarray, draws: int) -> tuple[np.ndarray, np.ndarray]:
    """Every sum that ``draws`` independent draws from ``values`` can have, in order, and in how many ways."""
    sums, ways = np.zeros(1), np.ones(1)
    for _ in range(draws):
        sums, at = np.unique(np.add.outer(sums, values).ravel(), return_inverse=True)
        ways = np.bincount(at.ravel(), np.repeat(ways, len(values)))
    return sums, ways


class Outcomes:
    """The exact distribution of ``start`` plus some draws from ``values``, all whole numbers.

    The draws are split into two halves. Only the sums of each half are listed; a chance for the
    whole follows from looking up, for each sum of one half, how much of the other stays below.
    """

    def __init__(self, start: float, values: np.ndarray, draws: int) -> None:
        self.start, self.all_ways = start, float(len(values)) ** draws
        self.first, self.ways = sums_of_draws(values, draws // 2)
        self.second, ways = sums_of_draws(values, draws - draws // 2)
        self.below = np.concatenate([[0.0], np.cumsum(ways)])

    def chance_below(self, value: float) -> float:
        return float(self.ways @ self.below[np.searchsorted(self.second, value - self.start - self.first)]) / self.all_ways

    def quantile(self, q: float) -> float:
        """The smallest whole number that the outcome does not exceed with chance ``q``."""
        low = int(self.start + self.first[0] + self.second[0])
        high = int(self.start + self.first[-1] + self.second[-1])
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.chance_below(middle + 1) >= q - 1e-9 else (middle + 1, high)
        return float(low)


def year_end_deficit_risk(results: DataFrame, year: int, last_closed: int) -> DataFrame:
    """Each entity's chance to close ``year`` in deficit, and the range of its result.

    ``results`` holds ``entity_id``, ``year_num``, ``month_num``, ``planned`` and ``actual`` results,
    once per month, for the year and the two before. ``known`` adds up the actual results up to month
    ``last_closed``. Each later month brings its planned result and one of the 24 latest departures
    of actual from planned, drawn independently with equal chances; a month without a row departed by
    0. ``expected`` is the mean, ``p10`` to ``p90`` are quantiles. The chances are exact. Entities
    without a row in ``year`` are left out. An entity's group has 36 rows at most.
    """
    age = (F.lit(year) - F.col("year_num")) * MONTHS + last_closed - F.col("month_num")
    own = F.col("year_num") == year
    month = F.col("month_num")
    cents = ((F.col("actual") - F.col("planned")) * 100).cast("double")
    gathered = results.groupBy("entity_id").agg(
        F.max(own).alias("_reported"),
        F.coalesce(F.sum(F.when(own & month.between(1, last_closed), F.col("actual"))), F.lit(0)).cast(TOTAL).alias("known"),
        F.coalesce(F.sum(F.when(own & month.between(last_closed + 1, MONTHS), F.col("planned"))), F.lit(0)).cast(TOTAL).alias("_planned"),
        F.collect_list(F.when(age.between(0, 2 * MONTHS - 1) & month.between(1, MONTHS), cents)).alias("_departures"))
    draws = MONTHS - last_closed

    @F.pandas_udf("expected double, deficit_probability double, p10 double, p50 double, p90 double")
    def outlook(start: pd.Series, departures: pd.Series) -> pd.DataFrame:
        rows = []
        for first, found in zip(start, departures):
            values = np.zeros(2 * MONTHS)
            values[:len(found)] = found
            outcomes = Outcomes(first, values, draws)
            rows.append([(first + draws * values.mean()) / 100, outcomes.chance_below(0), *[outcomes.quantile(q) / 100 for q in QUANTILES.values()]])
        return pd.DataFrame(rows, columns=["expected", "deficit_probability", *QUANTILES])

    start = ((F.col("known") + F.col("_planned")) * 100).cast("double")
    return gathered.where("_reported").select("entity_id", "known", outlook(start, "_departures").alias("_outlook")).select(
        "entity_id", "known", "_outlook.*")
