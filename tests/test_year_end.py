"""The year-end outlook against a list of all outcomes, on rows made up for the tests."""

from decimal import Decimal
from itertools import product

import numpy as np
import pytest

from budgetlens.operators.risk import Outcomes, year_end_deficit_risk

RESULTS = "entity_id int, year_num int, month_num int, planned decimal(38,2), actual decimal(38,2)"


def holds(outcomes, value, q):
    """Whether ``value`` is a quantile of equally likely outcomes."""
    return np.mean([x <= value for x in outcomes]) >= q - 1e-9 and np.mean([x < value for x in outcomes]) <= q + 1e-9


@pytest.mark.parametrize("draws", range(5))
def test_chances_equal_those_of_all_outcomes(draws):
    values = np.array([-700.0, -10.0, 0.0, 0.0, 3.0, 900.0])
    found = Outcomes(-5.0, values, draws)
    every = [-5.0 + sum(x) for x in product(values, repeat=draws)]
    assert found.chance_below(0) == pytest.approx(np.mean([x < 0 for x in every]))
    for q in (0.1, 0.5, 0.9):
        assert holds(every, found.quantile(q), q)


def test_outlook_of_small_rows(spark):
    rows = [(1, 2026, 1, 100, 40), (1, 2026, 11, 50, 0), (1, 2026, 12, 30, 0), (1, 2025, 3, 10, 250), (1, 2024, 10, 0, 999),
            (1, 2024, 11, 0, -24), (1, 2025, 0, 0, 777), (2, 2025, 5, 1, 1), (3, 2026, 13, 5, 5), (None, 2026, 12, -1, 0)]
    results = spark.createDataFrame([(e, y, m, Decimal(p), Decimal(a)) for e, y, m, p, a in rows], RESULTS)
    found = {x.entity_id: x for x in year_end_deficit_risk(results, 2026, 10).collect()}
    assert set(found) == {1, 3, None}
    departures = [-60, 240, -24] + [0] * 21
    every = [120 + a + b for a, b in product(departures, repeat=2)]
    assert found[1].known == 40 and found[1].expected == pytest.approx(np.mean(every))
    assert found[1].deficit_probability == pytest.approx(np.mean([x < 0 for x in every]))
    assert all(holds(every, found[1][name], q) for name, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)))
    assert (found[3].known, found[3].expected, found[3].deficit_probability) == (0, 0, 0)
    assert found[None].deficit_probability == 1
    assert year_end_deficit_risk(results.limit(0), 2026, 10).count() == 0
