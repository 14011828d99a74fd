"""Randomised checks of the reconciliation against a brute-force join of the three sources."""

import random
from decimal import Decimal

from budgetlens.functions.rules import final_value
from budgetlens.operators.reconcile import reconcile, reconcile_keep_duplicates
from tests.compare import spark_rows

SCHEMA = "flow string, grp string, month_num int, {m} decimal(38,2)"
GROUPS = ["A", "B", "C", None]
FLOWS = ["revenue", "expense"]


def source(spark, rng, measure, unique=True, months=range(1, 14)):
    keys = [(f, g, m) for f in FLOWS for g in GROUPS for m in months]
    picked = rng.sample(keys, rng.randint(0, len(keys) // 2))
    if not unique:
        picked += rng.choices(picked, k=len(picked) // 2) if picked else []
    rows = [(f, g, m, Decimal(rng.choice([-30, -1, 0, 0, 1, 5, 40, 100]))) for f, g, m in picked]
    return spark.createDataFrame(rows, SCHEMA.format(m=measure)), rows


def brute_force(planned, actual, forecast, month_end):
    cells = {}
    for rows, i in ((planned, 0), (actual, 1), (forecast, 2)):
        for f, g, m, v in rows:
            if m <= month_end:
                cells.setdefault((f, g, m), [Decimal(0)] * 3)[i] += v
    out = set()
    for (f, g, m), (p, a, fc) in cells.items():
        fv = max(fc, a) if fc > 0 else (a if fc == 0 and a != 0 else p)
        out.add((f, g, m, p, a, fc, fv))
    return out


def test_fused_reconciliation_matches_brute_force(spark):
    rng = random.Random(11)
    for _ in range(4):
        (p, pr), (a, ar), (f, fr) = (source(spark, rng, m) for m in ("planned", "actual", "forecast"))
        month_end = rng.randint(1, 12)
        got = {tuple(r) for r in reconcile(p, a, f, month_end).collect()}
        assert got == brute_force(pr, ar, fr, month_end)


def test_fused_and_joined_reconciliation_agree_on_unique_keys(spark):
    rng = random.Random(5)
    for _ in range(3):
        p, a, f = (source(spark, rng, m)[0] for m in ("planned", "actual", "forecast"))
        fused = reconcile(p, a, f, 12, rule=final_value)
        joined = reconcile_keep_duplicates(p, a, f, 12)
        assert spark_rows(fused) == spark_rows(joined)


def test_repeated_keys_multiply_only_in_the_joined_mode(spark):
    rng = random.Random(3)
    p, _ = source(spark, rng, "planned")
    a, ar = source(spark, rng, "actual", unique=False)
    f, fr = source(spark, rng, "forecast", unique=False)
    joined = reconcile_keep_duplicates(p, a, f, 12).collect()
    counts = {}
    for flow, grp, m, _v in ar:
        counts.setdefault((flow, grp, m), [0, 0])[0] += 1
    for flow, grp, m, _v in fr:
        counts.setdefault((flow, grp, m), [0, 0])[1] += 1
    expected_rows = {k: max(na, 1) * max(nf, 1) for k, (na, nf) in counts.items() if k[2] <= 12}
    got_rows = {}
    for r in joined:
        got_rows[(r.flow, r.grp, r.month_num)] = got_rows.get((r.flow, r.grp, r.month_num), 0) + 1
    assert all(got_rows[k] == n for k, n in expected_rows.items())
