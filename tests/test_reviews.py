"""Reviews of the ledger and the plan against plain Python versions, on rows made up for the tests."""

import csv
import datetime as dt
import io
import random
from collections import Counter, defaultdict
from decimal import ROUND_DOWN, Decimal

import pytest
from pyspark.sql import functions as F

from budgetlens.operators import outliers
from budgetlens.operators.drivers import variance_drivers
from budgetlens.operators.reversals import reversal_pairs
from budgetlens.operators.spread import month_weights, spread_to_months
from budgetlens.operators.plan import stack_plan
from budgetlens.plans import publish
from budgetlens.plans.inputs import DEFAULT_SNAPSHOT, BudgetInputs
from budgetlens.schemas import FORECAST_LINES, NATURE_MAPPING
from tests import builders
from tests.compare import spark_rows


def plain_pairs(loads):
    first, newest = {}, {}
    for row in loads:
        pid, loaded = row[5], row[6]
        first[pid] = min(first.get(pid, loaded), loaded)
        if pid not in newest or loaded > newest[pid][6]:
            newest[pid] = row
    free, pairs = defaultdict(list), []
    for row in sorted(newest.values(), key=lambda x: (x[0], first[x[5]], x[5])):
        key = (row[7], row[3].strip().upper(), abs(row[4]))
        if row[4] > 0:
            free[key].append(row[5])
        elif row[4] < 0 and free[key]:
            pairs.append((row[5], free[key].pop()))
    return sorted(pairs)


@pytest.mark.parametrize("seed", range(3))
def test_reversals_take_the_nearest_free_posting(spark, seed):
    rnd, rows = random.Random(seed), []
    for i in range(600):
        date = f"2025-{rnd.randint(1, 3):02d}-{rnd.randint(1, 4):02d}"
        loaded = builders.LOADED + dt.timedelta(hours=rnd.randint(0, 5))
        row = (date, "ATIVO", "G", rnd.choice(["a", " A\t", "b"]), rnd.choice([5, 5, -5, -5, 7, -7, 0]), i, loaded, rnd.choice([1, 1, 2]))
        rows += [row] * rnd.choice([1, 1, 2])
        if rnd.random() < 0.1:
            rows.append((date, "ATIVO", "G", "a", rnd.choice([5, -5]), i, loaded + dt.timedelta(days=1), 1))
    found = reversal_pairs(builders.ledger(spark, rows)).collect()
    assert sorted((x.reversal_id, x.posting_id) for x in found) == plain_pairs(rows)
    taken = Counter(x for row in found for x in (row.reversal_id, row.posting_id))
    assert max(taken.values()) == 1 and all(x.amount > 0 and x.posting_date <= x.reversal_date for x in found)


def test_medians_are_exact_whatever_the_steps(spark):
    rnd = random.Random(4)
    values = {"one": [3.0], "pair": [1.0, 9.0], "same": [2.5] * 9 + [7.0], None: [rnd.gauss(0, 0.02) for _ in range(400)], "odd": [rnd.random() for _ in range(333)]}
    rows = [(account, value, n) for account, found in values.items() for value, n in Counter(found).items()]
    found = {x[0]: x[1] for x in outliers.medians(spark.createDataFrame(rows, "account string, value double, n long"), "middle").collect()}

    def median(x):
        x = sorted(x)
        return (x[(len(x) - 1) // 2] + x[len(x) // 2]) / 2
    assert found == pytest.approx({k: median(v) for k, v in values.items()})


def plain_drivers(cells):
    rows = []
    for flow in {x[0] for x in cells}:
        gaps = defaultdict(Decimal)
        for f, grp, entity, month, planned, actual in cells:
            if f == flow:
                for key in ((grp,), (grp, entity), (grp, entity, month)):
                    gaps[key] += actual - planned
        groups = {k: v for k, v in gaps.items() if len(k) == 1}
        rest = sum(groups.values())
        for key, gap in groups.items():
            if gap == 0 or abs(gap) * 10 < sum(map(abs, groups.values())):
                continue
            while len(key) < 3:
                parts = [k for k in gaps if len(k) == len(key) + 1 and k[:-1] == key]
                sign = 1 if gaps[key] > 0 else -1
                best = min(parts, key=lambda k: (-sign * gaps[k], k[-1]))
                if sign * gaps[best] * 2 < abs(gaps[key]):
                    break
                key = best
            rows.append((flow, len(key), *key, *[None] * (3 - len(key)), gaps[key]))
            rest -= gaps[key]
        rows.append((flow, 0, None, None, None, rest))
    return Counter(rows)


@pytest.mark.parametrize("seed", range(3))
def test_drivers_are_found_from_the_top_down(spark, seed):
    rnd = random.Random(seed)
    cells = [(flow, grp, entity, month, Decimal(rnd.randint(0, 4)), Decimal(rnd.choice([0, 1, 2, 3, 4, rnd.randint(0, 60)])))
             for flow in ("revenue", "expense") for grp in (None, "A", "B", "C", "D") for entity in (1, 2, 3) for month in (1, 2, 3)]
    table = spark.createDataFrame(cells, "flow string, grp string, entity_id int, month_num int, planned decimal(38,2), actual decimal(38,2)")
    assert Counter(tuple(x) for x in variance_drivers(table).collect()) == plain_drivers(cells)
    assert variance_drivers(table.limit(0)).count() == 0


def test_lines_without_a_month_are_shared_out_to_the_cent(spark):
    rnd = random.Random(2)
    amounts = [Decimal(rnd.randint(-10**6, 10**6)) / 100 for _ in range(40)] + [Decimal("9999999999999999.99"), Decimal("0.05"), Decimal(0), None]
    natures = ["known", "KNOWN ", "twice", "negative", "unmapped", None]
    rows = [("expense" if i % 2 else "revenue", DEFAULT_SNAPSHOT, natures[i % 6], 2025, None if i % 7 else 4, x) for i, x in enumerate(amounts)]
    weights = {"G": [rnd.randint(0, 10**9) for _ in range(12)], "H": [0, 5, 5, 5] + [0] * 8, "N": [-3] * 12}
    actuals = [("expense", g, m + 1, Decimal(x) / 100) for g, found in weights.items() for m, x in enumerate(found) if x]
    mapping = builders.mapping(spark, [("Known", "g", "Despesa"), ("known", "G", "despesa"), ("twice", "G", "Despesa"), ("twice", "H", "Despesa"), ("negative", "N", "Despesa")])
    table = spark.createDataFrame(actuals, "flow string, grp string, month_num int, actual decimal(38,2)")
    lines = stack_plan(*builders.plans(spark, rows))
    found = defaultdict(dict)
    for x in spread_to_months(lines, month_weights(table, mapping)).collect():
        found[x.source_table, x.line_id][x.month_num] = x.amount
    groups = {"KNOWN": ["G"], "TWICE": ["G", "H"], "NEGATIVE": ["N"]}
    assert len(found) == len(rows)
    for i, (source, _, nature, _, month, amount) in enumerate(rows):
        got = found[source, i + 1]
        if month:
            assert got == {month: amount}
            continue
        weight = [max(0, sum(weights[g][m] for g in groups.get((nature or "").strip().upper(), []))) for m in range(12)]
        weight = weight if any(weight) else [1] * 12
        if amount is None:
            assert got == dict.fromkeys(range(1, 13))
            continue
        cents, sign = int(abs(amount) * 100), -1 if amount < 0 else 1
        shares = [cents * w // sum(weight) for w in weight]
        for m in sorted(range(12), key=lambda m: (-(cents * weight[m] % sum(weight)), m))[:cents - sum(shares)]:
            shares[m] += 1
        assert got == {m + 1: (Decimal(sign * x) / 100).quantize(Decimal("0.01"), ROUND_DOWN) for m, x in enumerate(shares)}


def test_spread_plan_is_read_by_a_report(spark, odd_dir, scratch):
    spread = publish.plan_spread_to_months(spark, odd_dir, output_dir=scratch)
    src = BudgetInputs.from_dir(spark, odd_dir)
    from budgetlens.sources import tables
    whole = stack_plan(tables.expense_plan(spark, scratch), tables.revenue_plan(spark, scratch))
    before = src.plan_lines().where((F.col("snapshot") == DEFAULT_SNAPSHOT) & (F.col("year_num") == 2025))
    assert whole.where("month_num IS NULL").count() == 0 and whole.count() == spread.count()
    assert whole.agg(F.sum("amount")).first() == before.agg(F.sum("amount")).first()


def typed_lines(text):
    lines = [x for x in text.removeprefix("﻿").replace("\r\n", "\n").split("\n") if x.strip()]
    return [[field or None for field in row] for row in csv.reader(io.StringIO("\n".join(lines[1:])))]


def test_report_from_csv_equals_one_from_parsed_tables(spark, odd_dir):
    sheet = spark.read.parquet(f"{odd_dir}/mapping_sheet.parquet").first().content
    files = spark.read.parquet(f"{odd_dir}/forecast_files.parquet").collect()

    def amount(text):
        plain = text and text.lstrip("+-").replace(".", "", 1).isdigit()
        return Decimal(text).quantize(Decimal("0.01")) if plain else None
    lines = [(x.entity_id, x.flow, grp, month, amount(typed)) for x in files for grp, month, typed in typed_lines(x.content)]
    src = BudgetInputs.from_dir(spark, odd_dir)
    parsed = BudgetInputs(src.ledger, src.expense_plan, src.revenue_plan, spark.createDataFrame(typed_lines(sheet), NATURE_MAPPING),
                          spark.createDataFrame([(i, *x) for i, x in enumerate(lines)], FORECAST_LINES), relabels={"ALUGUÉIS RECEBIDOS": "OTHER"})
    found = publish.budget_report_from_csv(spark, odd_dir, month_end=7, relabels={"ALUGUÉIS RECEBIDOS": "OTHER"})
    assert spark_rows(found) == spark_rows(parsed.cells(2025, DEFAULT_SNAPSHOT, 7).select(*found.columns))
    with pytest.raises(ValueError):
        publish.budget_report_from_csv(spark, "missing", month_end=13)
