"""Laws that hold between jobs, accuracy of the approximate jobs and of the learned forecast."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from budgetlens.operators import ledger as lg
from budgetlens.plans import jobs
from budgetlens.plans.inputs import BudgetInputs
from budgetlens.sources import tables
from tests.compare import spark_rows


def test_net_result_equals_summary_and_matrix_total(spark, sf_dir):
    kpi = jobs.kpi_totals(spark, sf_dir).collect()[0]
    surplus = jobs.surplus_deficit(spark, sf_dir).agg(F.sum("final_value")).collect()[0][0]
    assert surplus == kpi.net_result
    cells = jobs.reconcile_cells(spark, sf_dir)
    null_revenue = cells.where("flow = 'revenue' AND grp IS NULL").count()
    total = jobs.report_matrix_revenue(spark, sf_dir).where("is_total").collect()[0].period_total
    if null_revenue == 0:
        assert total == kpi.revenue_total
    summary = jobs.report_matrix_summary(spark, sf_dir).collect()
    assert summary[0].period_total == kpi.net_result


def test_final_value_is_one_of_the_measures(spark, odd_dir):
    cells = jobs.reconcile_cells(spark, odd_dir)
    bad = cells.where(~((F.col("final_value") == F.col("planned")) | (F.col("final_value") == F.col("actual"))
                        | (F.col("final_value") == F.col("forecast"))))
    assert bad.count() == 0


def test_entity_cells_add_up_to_pooled_cells(spark, odd_dir):
    src = BudgetInputs.from_dir(spark, odd_dir)
    pooled = src.cells(2025, "PLANO 2024-2027 REV 2", 12).drop("final_value")
    per_entity = (src.cells(2025, "PLANO 2024-2027 REV 2", 12, by=["entity_id"])
                  .groupBy("flow", "grp", "month_num")
                  .agg(*[F.sum(m).cast("decimal(38,2)").alias(m) for m in ("planned", "actual", "forecast")]))
    assert spark_rows(pooled) == spark_rows(per_entity.select(*pooled.columns))


def test_result_does_not_depend_on_partitioning(spark, odd_dir):
    src = BudgetInputs.from_dir(spark, odd_dir)
    shuffled = BudgetInputs(src.ledger.repartition(7, "level3"), src.expense_plan.repartition(3),
                            src.revenue_plan, src.mapping.repartition(2), src.forecast_lines.repartition(5))
    args = (2025, "PLANO 2024-2027 REV 2", 12)
    assert spark_rows(src.cells(*args)) == spark_rows(shuffled.cells(*args))


def test_kpi_by_cutoff_matches_each_cutoff(spark, sf_dir):
    by_cutoff = {r.month_end: r for r in jobs.kpi_by_cutoff(spark, sf_dir).collect()}
    assert sorted(by_cutoff) == list(range(1, 13))
    for m in (1, 6, 12):
        one = jobs.kpi_totals(spark, sf_dir, month_end=m).collect()[0]
        assert tuple(by_cutoff[m])[1:] == tuple(one)


def test_actuals_as_of_far_future_equals_actuals(spark, sf_dir):
    import datetime as dt
    late = jobs.actuals_as_of(spark, sf_dir, instant=dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc))
    assert spark_rows(late) == spark_rows(jobs.actuals_by_group_month(spark, sf_dir))


def test_drilldown_sums_to_its_cell(spark, sf_dir):
    rows = jobs.cell_drilldown(spark, sf_dir)
    cell = jobs.actuals_by_group_month(spark, sf_dir).where(
        "flow = 'expense' AND grp = 'CUSTOS OPERACIONAIS' AND month_num = 3").collect()[0]
    assert rows.agg(F.sum("amount")).collect()[0][0] == cell.actual


def test_approx_distinct_postings_accuracy(spark, sf_dir):
    approx = {(r.entity_id, r.year_num, r.month_num): (r.loads, r.postings)
              for r in jobs.approx_distinct_postings(spark, sf_dir).collect()}
    ledger = tables.ledger(spark, sf_dir)
    exact = {(r.entity_id, r.y, r.m): (r.loads, r.postings) for r in ledger.groupBy(
        "entity_id", F.year("posting_date").alias("y"), F.month("posting_date").alias("m")).agg(
        F.count("*").alias("loads"), F.count_distinct("posting_id").alias("postings")).collect()}
    assert approx.keys() == exact.keys()
    errors = []
    for k, (loads, postings) in exact.items():
        assert approx[k][0] == loads
        err = abs(approx[k][1] - postings) / postings
        assert err <= 0.05
        errors.append((err, loads))
    total = sum(n for _, n in errors)
    assert math.sqrt(sum(e * e * n for e, n in errors) / total) <= 0.02


def test_quantiles_are_within_rank_tolerance(spark, sf_dir):
    got = {r.grp: r for r in jobs.posting_amount_quantiles(spark, sf_dir).collect()}
    from budgetlens.functions.keys import normalize_key
    rows = (lg.current_postings(tables.ledger(spark, sf_dir), lg.in_year("posting_date", 2025), ["level3", "amount"])
            .select(normalize_key("level3").alias("grp"), F.col("amount").cast("double").alias("a")).collect())
    by_group = defaultdict(list)
    for r in rows:
        by_group[r.grp].append(r.a)
    assert got.keys() == by_group.keys()
    for grp, values in by_group.items():
        values.sort()
        n = len(values)
        assert got[grp].n == n
        for q, v in ((0.5, got[grp].p50), (0.9, got[grp].p90), (0.99, got[grp].p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("cutoff", [6, 9])
def test_learned_forecast_matches_brute_force_and_beats_simple_ones(spark, sf_dir, cutoff):
    import statistics
    year, history = 2025, 3
    found = {(r.entity_id, r.flow, r.grp, r.month_num): r
             for r in jobs.learned_month_forecast(spark, sf_dir, year, cutoff, history).collect()}
    pred = {key: float(r.predicted) for key, r in found.items()}
    ledger = tables.ledger(spark, sf_dir)

    def cells_of(rows):
        found = defaultdict(dict)
        for r in lg.actuals_by_year(rows, year - history, year, by=["entity_id"]).collect():
            found[(r.entity_id, r.flow, r.grp)][(r.year_num, r.month_num)] = float(r.actual)
        return found
    close = f"{year}-{cutoff + 1:02}-01"
    series, later = cells_of(ledger.where(f"posting_date < '{close}' AND loaded_at < '{close}'")), cells_of(ledger)
    expected = {}
    for key, cells in series.items():
        years = sorted({y for (y, _m) in cells if y < year})
        ytd = [cells.get((year, m), 0.0) for m in range(1, cutoff + 1)]
        past = [cells.get((y, m), 0.0) for y in years for m in range(1, 13)]
        busy = [x for x in past + ytd if x]
        usual, chance = statistics.median(busy or [0.0]), len(busy) / len(past + ytd)
        for m in range(cutoff + 1, 13):
            expected[(*key, m)] = statistics.median(past + ytd)
            row = found[(*key, m)]
            assert abs(row.chance - chance) < 1e-9
            assert abs(float(row.usual) - usual) <= 0.01 and abs(float(row.expected) - chance * usual) <= 0.01
    assert pred.keys() == expected.keys()
    assert all(abs(pred[k] - expected[k]) <= 0.01 for k in expected)
    # Held-out accuracy: the months after the cutoff were not used; compare with zero and with the same month last year.
    actual_after = {(*key, m): later[key].get((year, m), 0.0) for key in series
                    for m in range(cutoff + 1, 13)}
    mae_model = sum(abs(pred[k] - actual_after[k]) for k in pred) / len(pred)
    mae_zero = sum(abs(actual_after[k]) for k in pred) / len(pred)
    mae_last = sum(abs(actual_after[k] - series[k[:3]].get((year - 1, k[3]), 0.0)) for k in pred) / len(pred)
    assert mae_model < min(mae_zero, mae_last)


def test_cells_and_extracts_come_in_report_order(spark, odd_dir):
    cells = [(r.month_num, r.grp is None, r.grp or "", r.flow) for r in jobs.reconcile_cells(spark, odd_dir).collect()]
    assert cells == sorted(cells)
    extract = [(r.grp is None, r.grp or "", r.month_num) for r in jobs.actual_expense(spark, odd_dir).collect()]
    assert [x[1:] for x in extract if not x[0]] == sorted(x[1:] for x in extract if not x[0])
