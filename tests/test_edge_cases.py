"""Edge cases of the report rules, each on a few made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from budgetlens.operators import analysis as an
from budgetlens.operators import forecast as fc
from budgetlens.operators import ledger as lg
from budgetlens.operators import mapping as mp
from budgetlens.operators import plan as pl
from budgetlens.operators import report as rp
from budgetlens.operators import summary as sm
from budgetlens.plans import jobs
from budgetlens.plans.inputs import BudgetInputs
from tests import builders as b

UTC = dt.timezone.utc


def inputs(spark, ledger=(), plan=(), mapping=(), forecast=()):
    expense, revenue = b.plans(spark, list(plan))
    return BudgetInputs(b.ledger(spark, list(ledger)), expense, revenue, b.mapping(spark, list(mapping)),
                        b.forecast(spark, list(forecast)))


def cells_of(src, month_end=12):
    return {(r.flow, r.grp, r.month_num): tuple(int(x) for x in (r.planned, r.actual, r.forecast, r.final_value))
            for r in src.cells(2025, "S", month_end).collect()}


def test_postings_netting_to_zero_fall_back_to_plan(spark):
    src = inputs(spark, ledger=[("2025-03-01", "DESPESAS", "Obras", "X", 50), ("2025-03-02", "DESPESAS", "Obras", "X", -50)],
                 plan=[("expense", "S", "Obra", 2025, 3, 80)], mapping=[("Obra", "OBRAS", "Despesa")])
    assert cells_of(src) == {("expense", "OBRAS", 3): (80, 0, 0, 80)}
    zero = an.net_zero_cells(src.cells(2025, "S", 12), src.actual_cells(2025)).collect()
    assert [(r.grp, r.postings, int(r.planned)) for r in zero] == [("OBRAS", 2, 80)]


def test_relabel_one_space_apart_from_mapped_group_stays_separate(spark):
    src = inputs(spark, ledger=[("2025-01-05", "RECEITAS", "Receitas", "Contribuição de Associados(CA)", 10)],
                 plan=[("revenue", "S", "Contribuição", 2025, 1, 7)],
                 mapping=[("Contribuição", "CONTRIBUIÇÃO DE ASSOCIADOS(CA)", "Receita")])
    assert cells_of(src) == {("revenue", "CONTRIBUIÇÃO DE ASSOCIADOS (CA)", 1): (0, 10, 0, 10),
                             ("revenue", "CONTRIBUIÇÃO DE ASSOCIADOS(CA)", 1): (7, 0, 0, 7)}
    keys = src.cells(2025, "S", 12).select(F.lit("x").alias("source"), F.col("grp").alias("key"))
    pairs = [(r.key_a, r.key_b) for r in an.near_duplicate_keys(keys).collect()]
    assert pairs == [("CONTRIBUIÇÃO DE ASSOCIADOS (CA)", "CONTRIBUIÇÃO DE ASSOCIADOS(CA)")]


def test_nature_mapped_twice_counts_in_both_groups_and_mapping_decides_flow(spark):
    src = inputs(spark, plan=[("expense", "S", "Eventos", 2025, 5, 100), ("expense", "S", "Patrocínio", 2025, 5, 30)],
                 mapping=[("Eventos", "FEIRAS", "Despesa"), ("eventos ", "MARKETING", "despesa"),
                          ("Patrocínio", "PARCERIAS", "Receita"), ("Patrocínio", "X", " Despesa")])
    assert cells_of(src) == {("expense", "FEIRAS", 5): (100, 0, 0, 100), ("expense", "MARKETING", 5): (100, 0, 0, 100),
                             ("revenue", "PARCERIAS", 5): (30, 0, 0, 30)}
    conflicts = {r.nature_key: (r.targets, r.groups) for r in mp.mapping_conflicts(src.mapping).collect()}
    assert conflicts == {"EVENTOS": (2, ["FEIRAS", "MARKETING"]), "PATROCÍNIO": (2, ["PARCERIAS", "X"])}


def test_null_group_counts_in_kpis_and_summary_but_not_in_matrix(spark):
    src = inputs(spark, ledger=[("2025-02-01", "DESPESAS", None, "X", 40), ("2025-02-01", "DESPESAS", "Obras", "X", 60)])
    cells = src.cells(2025, "S", 12)
    assert sm.kpi_totals(cells).collect()[0].expense_total == 100
    assert sm.surplus_deficit(cells).collect()[0].final_value == -100
    matrix = rp.report_matrix(cells, "expense", 12).collect()
    assert [r.grp for r in matrix] == ["OBRAS", "TOTAL GERAL"] and matrix[-1].period_total == 60


def test_months_without_data_are_zero_columns_and_no_summary_row(spark):
    src = inputs(spark, ledger=[("2025-03-10", "DESPESAS", "Obras", "X", 5)])
    cells = src.cells(2025, "S", 4)
    matrix = rp.report_matrix(cells, "expense", 4).collect()[0]
    assert (matrix.jan_actual, matrix.fev_planned, matrix.mar_actual, matrix.abr_forecast) == (0, 0, 5, 0)
    assert [r.month_num for r in sm.surplus_deficit(cells).collect()] == [3]
    assert sm.surplus_deficit(cells).collect()[0].actual == -5


def test_no_cells_give_empty_tables_and_zero_kpis(spark):
    src = inputs(spark)
    cells = src.cells(2025, "S", 12)
    assert rp.report_matrix(cells, "revenue", 12).count() == 0
    assert rp.summary_matrix(sm.surplus_deficit(cells), 12).count() == 0
    assert tuple(sm.kpi_totals(cells).collect()[0]) == (0, 0, 0)
    assert len(rp.report_matrix(cells, "revenue", 12).columns) == 1 + 36 + 2


@pytest.mark.parametrize("bad", [0, 13])
def test_cutoff_outside_the_year_fails_before_reading(spark, bad):
    with pytest.raises(ValueError):
        jobs.reconcile_cells(spark, "/nonexistent/folder", month_end=bad)


def test_newest_load_wins_even_when_zero(spark):
    t1, t2 = dt.datetime(2025, 4, 1, tzinfo=UTC), dt.datetime(2025, 9, 1, tzinfo=UTC)
    src = inputs(spark, ledger=[("2025-03-31", "DESPESAS", "Obras", "X", 70, 1, t1),
                                ("2025-03-31", "DESPESAS", "Obras", "X", 0, 1, t2),
                                ("2025-03-31", "DESPESAS", "Obras", "X", 0, 1, t2),
                                ("2025-03-31", "DESPESAS", "Obras", "X", 9, 2, t1),
                                ("2025-03-31", "DESPESAS", "Obras", "X", 9, 2, t1)])
    actual = src.actual_cells(2025).collect()
    assert [(int(r.actual), r.postings) for r in actual] == [(9, 2)]
    as_of = lg.actuals(src.ledger.where(F.col("loaded_at") <= F.lit(t1)), 2025).collect()
    assert [int(r.actual) for r in as_of] == [79]


def test_posting_moved_to_another_year_leaves_its_old_year(spark):
    t1, t2 = dt.datetime(2025, 1, 5, tzinfo=UTC), dt.datetime(2025, 2, 5, tzinfo=UTC)
    src = inputs(spark, ledger=[("2024-12-31", "DESPESAS", "Obras", "X", 70, 1, t1),
                                ("2025-01-02", "DESPESAS", "Obras", "X", 70, 1, t2)])
    assert src.actual_cells(2024).count() == 0
    assert [r.month_num for r in src.actual_cells(2025).collect()] == [1]


def test_forecast_validation_reasons(spark):
    lines = b.forecast(spark, [("revenue", "  ", "jan", 1), ("revenue", "A", "feb", 1), ("revenue", "A", "jan", None),
                               ("revenue", None, "x", None), ("expense", "b", "JAN", 0), ("expense", "b", "JAN", 0, 5)])
    valid, quarantine = fc.forecast_ingest(lines)
    assert sorted((r.line_id, r.reason) for r in quarantine.collect()) == [(1, "group"), (2, "month"), (3, "amount"),
                                                                           (4, "group")]
    assert sorted((r.line_id, r.grp, r.month_num) for r in valid.collect()) == [(5, "B", 1)]


def test_mapping_validation_reasons(spark):
    mapping = b.mapping(spark, [("a", "G", "Receita"), ("a ", "g", "RECEITA"), (None, "G", "Receita"),
                                ("b", None, "Despesa"), ("c", "G", " Despesa"), ("d", "G", "Investimento")])
    valid, quarantine = mp.mapping_ingest(mapping)
    assert [(r.nature, r.grp, r.flow, r.lines) for r in valid.collect()] == [("A", "G", "revenue", 2)]
    assert sorted(r.reason for r in quarantine.collect()) == ["flow", "flow", "group", "nature"]


def test_plan_ingest_quarantines_unusable_lines(spark):
    expense, revenue = b.plans(spark, [("expense", "S", None, 2025, 1, 5), ("expense", "S", "n", 2025, 13, 5),
                                       ("expense", "S", "n", 2025, 2, None), ("revenue", "S", "n", 2025, 3, 1),
                                       ("revenue", "s", "n", 2025, 3, 1)])
    usable, quarantine = pl.plan_ingest(pl.snapshot_lines(pl.stack_plan(expense, revenue), "S", 2025))
    assert sorted(r.reason for r in quarantine.collect()) == ["amount", "month", "nature"]
    assert [(r.source_table, r.org_unit) for r in usable.collect()] == [("revenue", None)]


def test_heavily_copied_load_and_hot_group_count_once(spark):
    # One load copied thousands of times and one group holding most rows; both must count exactly once per load.
    rows = [("2025-06-30", "DESPESAS", "Custos", "Fornecedores", 10, 1)] * 5000
    rows += [("2025-06-30", "DESPESAS", "Custos", "Fornecedores", 1, i) for i in range(2, 3002)]
    rows += [("2025-06-30", "RECEITAS", "Receitas", "Anuidades", 7, 9000)]
    src = inputs(spark, ledger=rows)
    cells = {(r.flow, r.grp): (int(r.actual), r.postings) for r in src.actual_cells(2025).collect()}
    assert cells == {("expense", "CUSTOS"): (10 + 3000, 3001), ("revenue", "RECEITAS"): (7, 1)}
    audit = {r.reason: r.rows for r in lg.exclusion_audit(src.ledger, 2025).collect()}
    assert audit == {"repeat": 4999, "kept": 3002}


def test_month_forecast_learns_from_all_earlier_years_by_default(spark, odd_dir):
    from budgetlens.plans import jobs
    found = jobs.learned_month_forecast(spark, odd_dir)
    assert found.count() > 0 and found.agg({"month_num": "min"}).first()[0] == 7
