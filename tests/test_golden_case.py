"""A small complete report checked cell by cell, in both duplicate modes."""

from decimal import Decimal

import pytest

from budgetlens.operators import forecast as fc
from budgetlens.operators import ledger as lg
from budgetlens.operators import plan as pl
from budgetlens.operators import reconcile as rc
from budgetlens.operators import report as rp
from budgetlens.operators import summary as sm
from budgetlens.plans.inputs import BudgetInputs
from tests import builders as b

YEAR, SNAP, CUTOFF = 2026, "S1", 2


@pytest.fixture(scope="module")
def inputs(spark):
    ledger = b.ledger(spark, [
        ("2026-01-10", "RECEITAS", "Fees", "Courses", 600),
        ("2026-01-20", "RECEITAS", "Fees", "Events", 300),
        ("2026-02-05", "RECEITAS EXCLUSIVAS DO ORÇAMENTO", "Interest", "Funds", 50),
        ("2026-01-15", "DESPESAS", "Payroll", "Salaries", 700),
        ("2026-02-15", "DESPESAS", "Payroll", "Salaries", 720),
        ("2026-01-18", "DESPESAS EXCLUSIVAS DO ORÇAMENTO", "Travel", "Air", -40),
        ("2026-02-18", "DESPESAS", "Travel", "Air", 90),
        ("2026-03-01", "DESPESAS", "Payroll", "Salaries", 730),
        ("2025-12-31", "DESPESAS", "Payroll", "Salaries", 999),
        ("2026-01-05", "ATIVO", "Cash", "Bank", 999),
    ])
    expense, revenue = b.plans(spark, [
        ("revenue", "S1", " course fees ", 2026, 1, 1000),
        ("revenue", "S1", "Course fees", 2026, 2, 1100),
        ("revenue", "S1", "Carry-over", 2026, 1, 5000),
        ("revenue", "S0", "Course fees", 2026, 1, 9999),
        ("expense", "S1", "Salaries", 2026, 1, 600),
        ("expense", "S1", "Benefits", 2026, 1, 150),
        ("expense", "S1", "Salaries", 2026, 2, 600),
        ("expense", "S1", "Trips", 2026, 2, 100),
        ("expense", "S1", "Unmapped", 2026, 1, 77),
    ])
    mapping = b.mapping(spark, [
        ("Course fees", "FEES", "Receita"), ("Carry-over", None, "Receita"),
        ("Salaries", "PAYROLL", "Despesa"), ("Benefits", "PAYROLL", "Despesa"), ("Trips", "TRAVEL", "Despesa"),
    ])
    forecast = b.forecast(spark, [
        ("revenue", "Fees", "jan", 850), ("revenue", "Grants", "JAN", 200), ("revenue", "Interest", "fev", 0),
        ("expense", "payroll", "jan", 800), ("expense", "Payroll", "fev", 650), ("expense", "Travel", "fev", -10),
        ("expense", "Travel", "feb", 500),
    ])
    return BudgetInputs(ledger, expense, revenue, mapping, forecast)


def as_tuples(df, cols):
    return sorted(tuple(int(v) if isinstance(v, Decimal) else v for v in row) for row in df.select(*cols).collect())


CELLS = ["flow", "grp", "month_num", "planned", "actual", "forecast", "final_value"]


def test_cells_sum_mode(inputs):
    cells = inputs.cells(YEAR, SNAP, CUTOFF)
    assert as_tuples(cells, CELLS) == sorted([
        ("revenue", "FEES", 1, 1000, 900, 850, 900), ("revenue", "GRANTS", 1, 0, 0, 200, 200),
        ("revenue", "FEES", 2, 1100, 0, 0, 1100), ("revenue", "INTEREST", 2, 0, 50, 0, 50),
        ("expense", "PAYROLL", 1, 750, 700, 800, 800), ("expense", "TRAVEL", 1, 0, -40, 0, -40),
        ("expense", "PAYROLL", 2, 600, 720, 650, 720), ("expense", "TRAVEL", 2, 100, 90, -10, 100),
    ])


def test_summary_kpis_and_matrix(inputs):
    cells = inputs.cells(YEAR, SNAP, CUTOFF)
    assert as_tuples(sm.surplus_deficit(cells), ["month_num", "planned", "actual", "forecast", "final_value"]) == [
        (1, 250, 240, 250, 340), (2, 400, -760, -640, 330)]
    kpi = sm.kpi_totals(cells).collect()[0]
    assert (kpi.revenue_total, kpi.expense_total, kpi.net_result) == (2250, 1580, 670)
    matrix = rp.report_matrix(cells, "expense", CUTOFF)
    assert matrix.columns == ["grp", "jan_actual", "jan_planned", "jan_forecast", "fev_actual", "fev_planned",
                              "fev_forecast", "period_total", "is_total"]
    rows = [tuple(int(v) if isinstance(v, Decimal) else v for v in r) for r in matrix.collect()]
    assert rows == [("PAYROLL", 700, 750, 800, 720, 600, 650, 1520, False),
                    ("TRAVEL", -40, 0, 0, 90, 100, -10, 60, False),
                    ("TOTAL GERAL", 660, 750, 800, 810, 700, 640, 1580, True)]
    summary = rp.summary_matrix(sm.surplus_deficit(cells), CUTOFF).collect()
    assert [r.grp for r in summary] == ["SUPERÁVIT/DÉFICIT", "TOTAL GERAL"]
    assert summary[0][1:-1] == summary[1][1:-1] and summary[0].period_total == 670


def test_keep_duplicates_mode(inputs):
    actual_rows = rc.keep_duplicate_actuals(lg.actual_expense_extract(inputs.ledger, YEAR),
                                            lg.actual_revenue_extract(inputs.ledger, YEAR))
    forecast_rows = rc.keep_duplicate_forecasts(fc.decoded_lines(inputs.forecast_lines))
    cells = rc.reconcile_keep_duplicates(inputs.planned_cells(SNAP, YEAR), actual_rows, forecast_rows, CUTOFF)
    fees = as_tuples(cells.where("grp = 'FEES' AND month_num = 1"), CELLS)
    assert fees == [("revenue", "FEES", 1, 1000, 300, 850, 850), ("revenue", "FEES", 1, 1000, 600, 850, 850)]
    kpi = sm.kpi_totals(cells).collect()[0]
    assert (kpi.revenue_total, kpi.net_result) == (3050, 1470)


def test_plan_drops_null_group_and_unmapped(inputs):
    lines = pl.snapshot_lines(inputs.plan_lines(), SNAP, YEAR)
    dropped = {r.nature_key: (r.lines, int(r.amount)) for r in pl.unmapped_natures(lines, inputs.mapping).collect()}
    assert dropped == {"CARRY-OVER": (1, 5000), "UNMAPPED": (1, 77)}


def test_empty_forecast_and_plan_act_as_zero(spark, inputs):
    empty = BudgetInputs(inputs.ledger, inputs.expense_plan.limit(0), inputs.revenue_plan.limit(0),
                         inputs.mapping, inputs.forecast_lines.limit(0))
    cells = {(r.flow, r.grp, r.month_num): (int(r.planned), int(r.forecast), int(r.final_value))
             for r in empty.cells(YEAR, SNAP, CUTOFF).collect()}
    assert cells[("revenue", "FEES", 1)] == (0, 0, 900)
    assert all(p == 0 and f == 0 for p, f, _ in cells.values())
    assert sm.kpi_totals(empty.cells(YEAR, SNAP, CUTOFF).limit(0)).collect()[0].net_result == 0
