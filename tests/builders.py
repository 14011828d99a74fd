"""Small input tables built in tests; every value is made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from budgetlens.schemas import CUBE_EXPORT, EXPENSE_PLAN, FORECAST_LINES, LEDGER, NATURE_MAPPING, REVENUE_PLAN

LOADED = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)


def d(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def ledger(spark, rows):
    """rows: (posting_date 'YYYY-MM-DD', level1, level3, level4, amount[, posting_id, loaded_at, entity_id])."""
    out = []
    for i, r in enumerate(rows):
        date, l1, l3, l4, amount, *rest = r
        pid = rest[0] if len(rest) > 0 else i + 1
        loaded = rest[1] if len(rest) > 1 else LOADED
        entity = rest[2] if len(rest) > 2 else 1
        out.append((pid, entity, dt.date.fromisoformat(date), l1, None, l3, l4, d(amount), None, loaded))
    return spark.createDataFrame(out, LEDGER)


def plans(spark, rows):
    """rows: (source_table, snapshot, nature, year_num, month_num, amount[, entity_id]) -> (expense, revenue)."""
    exp, rev = [], []
    for i, (src, snap, nature, year, month, amount, *rest) in enumerate(rows):
        entity = rest[0] if rest else 1
        if src == "expense":
            exp.append((i + 1, snap, entity, None, None, None, "3.1", nature, year, month, d(amount)))
        else:
            rev.append((i + 1, snap, entity, "4.1", nature, year, month, d(amount)))
    return spark.createDataFrame(exp, EXPENSE_PLAN), spark.createDataFrame(rev, REVENUE_PLAN)


def mapping(spark, rows):
    return spark.createDataFrame(rows, NATURE_MAPPING)


def forecast(spark, rows):
    """rows: (flow, grp, month_label, amount[, line_id, entity_id])."""
    out = []
    for i, (flow, grp, label, amount, *rest) in enumerate(rows):
        line = rest[0] if rest else i + 1
        entity = rest[1] if len(rest) > 1 else 1
        out.append((line, entity, flow, grp, label, d(amount)))
    return spark.createDataFrame(out, FORECAST_LINES)


def cube(spark, rows):
    return spark.createDataFrame(rows, CUBE_EXPORT)
