"""Reference SQL (DuckDB dialect) stating what each job returns for its default parameters.

Each constant is a complete query over views named after the input tables
(``ledger_postings``, ``expense_plan``, ``revenue_plan``, ``nature_mapping``,
``forecast_lines``, ``cube_export``). They are written from the rules, not
from the Spark plans: full outer joins where the jobs group a tagged union,
window filters where the jobs deduplicate, and so on, so that agreement
between the two is evidence. The tests run them in DuckDB and compare.
"""

from __future__ import annotations

from budgetlens.functions.months import MONTH_LABELS


def _k(expr: str) -> str:
    """K(x): upper-case, strip leading and trailing Unicode White_Space."""
    ws = r"[\pZ\t-\r\x{85}]"
    return f"upper(regexp_replace({expr}, '^{ws}+|{ws}+$', '', 'g'))"


_MONTH_CASE = "CASE lower({x}) " + " ".join(
    f"WHEN '{label}' THEN {i}" for i, label in enumerate(MONTH_LABELS, 1)) + " END"


def _month(x: str) -> str:
    return f"CAST({_MONTH_CASE.format(x=x)} AS INTEGER)"


def _whole(x: str) -> str:
    return f"CASE WHEN TRY_CAST({x} AS DOUBLE) % 1 = 0 THEN TRY_CAST(TRY_CAST({x} AS DOUBLE) AS INTEGER) END"


_REV = "('RECEITAS', 'RECEITAS EXCLUSIVAS DO ORÇAMENTO')"
_EXP = "('DESPESAS', 'DESPESAS EXCLUSIVAS DO ORÇAMENTO')"
_ALL = "('RECEITAS', 'RECEITAS EXCLUSIVAS DO ORÇAMENTO', 'DESPESAS', 'DESPESAS EXCLUSIVAS DO ORÇAMENTO')"
_D = "DECIMAL(38,2)"
_RELABEL = "'CONTRIBUIÇÃO DE ASSOCIADOS (CA)'"
_RELABELED = "'CONTRIBUIÇÃO DE ASSOCIADOS(CA)'"
_SNAP = "'PLANO 2024-2027 REV 2'"

CURRENT_POSTINGS_CTE = """cur AS (
  SELECT * FROM ledger_postings
  QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY loaded_at DESC) = 1
)"""

REPORT_POSTINGS_CTE = f"""rep AS (
  SELECT *, CASE WHEN level1 IN {_REV} THEN 'revenue' ELSE 'expense' END AS flow,
         CASE WHEN level1 IN {_REV} AND upper(level4) = {_RELABELED} THEN {_RELABEL}
              ELSE {_k('level3')} END AS grp,
         CAST(year(posting_date) AS INTEGER) AS year_num,
         CAST(month(posting_date) AS INTEGER) AS month_num
  FROM cur WHERE level1 IN {_ALL}
)"""


def _actuals_cte(year: int, by: str = "", name: str = "act") -> str:
    return f"""{name} AS (
  SELECT {by}flow, grp, month_num, CAST(sum(amount) AS {_D}) AS actual, count(*) AS postings
  FROM rep WHERE year_num = {year} GROUP BY ALL
)"""


def _planned_cte(snapshot: str, year: int, by: str = "", name: str = "pl") -> str:
    return f"""{name} AS (
  SELECT {by}r.flow, r.grp, l.month_num, CAST(coalesce(sum(l.amount), 0) AS {_D}) AS planned
  FROM (SELECT entity_id, nature, month_num, amount FROM expense_plan
        WHERE snapshot = {snapshot} AND year_num = {year}
        UNION ALL
        SELECT entity_id, nature, month_num, amount FROM revenue_plan
        WHERE snapshot = {snapshot} AND year_num = {year}) l
  JOIN (SELECT {_k('nature')} AS nature_key, {_k('grp')} AS grp,
               CASE lower(flow) WHEN 'receita' THEN 'revenue' WHEN 'despesa' THEN 'expense' END AS flow
        FROM nature_mapping) r ON {_k('l.nature')} = r.nature_key
  WHERE r.grp IS NOT NULL AND r.flow IS NOT NULL AND l.month_num IS NOT NULL
  GROUP BY ALL
)"""


FORECAST_LINES_CTE = f"""fl AS (
  SELECT DISTINCT line_id, entity_id, flow, grp AS grp_raw, {_k('grp')} AS grp, month_label,
         {_month('month_label')} AS month_num, amount
  FROM forecast_lines
)"""


def _forecast_cte(by: str = "") -> str:
    return f"""fc AS (
  SELECT {by}flow, grp, month_num, CAST(coalesce(sum(amount), 0) AS {_D}) AS forecast
  FROM fl GROUP BY ALL
)"""


def _cells_cte(month_end: int, entity: bool | str = False) -> str:
    e = "entity_id" if entity is True else entity or None
    keys = ([e] if e else []) + ["flow", "grp", "month_num"]
    on_pa = " AND ".join(f"p.{k} IS NOT DISTINCT FROM a.{k}" for k in keys)
    on_f = " AND ".join(f"pa.{k} IS NOT DISTINCT FROM f.{k}" for k in keys)
    pa_keys = ", ".join(f"coalesce(p.{k}, a.{k}) AS {k}" for k in keys)
    f_keys = ", ".join(f"coalesce(pa.{k}, f.{k}) AS {k}" for k in keys)
    return f"""pa AS (
  SELECT {pa_keys}, p.planned, a.actual FROM pl p FULL JOIN act a ON {on_pa}
), cells0 AS (
  SELECT {f_keys}, CAST(coalesce(pa.planned, 0) AS {_D}) AS planned,
         CAST(coalesce(pa.actual, 0) AS {_D}) AS actual, CAST(coalesce(f.forecast, 0) AS {_D}) AS forecast
  FROM pa FULL JOIN fc f ON {on_f}
), cells AS (
  SELECT *, CAST(CASE WHEN forecast > 0 THEN greatest(forecast, actual)
                      WHEN forecast = 0 AND actual <> 0 THEN actual
                      ELSE planned END AS {_D}) AS final_value
  FROM cells0 WHERE month_num <= {month_end}
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


CELLS_WITH = _with(CURRENT_POSTINGS_CTE, REPORT_POSTINGS_CTE, _actuals_cte(2025), _planned_cte(_SNAP, 2025),
                   FORECAST_LINES_CTE, _forecast_cte(), _cells_cte(12))
ENTITY_CELLS_WITH = _with(CURRENT_POSTINGS_CTE, REPORT_POSTINGS_CTE, _actuals_cte(2025, "entity_id, "),
                          _planned_cte(_SNAP, 2025, "l.entity_id, "), FORECAST_LINES_CTE,
                          _forecast_cte("entity_id, "), _cells_cte(12, entity=True))
CELL_COLS = "flow, grp, month_num, planned, actual, forecast, final_value"

ACTUALS_BY_GROUP_MONTH_SQL = _with(CURRENT_POSTINGS_CTE, REPORT_POSTINGS_CTE, _actuals_cte(2025)) + \
    "SELECT flow, grp, month_num, actual FROM act"

MAP_PLAN_SQL = _with(_planned_cte(_SNAP, 2025)) + "SELECT flow, grp, month_num, planned FROM pl"

FORECAST_CELLS_SQL = _with(FORECAST_LINES_CTE, _forecast_cte()) + "SELECT flow, grp, month_num, forecast FROM fc"

RECONCILE_CELLS_SQL = CELLS_WITH + f"SELECT {CELL_COLS} FROM cells"

BUDGET_REPORT_BY_ENTITY_SQL = ENTITY_CELLS_WITH + f"SELECT entity_id, {CELL_COLS} FROM cells"

RESOLVE_ACTUAL_FIRST_SQL = CELLS_WITH + f"""SELECT flow, grp, month_num, planned, actual, forecast,
  CAST(CASE WHEN actual <> 0 THEN actual WHEN forecast <> 0 THEN forecast ELSE planned END AS {_D}) AS final_value
FROM cells"""

REMAINING_PROJECTION_SQL = CELLS_WITH + f"""SELECT {CELL_COLS},
  CAST(CASE WHEN actual <> 0 AND forecast = 0 THEN planned - actual END AS {_D}) AS remaining
FROM cells"""

ACTUAL_REVENUE_SQL = _with(CURRENT_POSTINGS_CTE) + f"""SELECT
  CASE WHEN upper(level4) = {_RELABELED} THEN {_RELABEL} ELSE upper(level3) END AS grp,
  CAST(month(posting_date) AS INTEGER) AS month_num, CAST(sum(amount) AS {_D}) AS actual
FROM cur WHERE year(posting_date) = 2025 AND level1 IN {_REV}
GROUP BY level4, level3, month(posting_date)"""

ACTUAL_EXPENSE_SQL = _with(CURRENT_POSTINGS_CTE) + f"""SELECT upper(level3) AS grp,
  CAST(month(posting_date) AS INTEGER) AS month_num, CAST(sum(amount) AS {_D}) AS actual
FROM cur WHERE year(posting_date) = 2025 AND level1 IN {_EXP}
GROUP BY level3, month(posting_date)"""

RECONCILE_KEEP_DUPLICATES_SQL = _with(
    CURRENT_POSTINGS_CTE, _planned_cte(_SNAP, 2025), FORECAST_LINES_CTE,
    f"""a AS (
  SELECT 'expense' AS flow, {_k('upper(level3)')} AS grp, CAST(month(posting_date) AS INTEGER) AS month_num,
         sum(amount) AS actual
  FROM cur WHERE year(posting_date) = 2025 AND level1 IN {_EXP} GROUP BY level3, month(posting_date)
  UNION ALL
  SELECT 'revenue', {_k(f"CASE WHEN upper(level4) = {_RELABELED} THEN {_RELABEL} ELSE upper(level3) END")},
         CAST(month(posting_date) AS INTEGER), sum(amount)
  FROM cur WHERE year(posting_date) = 2025 AND level1 IN {_REV} GROUP BY level4, level3, month(posting_date)
)""",
    """f AS (SELECT flow, grp, month_num, coalesce(amount, 0) AS forecast FROM fl
       WHERE flow IN ('revenue', 'expense'))""",
    """pa AS (
  SELECT coalesce(p.flow, a.flow) AS flow, coalesce(p.grp, a.grp) AS grp,
         coalesce(p.month_num, a.month_num) AS month_num, p.planned, a.actual
  FROM pl p FULL JOIN a ON p.flow = a.flow AND p.grp IS NOT DISTINCT FROM a.grp
                        AND p.month_num IS NOT DISTINCT FROM a.month_num
)""",
    f"""c AS (
  SELECT coalesce(pa.flow, f.flow) AS flow, coalesce(pa.grp, f.grp) AS grp,
         coalesce(pa.month_num, f.month_num) AS month_num,
         CAST(coalesce(pa.planned, 0) AS {_D}) AS planned, CAST(coalesce(pa.actual, 0) AS {_D}) AS actual,
         CAST(coalesce(f.forecast, 0) AS {_D}) AS forecast
  FROM pa FULL JOIN f ON pa.flow = f.flow AND pa.grp IS NOT DISTINCT FROM f.grp
                      AND pa.month_num IS NOT DISTINCT FROM f.month_num
)""") + f"""SELECT flow, grp, month_num, planned, actual, forecast,
  CAST(CASE WHEN forecast > 0 THEN greatest(forecast, actual) WHEN forecast = 0 AND actual <> 0 THEN actual
            ELSE planned END AS {_D}) AS final_value
FROM c WHERE month_num <= 12"""

FINAL_VALUE_BRANCHES_SQL = CELLS_WITH + f"""SELECT flow,
  CASE WHEN forecast > 0 AND forecast >= actual THEN 'forecast_wins'
       WHEN forecast > 0 THEN 'actual_beats_forecast'
       WHEN forecast = 0 AND actual <> 0 THEN 'actual_only'
       WHEN forecast = 0 THEN 'plan_fallback'
       ELSE 'negative_forecast' END AS branch,
  count(*) AS cells, CAST(sum(final_value) AS {_D}) AS final_total
FROM cells GROUP BY ALL"""

CUBE_LINES_CTE = f"""cube AS (
  SELECT entity_caption AS entity_code, revision_caption AS snapshot, unit_caption AS org_unit,
         project_caption AS initiative, action_caption AS action_name, nature_code_caption AS nature_code,
         nature_caption AS nature, {_whole('year_caption')} AS year_num, {_whole('month_caption')} AS month_num,
         TRY_CAST(trim(adjusted_value) AS {_D}) AS amount
  FROM cube_export
)"""

CUBE_PERIOD_AGGREGATE_SQL = _with(CUBE_LINES_CTE) + f"""SELECT entity_code, snapshot, CAST(sum(amount) AS {_D}) AS amount
FROM cube WHERE year_num * 100 + month_num BETWEEN 202001 AND 202612
GROUP BY ALL HAVING count(amount) > 0"""

CUBE_SLICE_SQL = _with(CUBE_LINES_CTE) + f"""SELECT snapshot, org_unit, initiative, action_name, nature_code, nature,
  year_num, month_num, CAST(sum(amount) AS {_D}) AS amount
FROM cube WHERE entity_code = '26' AND year_num * 100 + month_num BETWEEN 202001 AND 202612
GROUP BY ALL HAVING count(amount) > 0"""

CUBE_EXPORT_INGEST_SQL = _with(CUBE_LINES_CTE) + f"SELECT * FROM cube WHERE snapshot = {_SNAP} AND year_num = 2025"

CUBE_VS_PLAN_CHECK_SQL = _with(CUBE_LINES_CTE, f"""p AS (
  SELECT snapshot, year_num, nature_code, sum(amount) AS plan_amount FROM expense_plan
  WHERE snapshot IS NOT NULL AND year_num IS NOT NULL AND nature_code IS NOT NULL GROUP BY ALL
)""", """c AS (
  SELECT snapshot, year_num, nature_code, sum(amount) AS cube_amount FROM cube
  WHERE snapshot IS NOT NULL AND year_num IS NOT NULL AND nature_code IS NOT NULL GROUP BY ALL
)""") + f"""SELECT coalesce(p.snapshot, c.snapshot) AS snapshot, coalesce(p.year_num, c.year_num) AS year_num,
  coalesce(p.nature_code, c.nature_code) AS nature_code,
  CAST(coalesce(p.plan_amount, 0) AS {_D}) AS plan_amount, CAST(coalesce(c.cube_amount, 0) AS {_D}) AS cube_amount,
  CAST(coalesce(c.cube_amount, 0) - coalesce(p.plan_amount, 0) AS {_D}) AS difference
FROM p FULL JOIN c USING (snapshot, year_num, nature_code)"""

COERCE_MONTH_VALUES_SQL = f"""SELECT month_caption AS caption, {_whole('month_caption')} AS month_num, count(*) AS rows
FROM cube_export WHERE month_caption IS NOT NULL GROUP BY month_caption"""

FORECAST_MONTH_NUMBERS_SQL = _with(FORECAST_LINES_CTE) + \
    "SELECT month_label, any_value(month_num) AS month_num, count(*) AS rows FROM fl GROUP BY month_label"

_PLAN_LINES = f"""SELECT 'expense' AS source_table, line_id, snapshot, entity_id, org_unit, initiative, action_name,
         nature_code, nature, year_num, month_num, amount
  FROM expense_plan WHERE snapshot = {_SNAP} AND year_num = 2025
  UNION ALL
  SELECT 'revenue', line_id, snapshot, entity_id, NULL, NULL, NULL, nature_code, nature, year_num, month_num, amount
  FROM revenue_plan WHERE snapshot = {_SNAP} AND year_num = 2025"""

UNMAPPED_PLAN_NATURES_SQL = f"""WITH l AS ({_PLAN_LINES}),
ok AS (SELECT {_k('nature')} AS nature_key FROM nature_mapping
       WHERE grp IS NOT NULL AND lower(flow) IN ('receita', 'despesa'))
SELECT source_table, {_k('nature')} AS nature_key, count(*) AS lines,
  CAST(coalesce(sum(amount), 0) AS {_D}) AS amount
FROM l WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.nature_key = {_k('l.nature')})
GROUP BY ALL"""

PLAN_INGEST_SQL = f"""SELECT * FROM ({_PLAN_LINES}) l
WHERE nature IS NOT NULL AND month_num BETWEEN 1 AND 12 AND amount IS NOT NULL"""

PLAN_BY_UNIT_ACTION_SQL = f"""SELECT org_unit, initiative, action_name, month_num,
  CAST(coalesce(sum(amount), 0) AS {_D}) AS planned, count(*) AS lines
FROM expense_plan WHERE snapshot = {_SNAP} AND year_num = 2025 GROUP BY ALL"""

MAPPING_CONFLICTS_SQL = f"""WITH t AS (
  SELECT DISTINCT {_k('nature')} AS nature_key, {_k('grp')} AS grp, lower(flow) AS flow
  FROM nature_mapping WHERE nature IS NOT NULL
)
SELECT nature_key, count(*) AS targets,
  coalesce(list_sort(list(DISTINCT grp) FILTER (WHERE grp IS NOT NULL)), []) AS groups
FROM t GROUP BY nature_key HAVING count(*) > 1"""

MAPPING_INGEST_SQL = f"""SELECT {_k('nature')} AS nature, {_k('grp')} AS grp,
  CASE lower(flow) WHEN 'receita' THEN 'revenue' ELSE 'expense' END AS flow, count(*) AS lines
FROM nature_mapping
WHERE coalesce(length({_k('nature')}), 0) > 0 AND coalesce(length({_k('grp')}), 0) > 0
  AND lower(flow) IN ('receita', 'despesa')
GROUP BY ALL"""

FORECAST_INGEST_SQL = _with(FORECAST_LINES_CTE) + """SELECT line_id, entity_id, flow, grp, month_num, amount
FROM fl WHERE coalesce(length(grp), 0) > 0 AND month_num IS NOT NULL AND amount IS NOT NULL"""

NET_ZERO_CELLS_SQL = CELLS_WITH + """SELECT c.flow, c.grp, c.month_num, a.postings, c.planned
FROM cells c JOIN act a ON c.flow = a.flow AND c.grp IS NOT DISTINCT FROM a.grp AND c.month_num = a.month_num
WHERE c.actual = 0 AND c.forecast = 0"""

FORECAST_ACCURACY_SQL = CELLS_WITH + f"""SELECT flow, grp, month_num, CAST(abs(actual - forecast) AS {_D}) AS abs_error,
  CAST(abs(actual - forecast) AS DOUBLE) / CAST(abs(forecast) AS DOUBLE) AS pct_error
FROM cells WHERE forecast <> 0 AND actual <> 0"""

EXECUTION_RATE_SQL = CELLS_WITH + f"""SELECT flow, grp, CAST(sum(planned) AS {_D}) AS planned_total,
  CAST(sum(actual) AS {_D}) AS actual_total,
  CASE WHEN sum(planned) <> 0 THEN CAST(sum(actual) AS DOUBLE) / CAST(sum(planned) AS DOUBLE) END AS executed_share
FROM cells GROUP BY ALL"""

SURPLUS_DEFICIT_SQL = CELLS_WITH + f"""SELECT 'SUPERÁVIT/DÉFICIT' AS grp, month_num,
  {', '.join(f"CAST(sum(CASE flow WHEN 'revenue' THEN {m} ELSE -{m} END) AS {_D}) AS {m}"
             for m in ('planned', 'actual', 'forecast', 'final_value'))}
FROM cells WHERE flow IN ('revenue', 'expense') GROUP BY month_num"""

KPI_TOTALS_SQL = CELLS_WITH + f"""SELECT
  CAST(coalesce(sum(final_value) FILTER (WHERE flow = 'revenue'), 0) AS {_D}) AS revenue_total,
  CAST(coalesce(sum(final_value) FILTER (WHERE flow = 'expense'), 0) AS {_D}) AS expense_total,
  CAST(coalesce(sum(final_value) FILTER (WHERE flow = 'revenue'), 0)
       - coalesce(sum(final_value) FILTER (WHERE flow = 'expense'), 0) AS {_D}) AS net_result
FROM cells"""

KPI_BY_CUTOFF_SQL = CELLS_WITH + f"""SELECT CAST(m.month_end AS INTEGER) AS month_end,
  CAST(coalesce(sum(c.final_value) FILTER (WHERE c.flow = 'revenue'), 0) AS {_D}) AS revenue_total,
  CAST(coalesce(sum(c.final_value) FILTER (WHERE c.flow = 'expense'), 0) AS {_D}) AS expense_total,
  CAST(coalesce(sum(c.final_value) FILTER (WHERE c.flow = 'revenue'), 0)
       - coalesce(sum(c.final_value) FILTER (WHERE c.flow = 'expense'), 0) AS {_D}) AS net_result
FROM range(1, 13) m(month_end) LEFT JOIN cells c ON c.month_num <= m.month_end
GROUP BY m.month_end"""

ENTITY_KPI_TOTALS_SQL = ENTITY_CELLS_WITH + f"""SELECT entity_id,
  CAST(coalesce(sum(final_value) FILTER (WHERE flow = 'revenue'), 0) AS {_D}) AS revenue_total,
  CAST(coalesce(sum(final_value) FILTER (WHERE flow = 'expense'), 0) AS {_D}) AS expense_total,
  CAST(coalesce(sum(final_value) FILTER (WHERE flow = 'revenue'), 0)
       - coalesce(sum(final_value) FILTER (WHERE flow = 'expense'), 0) AS {_D}) AS net_result
FROM cells GROUP BY entity_id"""

ENTITY_SURPLUS_DEFICIT_SQL = ENTITY_CELLS_WITH + f"""SELECT entity_id, month_num, 'SUPERÁVIT/DÉFICIT' AS grp,
  {', '.join(f"CAST(sum(CASE flow WHEN 'revenue' THEN {m} ELSE -{m} END) AS {_D}) AS {m}"
             for m in ('planned', 'actual', 'forecast', 'final_value'))}
FROM cells WHERE flow IN ('revenue', 'expense') GROUP BY entity_id, month_num"""

_MATRIX_SUMS = ",\n  ".join(
    f"CAST(coalesce(sum({x}) FILTER (WHERE month_num = {m}), 0) AS {_D}) AS {MONTH_LABELS[m - 1]}_{x}"
    for m in range(1, 13) for x in ("actual", "planned", "forecast"))
_MATRIX_COLS = ", ".join(f"{MONTH_LABELS[m - 1]}_{x}" for m in range(1, 13) for x in ("actual", "planned", "forecast"))
_MATRIX_TOTALS = ", ".join(f"CAST(sum({c}) AS {_D})" for c in _MATRIX_COLS.split(", "))


def _matrix_sql(flow: str) -> str:
    return CELLS_WITH + f""", g AS (
  SELECT grp, {_MATRIX_SUMS},
  CAST(coalesce(sum(final_value), 0) AS {_D}) AS period_total
  FROM cells WHERE flow = '{flow}' AND grp IS NOT NULL GROUP BY grp
)
SELECT grp, {_MATRIX_COLS}, period_total, false AS is_total FROM g
UNION ALL
SELECT 'TOTAL GERAL', {_MATRIX_TOTALS}, CAST(sum(period_total) AS {_D}), true FROM g HAVING count(*) > 0"""


REPORT_MATRIX_REVENUE_SQL = _matrix_sql("revenue")
REPORT_MATRIX_EXPENSE_SQL = _matrix_sql("expense")

ENTITY_REPORT_MATRICES_SQL = ENTITY_CELLS_WITH + f""", g AS (
  SELECT entity_id, flow, grp, {_MATRIX_SUMS},
  CAST(coalesce(sum(final_value), 0) AS {_D}) AS period_total
  FROM cells WHERE flow IN ('revenue', 'expense') AND grp IS NOT NULL GROUP BY entity_id, flow, grp
)
SELECT entity_id, flow, grp, {_MATRIX_COLS}, period_total, false AS is_total FROM g
UNION ALL
SELECT entity_id, flow, 'TOTAL GERAL', {_MATRIX_TOTALS}, CAST(sum(period_total) AS {_D}), true
FROM g GROUP BY entity_id, flow"""

REPORT_MATRIX_SUMMARY_SQL = CELLS_WITH + f""", s AS (
  SELECT month_num,
  {', '.join(f"sum(CASE flow WHEN 'revenue' THEN {m} ELSE -{m} END) AS {m}"
             for m in ('planned', 'actual', 'forecast', 'final_value'))}
  FROM cells WHERE flow IN ('revenue', 'expense') GROUP BY month_num
), one AS (
  SELECT {_MATRIX_SUMS},
  CAST(coalesce(sum(final_value), 0) AS {_D}) AS period_total
  FROM s HAVING count(*) > 0
)
SELECT 'SUPERÁVIT/DÉFICIT' AS grp, {_MATRIX_COLS}, period_total, false AS is_total FROM one
UNION ALL
SELECT 'TOTAL GERAL', {_MATRIX_COLS}, period_total, true FROM one"""


def _compact(x: str) -> str:
    v = f"CAST({x} AS DOUBLE)"
    return f"""CASE WHEN {v} IS NULL OR {v} = 0 THEN '-'
     WHEN abs({v}) >= 1000000 THEN replace(printf('%.1f', {v} / 1000000), '.', ',') || 'M'
     WHEN abs({v}) >= 1000 THEN replace(printf('%.1f', {v} / 1000), '.', ',') || 'k'
     ELSE replace(printf('%.0f', {v}), '.', ',') END"""


def _currency(x: str) -> str:
    return f"'R$ ' || translate(format('{{:,.2f}}', {x}), ',.', '.,')"


DISPLAY_TABLE_SQL = f"""WITH m AS ({REPORT_MATRIX_EXPENSE_SQL})
SELECT grp, {', '.join(f"{_compact(c)} AS {c}" for c in _MATRIX_COLS.split(', '))},
  {_compact('period_total')} AS period_total, is_total FROM m"""

KPI_DISPLAY_SQL = f"""WITH k AS ({KPI_TOTALS_SQL})
SELECT {_currency('revenue_total')} AS revenue_text, {_currency('expense_total')} AS expense_text,
  {_currency('net_result')} AS net_text,
  CASE WHEN net_result >= 0 THEN 'positive' ELSE 'negative' END AS result_sign FROM k"""

FORMAT_COMPACT_SQL = f"""SELECT DISTINCT amount, {_compact('amount')} AS compact
FROM ledger_postings WHERE amount IS NOT NULL"""

FORMAT_CURRENCY_SQL = f"""SELECT DISTINCT amount, {_currency('amount')} AS currency
FROM ledger_postings WHERE amount IS NOT NULL"""

NORMALIZE_GROUP_KEYS_SQL = f"""SELECT source, raw_label, {_k('raw_label')} AS key_label, count(*) AS rows FROM (
  SELECT 'ledger' AS source, level3 AS raw_label FROM ledger_postings
  UNION ALL SELECT 'mapping', grp FROM nature_mapping
  UNION ALL SELECT 'forecast', grp FROM forecast_lines
) WHERE raw_label IS NOT NULL GROUP BY ALL"""

NEAR_DUPLICATE_GROUP_LABELS_SQL = _with(CURRENT_POSTINGS_CTE, REPORT_POSTINGS_CTE, f"""keys AS (
  SELECT key, list_sort(list(DISTINCT source)) AS sources,
         regexp_replace(key, '[\\pZ\\t-\\r\\x{{85}}().,-]', '', 'g') AS squeezed
  FROM (SELECT 'ledger' AS source, grp AS key FROM rep
        UNION ALL SELECT 'mapping', {_k('grp')} FROM nature_mapping
        UNION ALL SELECT 'forecast', {_k('grp')} FROM forecast_lines)
  WHERE key IS NOT NULL GROUP BY key
)""") + """SELECT a.key AS key_a, b.key AS key_b, a.sources AS sources_a, b.sources AS sources_b
FROM keys a JOIN keys b ON a.squeezed = b.squeezed AND a.key < b.key"""

YEAR_OVER_YEAR_ACTUALS_SQL = _with(CURRENT_POSTINGS_CTE, REPORT_POSTINGS_CTE, _actuals_cte(2026, name="y"),
                                   _actuals_cte(2025, name="p")) + f"""SELECT coalesce(y.flow, p.flow) AS flow,
  coalesce(y.grp, p.grp) AS grp, coalesce(y.month_num, p.month_num) AS month_num,
  CAST(coalesce(y.actual, 0) AS {_D}) AS actual_y, CAST(coalesce(p.actual, 0) AS {_D}) AS actual_prev,
  CAST(coalesce(y.actual, 0) - coalesce(p.actual, 0) AS {_D}) AS change
FROM y FULL JOIN p ON y.flow = p.flow AND y.grp IS NOT DISTINCT FROM p.grp AND y.month_num = p.month_num"""

PLAN_SNAPSHOT_DIFF_SQL = _with(_planned_cte("'PLANO 2024-2027 REV 1'", 2025, name="a"),
                               _planned_cte(_SNAP, 2025, name="b")) + f"""SELECT coalesce(a.flow, b.flow) AS flow,
  coalesce(a.grp, b.grp) AS grp, coalesce(a.month_num, b.month_num) AS month_num,
  CAST(coalesce(a.planned, 0) AS {_D}) AS planned_a, CAST(coalesce(b.planned, 0) AS {_D}) AS planned_b,
  CAST(coalesce(b.planned, 0) - coalesce(a.planned, 0) AS {_D}) AS delta
FROM a FULL JOIN b ON a.flow = b.flow AND a.grp = b.grp AND a.month_num = b.month_num"""

FORECAST_COVERAGE_SQL = CELLS_WITH + """, k AS (
  SELECT flow, grp, 'f' AS s FROM fc WHERE grp IS NOT NULL
  UNION ALL SELECT flow, grp, 'p' FROM pl WHERE grp IS NOT NULL
  UNION ALL SELECT flow, grp, 'a' FROM act WHERE grp IS NOT NULL
)
SELECT flow, grp, bool_or(s = 'f') AS in_forecast, bool_or(s = 'p') AS in_plan, bool_or(s = 'a') AS in_actual
FROM k GROUP BY flow, grp"""

DUPLICATE_KEY_AUDIT_SQL = _with(CURRENT_POSTINGS_CTE, FORECAST_LINES_CTE, f"""r AS (
  SELECT {_k(f"CASE WHEN upper(level4) = {_RELABELED} THEN {_RELABEL} ELSE upper(level3) END")} AS grp,
         CAST(month(posting_date) AS INTEGER) AS month_num
  FROM cur WHERE year(posting_date) = 2025 AND level1 IN {_REV} GROUP BY level4, level3, month(posting_date)
)""") + """SELECT 'actual_revenue' AS source, 'revenue' AS flow, grp, month_num, count(*) AS occurrences
FROM r GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'forecast', flow, grp, month_num, count(*) FROM fl GROUP BY ALL HAVING count(*) > 1"""

ACCOUNT_HIERARCHY_ROLLUP_SQL = _with(CURRENT_POSTINGS_CTE) + f"""SELECT level1, level2, level3, level4,
  CAST(4 - grouping(level1) - grouping(level2) - grouping(level3) - grouping(level4) AS INTEGER) AS depth,
  CAST(sum(amount) AS {_D}) AS amount
FROM cur WHERE year(posting_date) = 2025
GROUP BY ROLLUP (level1, level2, level3, level4)"""

YTD_RUNNING_TOTALS_SQL = CELLS_WITH + f"""SELECT a.flow, a.grp, a.month_num, a.final_value,
  CAST((SELECT sum(b.final_value) FROM cells b WHERE b.flow = a.flow AND b.grp IS NOT DISTINCT FROM a.grp
        AND b.month_num <= a.month_num) AS {_D}) AS ytd_final
FROM cells a"""

TOP_VARIANCE_GROUPS_SQL = CELLS_WITH + f""", v AS (
  SELECT flow, grp, CAST(sum(final_value) - sum(planned) AS {_D}) AS variance FROM cells GROUP BY ALL
)
SELECT flow, CAST(rank AS INTEGER) AS rank, grp, variance FROM (
  SELECT *, row_number() OVER (PARTITION BY flow ORDER BY abs(variance) DESC, grp ASC NULLS LAST) AS rank FROM v
) WHERE rank <= 5"""

CELL_DRILLDOWN_SQL = _with(CURRENT_POSTINGS_CTE, REPORT_POSTINGS_CTE) + """SELECT posting_id, entity_id, posting_date,
  level1, level2, level3, level4, amount, memo, loaded_at
FROM rep WHERE year_num = 2025 AND flow = 'expense' AND grp = 'CUSTOS OPERACIONAIS' AND month_num = 3"""

LEDGER_YEAR_EXTRACT_SQL = f"""SELECT *, CASE WHEN level1 IN {_REV} THEN 'revenue' ELSE 'expense' END AS flow
FROM ledger_postings WHERE year(posting_date) = 2025 AND level1 IN {_ALL}"""

ACTUALS_AS_OF_SQL = f"""WITH cur AS (
  SELECT * FROM ledger_postings WHERE loaded_at <= TIMESTAMPTZ '2026-01-31 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY loaded_at DESC) = 1
), {REPORT_POSTINGS_CTE}
SELECT flow, grp, month_num, CAST(sum(amount) AS {_D}) AS actual FROM rep WHERE year_num = 2025 GROUP BY ALL"""

LATE_POSTINGS_SQL = _with(CURRENT_POSTINGS_CTE, """l AS (
  SELECT *, loaded_at >= make_timestamptz(year(c), month(c), day(c), 0, 0, 0, 'UTC') AS late
  FROM (SELECT *, CAST(date_trunc('month', posting_date) + INTERVAL 1 MONTH + INTERVAL 10 DAY AS DATE) AS c
        FROM cur)
)""") + f"""SELECT entity_id, CAST(year(posting_date) AS INTEGER) AS year_num,
  CAST(month(posting_date) AS INTEGER) AS month_num, count(*) AS postings, count(*) FILTER (WHERE late) AS late_postings,
  CAST(coalesce(sum(amount) FILTER (WHERE late), 0) AS {_D}) AS late_amount
FROM l GROUP BY ALL"""

LEDGER_EXCLUSION_AUDIT_SQL = f"""WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY posting_id, loaded_at) AS copy,
         max(loaded_at) OVER (PARTITION BY posting_id) AS newest
  FROM ledger_postings
)
SELECT CASE WHEN copy > 1 THEN 'repeat'
            WHEN loaded_at < newest THEN 'superseded'
            WHEN level1 NOT IN {_ALL} AND {_k('level1')} IN {_ALL} THEN 'class_variant'
            WHEN level1 NOT IN {_ALL} THEN 'other_class'
            WHEN level3 IS NULL THEN 'null_group'
            ELSE 'kept' END AS reason,
  count(*) AS rows, CAST(sum(amount) AS {_D}) AS amount
FROM r WHERE year(posting_date) = 2025 GROUP BY ALL"""

MONTHLY_TOTALS_SQL = CELLS_WITH + f"""SELECT month_num,
  {', '.join(f"CAST(sum({m}) AS {_D}) AS {m}" for m in ('planned', 'actual', 'forecast', 'final_value'))}
FROM cells WHERE flow = 'revenue' GROUP BY month_num"""

GROUP_PERIOD_TOTALS_SQL = CELLS_WITH + f"""SELECT flow, grp, CAST(sum(final_value) AS {_D}) AS period_total
FROM cells GROUP BY flow, grp"""

PLAN_LINES_SQL = f"SELECT * FROM ({_PLAN_LINES})"

LEDGER_MERGE_SQL = _with(CURRENT_POSTINGS_CTE) + "SELECT * FROM cur"

LEDGER_STREAM_ACTUALS_SQL = _with(CURRENT_POSTINGS_CTE, REPORT_POSTINGS_CTE) + f"""SELECT entity_id, year_num,
  month_num, flow, grp, CAST(sum(amount) AS {_D}) AS actual
FROM rep GROUP BY ALL"""

REPORT_PUBLISH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS row_count"
    for name, sql in (("cells", RECONCILE_CELLS_SQL), ("surplus_deficit", SURPLUS_DEFICIT_SQL),
                      ("kpis", KPI_TOTALS_SQL), ("matrix_revenue", REPORT_MATRIX_REVENUE_SQL),
                      ("matrix_expense", REPORT_MATRIX_EXPENSE_SQL),
                      ("matrix_summary", REPORT_MATRIX_SUMMARY_SQL)))


REPORT_PREVIEW_HISTORY_SQL = _with("""pv AS (
  SELECT CAST(p AS INTEGER) AS preview_month, CAST(make_date(2025 + p // 12, p % 12 + 1, 11) AS TIMESTAMPTZ) AS closes FROM range(1, 13) t(p)
)""", """cur AS (
  SELECT preview_month, l.* FROM pv JOIN ledger_postings l ON l.loaded_at < closes
  QUALIFY row_number() OVER (PARTITION BY preview_month, posting_id ORDER BY loaded_at DESC) = 1
)""", REPORT_POSTINGS_CTE, _actuals_cte(2025, "preview_month, "), _planned_cte(_SNAP, 2025, name="pl0"),
    "pl AS (SELECT preview_month, pl0.* FROM pv, pl0)", FORECAST_LINES_CTE, _forecast_cte().replace("fc AS", "fc0 AS"),
    "fc AS (SELECT preview_month, fc0.* FROM pv, fc0)", _cells_cte(12, "preview_month"),
    "shown AS (SELECT * FROM cells WHERE month_num <= preview_month)") + f"""SELECT n.preview_month, n.flow, n.grp, n.month_num, n.actual, n.final_value,
  b.final_value AS previous_value, CAST(n.final_value - b.final_value AS {_D}) AS change
FROM shown n LEFT JOIN shown b ON b.preview_month = n.preview_month - 1 AND b.flow = n.flow AND b.grp IS NOT DISTINCT FROM n.grp AND b.month_num = n.month_num"""

PROJECTION_BACKTEST_SQL = _with("""pv AS (
  SELECT CAST(p AS INTEGER) AS preview_month, CAST(make_date(2025 + (p + 1 > 12)::INTEGER, p % 12 + 1, 11) AS TIMESTAMPTZ) AS closes FROM range(1, 12) t(p)
), cur AS (
  SELECT preview_month, l.* FROM pv JOIN ledger_postings l ON l.loaded_at < closes
  QUALIFY row_number() OVER (PARTITION BY preview_month, posting_id ORDER BY loaded_at DESC) = 1
)""", REPORT_POSTINGS_CTE.replace("FROM cur WHERE", "FROM cur WHERE month(posting_date) <= preview_month AND"),
    _actuals_cte(2025, "preview_month, "), _planned_cte(_SNAP, 2025, name="pl0"),
    "pl AS (SELECT preview_month, pl0.* FROM pv, pl0)", FORECAST_LINES_CTE, _forecast_cte().replace("fc AS", "fc0 AS"),
    "fc AS (SELECT preview_month, fc0.* FROM pv, fc0)", _cells_cte(12, "preview_month"),
    f"became AS (SELECT flow, grp, sum(actual) AS actual FROM ({ACTUALS_BY_GROUP_MONTH_SQL}) GROUP BY ALL)",
    """rules AS (
  SELECT preview_month, 'coded' AS rule, flow, grp, final_value AS value FROM cells
  UNION ALL SELECT preview_month, 'documented', flow, grp, CASE WHEN actual <> 0 THEN actual WHEN forecast <> 0 THEN forecast ELSE planned END FROM cells
  UNION ALL SELECT preview_month, 'plan', flow, grp, planned FROM cells
)""", """projected AS (SELECT preview_month, rule, flow, grp, sum(value) AS projected FROM rules GROUP BY ALL)""",
    """every AS (
  SELECT preview_month, rule, flow, grp FROM projected
  UNION SELECT preview_month, rule, flow, grp FROM pv, (VALUES ('coded'), ('documented'), ('plan')) r(rule), became
)""") + f"""SELECT e.preview_month, e.rule, e.flow, e.grp, CAST(coalesce(projected, 0) AS {_D}) AS projected,
  CAST(coalesce(actual, 0) AS {_D}) AS actual, CAST(coalesce(projected, 0) - coalesce(actual, 0) AS {_D}) AS error
FROM every e LEFT JOIN projected p ON p.preview_month = e.preview_month AND p.rule = e.rule AND p.flow = e.flow AND p.grp IS NOT DISTINCT FROM e.grp
LEFT JOIN became b ON b.flow = e.flow AND b.grp IS NOT DISTINCT FROM e.grp"""

# ``n`` counts the cells that a line reaches.
REPORT_TIE_OUT_SQL = ENTITY_CELLS_WITH + f""", routes AS (
  SELECT {_k('nature')} AS nature_key, count(*) AS n FROM nature_mapping
  WHERE {_k('grp')} IS NOT NULL AND lower(flow) IN ('receita', 'despesa') GROUP BY ALL
), lines AS (
  SELECT entity_id, 'ledger' AS source, coalesce(amount, 0) AS amount, CAST(level1 IN {_ALL} AS INTEGER) AS n
  FROM cur WHERE year(posting_date) = 2025 AND {_k('level1')} IN {_ALL}
  UNION ALL
  SELECT entity_id, 'plan', coalesce(amount, 0), CASE WHEN month_num <= 12 THEN coalesce(r.n, 0) ELSE 0 END
  FROM ({_PLAN_LINES}) l LEFT JOIN routes r ON {_k('l.nature')} = r.nature_key WHERE snapshot = {_SNAP} AND year_num = 2025
  UNION ALL
  SELECT entity_id, 'forecast', coalesce(amount, 0), CAST(month_num IS NOT NULL AS INTEGER) FROM fl
), decided AS (
  SELECT *, CASE WHEN forecast > 0 AND forecast >= actual THEN 'forecast' WHEN forecast >= 0 AND actual <> 0 THEN 'ledger' ELSE 'plan' END AS by_source FROM cells
), held AS (
  SELECT entity_id, 'ledger' AS source, actual AS amount, by_source FROM decided
  UNION ALL SELECT entity_id, 'plan', planned, by_source FROM decided
  UNION ALL SELECT entity_id, 'forecast', forecast, by_source FROM decided
), sums AS (
  SELECT entity_id, source, sum(amount) AS total, sum(CASE WHEN n = 0 THEN amount ELSE 0 END) AS lost,
         sum(CASE WHEN n > 1 THEN amount * (n - 1) ELSE 0 END) AS repeated FROM lines GROUP BY ALL
), shares AS (
  SELECT entity_id, source, sum(CASE WHEN source = by_source THEN amount ELSE 0 END) AS decisive,
         sum(CASE WHEN source = by_source THEN 0 ELSE amount END) AS overruled FROM held GROUP BY ALL
)
SELECT entity_id, source, CAST(total AS {_D}) AS total, CAST(lost AS {_D}) AS lost, CAST(repeated AS {_D}) AS repeated,
  CAST(coalesce(decisive, 0) AS {_D}) AS decisive, CAST(coalesce(overruled, 0) AS {_D}) AS overruled
FROM sums LEFT JOIN shares USING (entity_id, source)"""

CUBE_PERIOD_AGGREGATE_BY_ENTITY_RANGE_SQL = _with(CUBE_LINES_CTE) + f"""SELECT entity_code, snapshot,
  CAST(coalesce(sum(cube), 0) AS {_D}) AS cube_amount, CAST(coalesce(sum(plan), 0) AS {_D}) AS plan_amount,
  CAST(coalesce(sum(cube), 0) - coalesce(sum(plan), 0) AS {_D}) AS difference
FROM (SELECT entity_code, snapshot, year_num, month_num, amount AS cube, NULL AS plan FROM cube
      UNION ALL SELECT CAST(entity_id AS VARCHAR), snapshot, year_num, month_num, NULL, amount FROM expense_plan)
WHERE year_num * 100 + month_num BETWEEN 202407 AND 202606 AND coalesce(cube, plan) IS NOT NULL GROUP BY ALL"""

UNUSUAL_POSTINGS_SQL = _with(CURRENT_POSTINGS_CTE, f"""s AS (
  SELECT *, {_k('level4')} AS account, log10(CAST(abs(amount) AS DOUBLE)) AS size FROM cur WHERE amount <> 0
)""", "m AS (SELECT account, median(size) AS middle FROM s GROUP BY ALL)",
    "d AS (SELECT account, greatest(median(abs(size - middle)), 0.05) AS spread FROM s JOIN m USING (account) GROUP BY ALL)") + """SELECT posting_id, entity_id,
  account, amount, power(10, middle) AS usual_amount, abs(size - middle) / spread AS score
FROM s JOIN m USING (account) JOIN d USING (account) WHERE abs(size - middle) / spread > 5"""

UNMAPPED_NATURE_SUGGESTIONS_SQL = f"""WITH u AS (
  SELECT nature_key, CAST(sum(amount) AS {_D}) AS amount FROM ({UNMAPPED_PLAN_NATURES_SQL}) WHERE nature_key IS NOT NULL GROUP BY ALL
), t AS (
  SELECT x AS nature, list_distinct([substr(y, CAST(i AS BIGINT), 3) FOR i IN range(1, length(y) - 1)]) AS grams
  FROM (SELECT x, ' ' || strip_accents(lower(x)) || ' ' AS y
        FROM (SELECT nature_key AS x FROM u UNION SELECT nature FROM ({MAPPING_INGEST_SQL})))
), p AS (
  SELECT u.nature_key, m.nature, m.flow, m.grp, len(list_intersect(a.grams, b.grams)) AS both_have,
         both_have / (len(a.grams) + len(b.grams) - both_have) AS similarity
  FROM u JOIN t a ON a.nature = u.nature_key, ({MAPPING_INGEST_SQL}) m JOIN t b ON b.nature = m.nature
), best AS (
  SELECT * FROM p WHERE similarity >= 0.5
  QUALIFY row_number() OVER (PARTITION BY nature_key ORDER BY similarity DESC, nature, flow, grp) = 1
)
SELECT u.nature_key, u.amount, best.nature AS suggested_nature, best.flow AS suggested_flow, best.grp AS suggested_grp, similarity
FROM u LEFT JOIN best USING (nature_key)"""


def reference_sql() -> dict[str, str]:
    """Reference SQL per job name, for the jobs whose result the SQL can state exactly."""
    return {
        "actuals_by_group_month": ACTUALS_BY_GROUP_MONTH_SQL,
        "map_plan": MAP_PLAN_SQL,
        "forecast_cells": FORECAST_CELLS_SQL,
        "reconcile_cells": RECONCILE_CELLS_SQL,
        "budget_report": RECONCILE_CELLS_SQL,
        "budget_report_by_entity": BUDGET_REPORT_BY_ENTITY_SQL,
        "reconcile_keep_duplicates": RECONCILE_KEEP_DUPLICATES_SQL,
        "actual_revenue": ACTUAL_REVENUE_SQL,
        "final_value_branches": FINAL_VALUE_BRANCHES_SQL,
        "cube_period_aggregate": CUBE_PERIOD_AGGREGATE_SQL,
        "cube_slice": CUBE_SLICE_SQL,
        "resolve_actual_first": RESOLVE_ACTUAL_FIRST_SQL,
        "remaining_projection": REMAINING_PROJECTION_SQL,
        "coerce_month_values": COERCE_MONTH_VALUES_SQL,
        "forecast_month_numbers": FORECAST_MONTH_NUMBERS_SQL,
        "unmapped_plan_natures": UNMAPPED_PLAN_NATURES_SQL,
        "mapping_conflicts": MAPPING_CONFLICTS_SQL,
        "near_duplicate_group_labels": NEAR_DUPLICATE_GROUP_LABELS_SQL,
        "net_zero_cells": NET_ZERO_CELLS_SQL,
        "cube_vs_plan_check": CUBE_VS_PLAN_CHECK_SQL,
        "plan_by_unit_action": PLAN_BY_UNIT_ACTION_SQL,
        "forecast_accuracy": FORECAST_ACCURACY_SQL,
        "entity_surplus_deficit": ENTITY_SURPLUS_DEFICIT_SQL,
        "entity_report_matrices": ENTITY_REPORT_MATRICES_SQL,
        "cell_drilldown": CELL_DRILLDOWN_SQL,
        "actual_expense": ACTUAL_EXPENSE_SQL,
        "ledger_year_extract": LEDGER_YEAR_EXTRACT_SQL,
        "forecast_ingest": FORECAST_INGEST_SQL,
        "mapping_ingest": MAPPING_INGEST_SQL,
        "plan_ingest": PLAN_INGEST_SQL,
        "cube_export_ingest": CUBE_EXPORT_INGEST_SQL,
        "actuals_as_of": ACTUALS_AS_OF_SQL,
        "late_postings": LATE_POSTINGS_SQL,
        "ledger_exclusion_audit": LEDGER_EXCLUSION_AUDIT_SQL,
        "surplus_deficit": SURPLUS_DEFICIT_SQL,
        "kpi_totals": KPI_TOTALS_SQL,
        "report_matrix_revenue": REPORT_MATRIX_REVENUE_SQL,
        "report_matrix_expense": REPORT_MATRIX_EXPENSE_SQL,
        "report_matrix_summary": REPORT_MATRIX_SUMMARY_SQL,
        "display_table": DISPLAY_TABLE_SQL,
        "kpi_display": KPI_DISPLAY_SQL,
        "format_compact": FORMAT_COMPACT_SQL,
        "format_currency": FORMAT_CURRENCY_SQL,
        "normalize_group_keys": NORMALIZE_GROUP_KEYS_SQL,
        "year_over_year_actuals": YEAR_OVER_YEAR_ACTUALS_SQL,
        "execution_rate": EXECUTION_RATE_SQL,
        "plan_snapshot_diff": PLAN_SNAPSHOT_DIFF_SQL,
        "forecast_coverage": FORECAST_COVERAGE_SQL,
        "duplicate_key_audit": DUPLICATE_KEY_AUDIT_SQL,
        "account_hierarchy_rollup": ACCOUNT_HIERARCHY_ROLLUP_SQL,
        "ytd_running_totals": YTD_RUNNING_TOTALS_SQL,
        "top_variance_groups": TOP_VARIANCE_GROUPS_SQL,
        "entity_kpi_totals": ENTITY_KPI_TOTALS_SQL,
        "kpi_by_cutoff": KPI_BY_CUTOFF_SQL,
        "ledger_merge": LEDGER_MERGE_SQL,
        "ledger_stream_actuals": LEDGER_STREAM_ACTUALS_SQL,
        "report_publish": REPORT_PUBLISH_SQL,
        "monthly_totals": MONTHLY_TOTALS_SQL,
        "group_period_totals": GROUP_PERIOD_TOTALS_SQL,
        "plan_lines": PLAN_LINES_SQL,
        "report_preview_history": REPORT_PREVIEW_HISTORY_SQL,
        "cube_period_aggregate_by_entity_range": CUBE_PERIOD_AGGREGATE_BY_ENTITY_RANGE_SQL,
        "unusual_postings": UNUSUAL_POSTINGS_SQL,
        "report_tie_out": REPORT_TIE_OUT_SQL,
        "projection_backtest": PROJECTION_BACKTEST_SQL,
        "unmapped_nature_suggestions": UNMAPPED_NATURE_SUGGESTIONS_SQL,
    }
