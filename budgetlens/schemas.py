"""Fixed schemas of the input tables and the shared output types.

Inputs are always read with these schemas, never inferred, so a renamed or
retyped column fails at the scan instead of deep inside a report.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
"""Stored money: postings, plan lines and forecast lines."""

TOTAL = T.DecimalType(38, 2)
"""Summed money: every aggregate is widened to this type."""

LEDGER = T.StructType([
    T.StructField("posting_id", T.LongType()),
    T.StructField("entity_id", T.IntegerType()),
    T.StructField("posting_date", T.DateType()),
    T.StructField("level1", T.StringType()),
    T.StructField("level2", T.StringType()),
    T.StructField("level3", T.StringType()),
    T.StructField("level4", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("memo", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

EXPENSE_PLAN = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("snapshot", T.StringType()),
    T.StructField("entity_id", T.IntegerType()),
    T.StructField("org_unit", T.StringType()),
    T.StructField("initiative", T.StringType()),
    T.StructField("action_name", T.StringType()),
    T.StructField("nature_code", T.StringType()),
    T.StructField("nature", T.StringType()),
    T.StructField("year_num", T.IntegerType()),
    T.StructField("month_num", T.IntegerType()),
    T.StructField("amount", MONEY),
])

REVENUE_PLAN = T.StructType([f for f in EXPENSE_PLAN.fields
                             if f.name not in ("org_unit", "initiative", "action_name")])

PLAN_LINE = T.StructType([T.StructField("source_table", T.StringType())] + EXPENSE_PLAN.fields)
"""Both plan tables stacked; revenue lines carry null unit, initiative and action."""

NATURE_MAPPING = T.StructType([
    T.StructField("nature", T.StringType()),
    T.StructField("grp", T.StringType()),
    T.StructField("flow", T.StringType()),
])

FORECAST_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("entity_id", T.IntegerType()),
    T.StructField("flow", T.StringType()),
    T.StructField("grp", T.StringType()),
    T.StructField("month_label", T.StringType()),
    T.StructField("amount", MONEY),
])

FORECAST_FILE = T.StructType([
    T.StructField("grp", T.StringType()),
    T.StructField("month_label", T.StringType()),
    T.StructField("amount", MONEY),
])
"""One hand-typed forecast CSV file (group, month label, value) of a single flow."""

CUBE_EXPORT = T.StructType([T.StructField(name, T.StringType()) for name in (
    "entity_caption", "revision_caption", "unit_caption", "project_caption", "action_caption",
    "nature_code_caption", "nature_caption", "year_caption", "month_caption", "adjusted_value")])

UNIT_POSTINGS = T.StructType([
    T.StructField("posting_id", T.LongType()),
    T.StructField("entity_id", T.IntegerType()),
    T.StructField("posting_date", T.DateType()),
    T.StructField("org_unit", T.StringType()),
    T.StructField("action_name", T.StringType()),
    T.StructField("level1", T.StringType()),
    T.StructField("level3", T.StringType()),
    T.StructField("level4", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("loaded_at", T.TimestampType()),
])

FORECAST_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("entity_id", T.IntegerType()),
    T.StructField("flow", T.StringType()),
    T.StructField("content", T.StringType()),
])

MAPPING_SHEET = T.StructType([T.StructField("content", T.StringType())])

TABLES = {
    "ledger_postings": LEDGER,
    "expense_plan": EXPENSE_PLAN,
    "revenue_plan": REVENUE_PLAN,
    "nature_mapping": NATURE_MAPPING,
    "forecast_lines": FORECAST_LINES,
    "cube_export": CUBE_EXPORT,
    "unit_postings": UNIT_POSTINGS,
    "forecast_files": FORECAST_FILES,
    "mapping_sheet": MAPPING_SHEET,
}
