"""Plan operators: stacking the plan tables and mapping plan natures onto reporting groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetlens.functions.keys import normalize_key
from budgetlens.schemas import PLAN_LINE, TOTAL

# Mapping flow labels (compared after lower-casing, untrimmed) -> report flow.
MAPPING_FLOWS = {"receita": "revenue", "despesa": "expense"}


def stack_plan(expense_plan: DataFrame, revenue_plan: DataFrame) -> DataFrame:
    """Both plan tables as one table of plan lines, matched by column name.

    Revenue lines get null unit, initiative and action; ``source_table`` tells
    which table a line came from. Duplicates are kept.
    """
    expense = expense_plan.withColumn("source_table", F.lit("expense"))
    revenue = revenue_plan.withColumn("source_table", F.lit("revenue"))
    stacked = expense.unionByName(revenue, allowMissingColumns=True)
    return stacked.select(*[F.col(f.name).cast(f.dataType) for f in PLAN_LINE.fields])


def snapshot_lines(lines: DataFrame, snapshot: str | Sequence[str], year: int) -> DataFrame:
    """Plan lines of one snapshot (or several) and one year; the snapshot is compared exactly."""
    snaps = [snapshot] if isinstance(snapshot, str) else list(snapshot)
    return lines.where(F.col("snapshot").isin(*snaps) & (F.col("year_num") == year))


def mapping_flow(flow: Column | str) -> Column:
    c = F.col(flow) if isinstance(flow, str) else flow
    lookup = F.create_map(*[F.lit(x) for kv in MAPPING_FLOWS.items() for x in kv])
    return F.try_element_at(lookup, F.lower(c))


def usable_mapping(mapping: DataFrame) -> DataFrame:
    """Mapping rows that can route money: normalised nature and group, and a known flow.

    Rows are not deduplicated: a row typed twice routes its plan twice, as the
    sheet says.
    """
    return (mapping.select(normalize_key("nature").alias("nature_key"),
                           normalize_key("grp").alias("grp"),
                           mapping_flow("flow").alias("flow"))
            .where(F.col("nature_key").isNotNull() & F.col("grp").isNotNull()
                   & F.col("flow").isNotNull()))


def map_plan(lines: DataFrame, mapping: DataFrame, by: Sequence[str] = (), summed: bool = True) -> DataFrame:
    """Planned amounts per ``(*by, flow, grp, month_num)`` through the nature mapping.

    Lines are summed by raw nature label and month first (a map-side partial
    aggregate), so normalisation and the join run over distinct labels, not
    over plan lines. The mapping decides
    the flow; unmapped natures, null groups and null months drop; a nature
    mapped twice counts twice. Month 13 is kept.
    """
    by = list(by)
    raw = (lines.where(F.col("nature").isNotNull() & F.col("month_num").isNotNull())
           .groupBy(*by, "nature", "month_num").agg(F.sum("amount").alias("planned")))
    keyed = raw.withColumn("nature_key", normalize_key("nature"))
    # The mapping is a hand-kept sheet: Spark broadcasts it when its measured size is under
    # spark.sql.autoBroadcastJoinThreshold and falls back to a shuffled join above it.
    routed = keyed.join(usable_mapping(mapping), "nature_key", "inner")
    if not summed:
        # One row per raw nature label and route; for consumers that sum by cell anyway.
        return routed.select(*by, "flow", "grp", "month_num", "planned")
    return (routed.groupBy(*by, "flow", "grp", "month_num")
            .agg(F.coalesce(F.sum("planned"), F.lit(0)).cast(TOTAL).alias("planned")))


def unmapped_natures(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Plan lines whose nature reaches no usable mapping row, per source table and nature key."""
    raw = (lines.groupBy("source_table", "nature")
           .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount")))
    keyed = raw.withColumn("nature_key", normalize_key("nature"))
    routed = usable_mapping(mapping).select("nature_key").distinct()
    return (keyed.join(routed, "nature_key", "left_anti")
            .groupBy("source_table", "nature_key")
            .agg(F.sum("lines").alias("lines"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias("amount")))


def plan_by_unit_action(expense_lines: DataFrame) -> DataFrame:
    """Planned expense per unit, initiative, action and month, before any mapping."""
    return (expense_lines.groupBy("org_unit", "initiative", "action_name", "month_num")
            .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias("planned"),
                 F.count(F.lit(1)).alias("lines")))


def plan_ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split plan lines into usable lines and a quarantine with the first failing reason.

    A line is usable when its nature is non-null, its month is 1 to 12 and its
    amount is non-null.
    """
    reason = (F.when(F.col("nature").isNull(), "nature")
              .when(~F.coalesce(F.col("month_num").between(1, 12), F.lit(False)), "month")
              .when(F.col("amount").isNull(), "amount"))
    tagged = lines.withColumn("reason", reason)
    usable = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull()).select("source_table", "line_id", "reason")
    return usable, quarantine
