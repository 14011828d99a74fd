"""Analyses over reconciled cells and the ledger: branches, variance, accuracy and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.functions.keys import normalize_key, squeeze
from budgetlens.functions.rules import final_value_branch
from budgetlens.operators.ledger import (EXPENSE_CLASSES, REPORT_CLASSES, current_postings, flow_of_class, in_year,
                                         report_group)
from budgetlens.schemas import TOTAL


def final_value_branches(cells: DataFrame) -> DataFrame:
    """Cells and their final total per flow and the branch of the rule that decided them."""
    return (cells.groupBy("flow", final_value_branch(F.col("actual"), F.col("forecast")).alias("branch"))
            .agg(F.count(F.lit(1)).alias("cells"), F.sum("final_value").cast(TOTAL).alias("final_total")))


def net_zero_cells(cells: DataFrame, actuals: DataFrame) -> DataFrame:
    """Cells whose postings exist but net to zero with no forecast, so the plan decides them.

    ``actuals`` carries the count of current postings per cell; both sides are
    one row per cell, joined null-safely on the cell key.
    """
    keys = ["flow", "grp", "month_num"]
    zero = cells.where((F.col("actual") == 0) & (F.col("forecast") == 0))
    posted = actuals.where(F.col("postings") > 0).select(*[F.col(k).alias(f"_{k}") for k in keys], "postings")
    joined = zero.join(posted, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "inner")
    return joined.select(*keys, F.col("postings").cast("long"), F.col("planned"))


def forecast_accuracy(cells: DataFrame) -> DataFrame:
    """Absolute and relative forecast error in cells that have both a forecast and an actual."""
    both = cells.where((F.col("forecast") != 0) & (F.col("actual") != 0))
    err = F.abs(F.col("actual") - F.col("forecast"))
    return both.select("flow", "grp", "month_num", err.cast(TOTAL).alias("abs_error"),
                       (err.cast("double") / F.abs(F.col("forecast")).cast("double")).alias("pct_error"))


def execution_rate(cells: DataFrame) -> DataFrame:
    """Planned and actual totals per flow and group, and the share of the plan executed."""
    totals = cells.groupBy("flow", "grp").agg(F.sum("planned").cast(TOTAL).alias("planned_total"),
                                              F.sum("actual").cast(TOTAL).alias("actual_total"))
    share = F.when(F.col("planned_total") != 0,
                   F.col("actual_total").cast("double") / F.col("planned_total").cast("double"))
    return totals.withColumn("executed_share", share)


def top_variance_groups(cells: DataFrame, k: int = 5) -> DataFrame:
    """Per flow, the ``k`` groups whose final value departs most from plan.

    Groups are summed first, so the ranking window runs over one row per group;
    ties go by group in code-point order, null last.
    """
    per_group = cells.groupBy("flow", "grp").agg(
        (F.sum("final_value") - F.sum("planned")).cast(TOTAL).alias("variance"))
    order = Window.partitionBy("flow").orderBy(F.abs("variance").desc(), F.col("grp").asc_nulls_last())
    return (per_group.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("flow", F.col("rank").cast("int"), "grp", "variance"))


def ytd_running_totals(cells: DataFrame) -> DataFrame:
    """Year-to-date final value per flow and group, month by month (a group has at most 13 cells)."""
    ytd = (Window.partitionBy("flow", "grp").orderBy("month_num")
           .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return cells.select("flow", "grp", "month_num", "final_value",
                        F.sum("final_value").over(ytd).cast(TOTAL).alias("ytd_final"))


def year_over_year(actuals_two_years: DataFrame, year: int) -> DataFrame:
    """Actuals of ``year`` beside the year before, from actuals keyed by ``year_num`` too."""
    this = F.col("year_num") == year
    prev = F.col("year_num") == year - 1
    out = actuals_two_years.groupBy("flow", "grp", "month_num").agg(
        F.coalesce(F.sum(F.when(this, F.col("actual"))), F.lit(0)).cast(TOTAL).alias("actual_y"),
        F.coalesce(F.sum(F.when(prev, F.col("actual"))), F.lit(0)).cast(TOTAL).alias("actual_prev"))
    return out.withColumn("change", (F.col("actual_y") - F.col("actual_prev")).cast(TOTAL))


def snapshot_diff(planned_by_snapshot: DataFrame, snapshot_a: str, snapshot_b: str) -> DataFrame:
    """Planned amounts of two revisions side by side per cell, from plans keyed by snapshot."""
    a = F.col("snapshot") == snapshot_a
    b = F.col("snapshot") == snapshot_b
    out = planned_by_snapshot.groupBy("flow", "grp", "month_num").agg(
        F.coalesce(F.sum(F.when(a, F.col("planned"))), F.lit(0)).cast(TOTAL).alias("planned_a"),
        F.coalesce(F.sum(F.when(b, F.col("planned"))), F.lit(0)).cast(TOTAL).alias("planned_b"))
    return out.withColumn("delta", (F.col("planned_b") - F.col("planned_a")).cast(TOTAL))


def forecast_coverage(forecast: DataFrame, planned: DataFrame, actual: DataFrame) -> DataFrame:
    """Which non-null groups of each flow appear in the forecast, the plan and the actuals."""
    def flags(df: DataFrame, name: str) -> DataFrame:
        return (df.where(F.col("grp").isNotNull()).select("flow", "grp").distinct()
                .select("flow", "grp", *[F.lit(n == name).alias(n) for n in ("in_forecast", "in_plan", "in_actual")]))
    stacked = flags(forecast, "in_forecast").unionByName(flags(planned, "in_plan")).unionByName(
        flags(actual, "in_actual"))
    return stacked.groupBy("flow", "grp").agg(*[F.max(n).alias(n) for n in ("in_forecast", "in_plan", "in_actual")])


def duplicate_keys(revenue_extract: DataFrame, decoded_forecast_lines: DataFrame) -> DataFrame:
    """Cell keys that occur more than once before summing, per source."""
    rev = revenue_extract.select(F.lit("actual_revenue").alias("source"), F.lit("revenue").alias("flow"),
                                 normalize_key("grp").alias("grp"), "month_num")
    fc = decoded_forecast_lines.select(F.lit("forecast").alias("source"), "flow", "grp",
                                       F.col("month_num").cast("int"))
    return (rev.unionByName(fc).groupBy("source", "flow", "grp", "month_num")
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))


def group_label_sources(ledger_labels: DataFrame, mapping: DataFrame, forecast_lines: DataFrame) -> DataFrame:
    """Raw group labels of ledger (level 3), mapping and forecast with row counts and their key."""
    raw = (ledger_labels.select(F.lit("ledger").alias("source"), F.col("level3").alias("raw_label"))
           .unionByName(mapping.select(F.lit("mapping").alias("source"), F.col("grp").alias("raw_label")))
           .unionByName(forecast_lines.select(F.lit("forecast").alias("source"), F.col("grp").alias("raw_label"))))
    return (raw.where(F.col("raw_label").isNotNull()).groupBy("source", "raw_label")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("source", "raw_label", normalize_key("raw_label").alias("key_label"), "rows"))


def near_duplicate_keys(keys: DataFrame) -> DataFrame:
    """Pairs of distinct group keys equal after :func:`squeeze`, with the sources holding each.

    ``keys`` has columns ``source`` and ``key``. Keys are made distinct first,
    so the self-join runs over the small set of distinct labels, paired only
    within one squeezed form.
    """
    distinct = (keys.where(F.col("key").isNotNull()).groupBy("key")
                .agg(F.array_sort(F.collect_set("source")).alias("sources"))
                .withColumn("squeezed", squeeze("key")))
    a = distinct.select(F.col("key").alias("key_a"), F.col("sources").alias("sources_a"), F.col("squeezed"))
    b = distinct.select(F.col("key").alias("key_b"), F.col("sources").alias("sources_b"),
                        F.col("squeezed").alias("squeezed_b"))
    pairs = a.join(b, (F.col("squeezed") == F.col("squeezed_b")) & (F.col("key_a") < F.col("key_b")))
    return pairs.select("key_a", "key_b", "sources_a", "sources_b")


def amount_quantiles(ledger: DataFrame, year: int, accuracy: int = 10_000, resolved: bool = False) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per group of one year.

    Percentile sketches combine map-side, so a group holding a large share of
    the rows is summarised in parallel. With ``accuracy`` 10 000 the rank error
    is at most 0.01 % of the group's size.
    """
    rows = current_postings(ledger, in_year("posting_date", year), ["level3", "amount"], resolved).select(
        normalize_key("level3").alias("grp"), F.col("amount").cast("double").alias("amount"))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("grp").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("grp", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def distinct_postings(ledger: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Loads and approximate distinct postings per entity and posting month.

    Distinct postings come from HyperLogLog sketches (``hll_sketch_agg``) that
    merge map-side, so no posting id is shuffled. Small groups stay in the
    sketch's exact list mode; large ones have a relative standard error of
    about 1.04 / sqrt(2 ** lg_config_k), 0.8 % at the default.
    """
    return (ledger.groupBy("entity_id", F.year("posting_date").alias("year_num"),
                           F.month("posting_date").alias("month_num"))
            .agg(F.count(F.lit(1)).alias("loads"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("posting_id", lg_config_k)).alias("postings")))


def plan_execution_by_unit(expense_lines: DataFrame, unit_postings: DataFrame, year: int, month_end: int) -> DataFrame:
    """Planned against actual expense per unit and action through ``month_end``.

    ``expense_lines`` are one plan revision's lines of the year. Sums are taken per raw label
    first; both sides are then grouped together by normalised unit and action, a null action
    matching null. Rows without a unit are left out.
    """
    planned = expense_lines.where(F.col("month_num") <= month_end).select("org_unit", "action_name", F.col("amount").alias("planned"))
    scope = in_year("posting_date", year) & (F.month("posting_date") <= month_end) & F.col("level1").isin(*EXPENSE_CLASSES)
    actual = current_postings(unit_postings, scope, ["org_unit", "action_name", "amount"]).withColumnRenamed("amount", "actual")
    raw = planned.unionByName(actual, allowMissingColumns=True).groupBy("org_unit", "action_name").agg(
        F.sum("planned").alias("planned"), F.sum("actual").alias("actual"))
    keyed = raw.select(normalize_key("org_unit").alias("org_unit"), normalize_key("action_name").alias("action_name"), "planned", "actual")
    summed = keyed.where(F.length("org_unit") > 0).groupBy("org_unit", "action_name").agg(
        *[F.coalesce(F.sum(x), F.lit(0)).cast(TOTAL).alias(x) for x in ("planned", "actual")])
    return summed.withColumn("executed_share", F.try_divide(F.col("actual").cast("double"), F.col("planned").cast("double")))


def missing_group_suggestions(ledger: DataFrame, year: int) -> DataFrame:
    """Postings of a year that have no reporting group, each with its account's most frequent group.

    Votes are current postings of the same flow and account over all years; a tie goes to the
    first group in code-point order. Votes are counted per raw label before labels are normalised.
    """
    current = current_postings(ledger, F.col("level1").isin(*REPORT_CLASSES), ["posting_id", "entity_id", "posting_date", "level1", "level3", "level4", "amount"])
    flow = flow_of_class()
    raw = current.groupBy(flow.alias("flow"), "level3", "level4").count()
    votes = raw.select("flow", normalize_key("level4").alias("account"), report_group(F.col("flow"), F.col("level3"), F.col("level4")).alias("grp"), "count")
    votes = votes.where(F.length("grp") > 0).groupBy("flow", "account", "grp").agg(F.sum("count").alias("votes"))
    best = votes.groupBy(F.col("flow").alias("_flow"), F.col("account").alias("_account")).agg(
        F.min(F.struct((-F.col("votes")).alias("less"), "grp")).alias("best"))
    lost = current.where(in_year("posting_date", year)).withColumn("flow", flow)
    lost = lost.where(report_group(F.col("flow"), F.col("level3"), F.col("level4")).isNull()).withColumn("account", normalize_key("level4"))
    joined = lost.join(best, (F.col("flow") == F.col("_flow")) & F.col("account").eqNullSafe(F.col("_account")), "left")
    return joined.select("posting_id", "entity_id", "flow", "account", "amount", F.col("best.grp").alias("suggested_grp"),
                         F.coalesce(-F.col("best.less"), F.lit(0)).alias("votes"))
