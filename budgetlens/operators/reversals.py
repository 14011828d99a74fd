"""Pairs of a posting and the later posting that cancels it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.functions.keys import normalize_key

ORDER = ["posting_date", "first_loaded", "posting_id"]
SAME = ["entity_id", "account", "size"]


def orderly_postings(ledger: DataFrame) -> DataFrame:
    """Current postings with an amount, the time of their first load and the absolute amount ``size``."""
    loads = ledger.groupBy(F.col("posting_id").alias("_id")).agg(F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("_newest"))
    rows = ledger.where("amount != 0").select("posting_id", "loaded_at", "entity_id", "posting_date", "level4", "amount").distinct()
    current = rows.join(loads, (F.col("posting_id") == F.col("_id")) & (F.col("loaded_at") == F.col("_newest")))
    return current.select("posting_id", "entity_id", "posting_date", "first_loaded", "amount", normalize_key("level4").alias("account"),
                          F.abs("amount").alias("size"))


def match_nested(postings: DataFrame, within: Sequence[str]) -> DataFrame:
    """Give each reversal the nearest earlier posting of its group that is still free, as ``match``.

    Postings and reversals pair up like brackets. ``open`` counts the free postings; a reversal that
    finds none leaves it at zero. Each posting opens a level and its reversal closes the same one, so
    on one level they take turns, and a reversal's posting is the row before it.
    """
    ordered = Window.partitionBy(*within).orderBy(*ORDER)
    steps = postings.withColumn("_sum", F.sum(F.signum("amount").cast("long")).over(ordered))
    steps = steps.withColumn("_least", F.least(F.lit(0), F.min("_sum").over(ordered)))
    steps = steps.withColumn("_least_before", F.coalesce(F.lag("_least").over(ordered), F.lit(0)))
    reversal, alone = F.col("amount") < 0, F.col("_sum") < F.col("_least_before")
    level = F.when(alone, F.lit(0)).otherwise(F.col("_sum") - F.col("_least") + F.when(reversal, 1).otherwise(0))
    turns = Window.partitionBy(*within, "_level").orderBy(*ORDER)
    about = F.struct("posting_id", "posting_date", "amount")
    levels = steps.withColumn("_level", level)
    matched = levels.withColumn("match", F.when(reversal & (F.col("_level") > 0), F.lag(about).over(turns)))
    taken = F.coalesce((F.lead("amount").over(turns) < 0) & (F.col("_level") > 0), F.lit(False))
    return matched.withColumn("taken", ~reversal & taken).drop("_sum", "_least", "_least_before", "_level")


def reversal_pairs(ledger: DataFrame, write=lambda rows: rows) -> DataFrame:
    """One row per reversal that cancels a posting of the same entity and account with the opposite amount.

    Most reversals follow on the same day. These are matched day by day first, which changes no pair,
    as brackets inside a stretch match each other in any case. Only what is left over meets in its whole
    group, and only where a reversal is among it, so an amount posted very often does not gather in one
    task. ``write`` may store the rows of the first step, which are read more than once.
    """
    by_day = write(match_nested(orderly_postings(ledger), [*SAME, "posting_date"]))
    left = by_day.where(~F.col("taken") & F.col("match").isNull()).drop("match", "taken")
    open_groups = left.where("amount < 0").select(*[F.col(x).alias(f"_{x}") for x in SAME]).distinct()
    same = [F.col(x).eqNullSafe(F.col(f"_{x}")) for x in SAME]
    later = match_nested(left.join(open_groups, same, "left_semi"), SAME)
    pairs = by_day.where("match IS NOT NULL").unionByName(later.where("match IS NOT NULL"))
    return pairs.select(F.col("posting_id").alias("reversal_id"), F.col("match.posting_id").alias("posting_id"), "entity_id", "account",
                        F.col("match.amount").alias("amount"), F.col("match.posting_date").alias("posting_date"), F.col("posting_date").alias("reversal_date"))
