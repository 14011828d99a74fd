"""Postings whose size is unusual for their account, by medians that rare huge amounts cannot move."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Values are counted in steps this fine before the step that holds the median is looked at closely.
STEP = 0.01
LEAST_SPREAD = 0.05


def medians(values: DataFrame, name: str) -> DataFrame:
    """The exact median per ``account`` (as ``_account``) of ``value``, each of which counts ``n`` times.

    Values are first counted in steps of ``STEP``. Only the steps that hold the middle are sorted, so
    an account with any number of postings is spread over many tasks.
    """
    stepped = values.withColumn("_step", F.floor(F.col("value") / STEP))
    before = Window.partitionBy("account").orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    counts = stepped.groupBy("account", "_step").agg(F.sum("n").alias("_in"))
    placed = counts.withColumn("_before", F.coalesce(F.sum("_in").over(before), F.lit(0))).withColumn("_all", F.sum("_in").over(Window.partitionBy("account")))
    low, high = F.expr("(_all - 1) div 2"), F.expr("_all div 2")
    middle = placed.where((F.col("_before") <= high) & (F.col("_before") + F.col("_in") > low)).select(
        F.col("account").alias("_account"), F.col("_step").alias("_at"), "_before", low.alias("_low"), high.alias("_high"))
    near = stepped.join(middle, F.col("account").eqNullSafe(F.col("_account")) & (F.col("_step") == F.col("_at")))
    upto = Window.partitionBy("_account", "_at").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = near.withColumn("_last", F.col("_before") + F.sum("n").over(upto)).withColumn("_first", F.col("_last") - F.col("n"))

    def at(rank: str):
        return F.max(F.when((F.col("_first") <= F.col(rank)) & (F.col("_last") > F.col(rank)), F.col("value")))
    return ranked.groupBy("_account").agg(((at("_low") + at("_high")) / 2).alias(name))


def unusual_postings(current: DataFrame, k: float = 5.0) -> DataFrame:
    """Postings further than ``k`` spreads from the middle of their account.

    ``current`` has one row per posting: ``posting_id``, ``entity_id``, ``account`` and ``amount``, not 0.
    A posting's size is the logarithm of its absolute amount. The middle is the median size, the spread
    the median distance from it, with a floor for accounts that post steady amounts.
    """
    size = F.log10(F.abs("amount").cast("double"))
    sizes = current.groupBy("account", size.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    middles = medians(sizes, "middle")
    distance = F.abs(F.col("value") - F.col("middle"))
    around = sizes.join(middles, F.col("account").eqNullSafe(F.col("_account"))).select("account", distance.alias("value"), "n")
    spreads = medians(around, "spread").withColumnRenamed("_account", "_of")
    usual = middles.join(spreads, F.col("_account").eqNullSafe(F.col("_of"))).select("_account", "middle", F.greatest("spread", F.lit(LEAST_SPREAD)).alias("spread"))
    scored = current.join(usual, F.col("account").eqNullSafe(F.col("_account"))).withColumn("score", F.abs(size - F.col("middle")) / F.col("spread"))
    return scored.where(F.col("score") > k).select("posting_id", "entity_id", "account", "amount", F.pow(F.lit(10.0), "middle").alias("usual_amount"), "score")
