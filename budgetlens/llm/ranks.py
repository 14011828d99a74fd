"""Running totals inside groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 10_000


def running_total(df: DataFrame, group: str, order: str, amount: Column, name: str, rows: int) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same group that come before.

    Rows of a group are ordered by a hash of ``order``, then ``order`` itself. The hash range
    is cut into buckets of about ``ROWS_PER_BUCKET`` of all ``rows``; totals run inside a
    bucket, and each bucket starts at the sum of those before it. The table of bucket sums
    has one row per group and bucket.
    """
    buckets = max(1, -(-rows // ROWS_PER_BUCKET))
    spread = F.xxhash64(order)
    df = df.withColumns({"_spread": spread, "_bucket": F.pmod(F.shiftrightunsigned(spread, 20), F.lit(buckets)),
                         "_amount": amount})
    sums = df.groupBy(group, "_bucket").agg(F.sum("_amount").alias("_sum"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(F.col(group).alias("_group"), F.col("_bucket").alias("_at"),
                          F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(group, "_bucket").orderBy("_spread", order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_inside", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
    joined = df.join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_at")))
    return joined.withColumn(name, F.col("_offset") + F.col("_inside")).drop(
        "_spread", "_bucket", "_amount", "_group", "_at", "_offset", "_inside")
