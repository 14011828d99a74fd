"""Plan lines without a month, shared out over the year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.functions.keys import normalize_key
from budgetlens.operators.plan import usable_mapping
from budgetlens.schemas import MONEY, PLAN_LINE


def month_weights(actuals: DataFrame, mapping: DataFrame) -> DataFrame:
    """``nature_key`` and ``weights``, what its groups had in each of the twelve months, negative totals as 0."""
    routes = usable_mapping(mapping).distinct().select("nature_key", F.col("flow").alias("_flow"), F.col("grp").alias("_grp"))
    months = actuals.join(routes, (F.col("flow") == F.col("_flow")) & (F.col("grp") == F.col("_grp")))
    totals = [F.greatest(F.lit(0), F.coalesce(F.sum(F.when(F.col("month_num") == m, F.col("actual"))), F.lit(0))) for m in range(1, 13)]
    return months.groupBy("nature_key").agg(F.array(*[(x * 100).cast("decimal(19,0)") for x in totals]).alias("weights"))


def spread_to_months(lines: DataFrame, weights: DataFrame) -> DataFrame:
    """Plan lines with a month each: a line without one becomes twelve that add up to it to the cent.

    Every month gets its share rounded towards zero. The cents left over go to the months that lost
    most by that, earlier ones first. Without any weight all months weigh the same.
    """
    known = weights.select(F.col("nature_key").alias("_key"), "weights")
    dated = lines.where("month_num IS NOT NULL")
    open_lines = lines.where("month_num IS NULL").join(known, normalize_key("nature") == F.col("_key"), "left")
    even = F.array(*[F.lit(1).cast("decimal(19,0)")] * 12)
    some = F.exists("weights", lambda x: x > 0)
    shares = (open_lines.withColumn("_weights", F.when(some, F.col("weights")).otherwise(even))
              .withColumn("_total", F.aggregate("_weights", F.lit(0).cast("decimal(38,0)"), lambda a, b: (a + b).cast("decimal(38,0)")).cast("decimal(20,0)"))
              .withColumn("_cents", F.abs(F.col("amount") * 100).cast("decimal(18,0)"))
              .withColumn("_shares", F.expr("""transform(_weights, (w, i) -> struct(
                    cast((_cents * w) div _total AS bigint) AS cents, -((_cents * w) % _total) AS kept, i + 1 AS month))"""))
              .withColumn("_left", F.expr("cast(_cents AS bigint) - aggregate(_shares, 0L, (a, x) -> a + x.cents)"))
              .withColumn("_lucky", F.expr("slice(transform(array_sort(transform(_shares, x -> struct(x.kept, x.month))), x -> x.month), 1, cast(coalesce(_left, 0) AS int))"))
              .withColumn("_share", F.explode("_shares")))
    cents = F.col("_share.cents") + F.array_contains("_lucky", F.col("_share.month")).cast("long")
    amount = (cents.cast("decimal(18,0)") * F.signum("amount").cast("decimal(1,0)") / 100).cast(MONEY)
    spread = _as_lines(shares.withColumn("month_num", F.col("_share.month")).withColumn("amount", amount))
    return _as_lines(dated).unionByName(spread)


def _as_lines(lines: DataFrame) -> DataFrame:
    return lines.select(*[F.col(x.name).cast(x.dataType) for x in PLAN_LINE.fields])
