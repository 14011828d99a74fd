"""The few groups, entities and months that explain a flow's gap between actual and plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.schemas import TOTAL

GROUP = ["flow", "grp"]


def _summed(gaps: DataFrame, keys: list[str]) -> DataFrame:
    return gaps.groupBy(*keys).agg(F.sum("gap").cast(TOTAL).alias("gap"))


def _narrowed(wholes: DataFrame, parts: DataFrame, keys: list[str], part: str) -> DataFrame:
    """Each of ``wholes`` with its ``part`` whose gap lies furthest in the same direction, if that is half of it or more.

    Otherwise ``part`` is null and the gap stays that of the whole. In a tie the smallest part wins.
    """
    own = parts.select(*[F.col(x).alias(f"_{x}") for x in keys], F.col(part).alias("_part"), F.col("gap").alias("_gap"))
    directed = F.col("_gap") * F.signum("gap").cast("decimal(1,0)")
    found = wholes.join(own, [F.col(x).eqNullSafe(F.col(f"_{x}")) for x in keys]).groupBy(*keys, "depth", "gap").agg(
        F.max(F.struct(directed.alias("directed"), (-F.col("_part")).alias("order"), "_part", "_gap")).alias("_top"))
    half = F.col("_top.directed") * 2 >= F.abs("gap")
    return found.select(*keys, F.when(half, F.col("_top._part")).alias(part), (F.col("depth") + F.when(half, 1).otherwise(0)).alias("depth"),
                        F.when(half, F.col("_top._gap")).otherwise(F.col("gap")).alias("gap"))


def variance_drivers(cells: DataFrame) -> DataFrame:
    """Search each flow's gap from the top down, from written cells per entity, group and month.

    A group with a tenth or more of the flow's gaps is a driver. It narrows to one entity, and that to
    one month, where half or more of the gap lies there. The row of depth 0 holds the rest, so a flow's
    rows add up to its gap.
    """
    months = _summed(cells.withColumn("gap", F.col("actual") - F.col("planned")), [*GROUP, "entity_id", "month_num"])
    groups = _summed(months, GROUP)
    share = F.sum(F.abs("gap")).over(Window.partitionBy("flow"))
    drivers = groups.withColumn("_all", share).where((F.col("gap") != 0) & (F.abs("gap") * 10 >= F.col("_all"))).select(*GROUP, F.lit(1).alias("depth"), "gap")
    by_entity = _narrowed(drivers, _summed(months, [*GROUP, "entity_id"]), GROUP, "entity_id")
    whole = by_entity.where("entity_id IS NULL").withColumn("month_num", F.lit(None).cast("int"))
    found = whole.unionByName(_narrowed(by_entity.where("entity_id IS NOT NULL"), months, [*GROUP, "entity_id"], "month_num"))
    signed = _summed(groups.select("flow", "gap").unionAll(found.select("flow", -F.col("gap"))), ["flow"])
    rest = signed.withColumn("depth", F.lit(0))
    return found.unionByName(rest, allowMissingColumns=True).select("flow", "depth", "grp", "entity_id", "month_num", F.col("gap").cast(TOTAL).alias("gap"))
