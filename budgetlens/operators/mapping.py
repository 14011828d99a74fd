"""Nature-mapping operators: validation and conflict listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.functions.keys import normalize_key
from budgetlens.operators.plan import mapping_flow


def bind_by_position(mapping: DataFrame) -> DataFrame:
    """Name the sheet's first three columns nature, grp and flow, whatever the header says."""
    first = mapping.columns[:3]
    return mapping.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(first, ("nature", "grp", "flow"))])


def mapping_ingest(mapping: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct usable mappings with their line counts, and a quarantine of unusable lines.

    A line is usable when its normalised nature and group are non-empty and its
    lower-cased, untrimmed flow is ``receita`` or ``despesa``. The first failing
    reason is kept: ``nature``, ``group`` or ``flow``.
    """
    keyed = bind_by_position(mapping).select(
        F.col("nature").alias("nature_raw"), normalize_key("nature").alias("nature"),
        normalize_key("grp").alias("grp"), mapping_flow("flow").alias("flow"))
    reason = (F.when(F.coalesce(F.length("nature"), F.lit(0)) == 0, "nature")
              .when(F.coalesce(F.length("grp"), F.lit(0)) == 0, "group")
              .when(F.col("flow").isNull(), "flow"))
    tagged = keyed.withColumn("reason", reason)
    valid = (tagged.where(F.col("reason").isNull())
             .groupBy("nature", "grp", "flow").agg(F.count(F.lit(1)).alias("lines")))
    quarantine = tagged.where(F.col("reason").isNotNull()).select("nature_raw", "reason")
    return valid, quarantine


def mapping_conflicts(mapping: DataFrame) -> DataFrame:
    """Natures that route to more than one (group, flow) pair, so their plan counts more than once.

    A null group counts as a target; an exactly repeated row is not a conflict.
    ``groups`` lists the distinct non-null groups in code-point order.
    """
    targets = (bind_by_position(mapping).where(F.col("nature").isNotNull())
               .select(normalize_key("nature").alias("nature_key"),
                       normalize_key("grp").alias("grp"), F.lower("flow").alias("flow"))
               .distinct())
    return (targets.groupBy("nature_key")
            .agg(F.count(F.lit(1)).alias("targets"),
                 F.array_sort(F.collect_set("grp")).alias("groups"))
            .where(F.col("targets") > 1))
