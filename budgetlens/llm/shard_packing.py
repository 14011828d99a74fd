"""Balance bytes, tokens and rows over shards by vector bin packing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.ranks import running_total
from budgetlens.llm.storage import stored

BUNDLES = 16_384
#: Groups that need more than this part of a shard are placed by themselves.
OWN_PLACE = 1 / 64
RESOURCES = ("size", "tokens", "rows")


def place_groups(sizes: np.ndarray, left: np.ndarray, whole: bool = False) -> np.ndarray:
    """Choose a shard for each row of ``sizes`` (one column per resource), largest rows first.

    ``left`` holds each shard's free capacity and is brought up to date. A row goes where the dot
    product of its size and the capacity left is highest. Capacity may go below zero, so every row
    finds a place. With ``whole`` it may not, and a row that no shard can take gets -1.
    """
    chosen = np.full(len(sizes), -1, np.int32)
    for row in np.argsort(-sizes.max(axis=1, initial=0), kind="stable"):
        fit = left @ sizes[row]
        if whole:
            fit[(left < sizes[row] - 1e-9).any(axis=1)] = -np.inf
        if np.isfinite(fit).any():
            chosen[row] = np.argmax(fit)
            left[chosen[row]] -= sizes[row]
    return chosen


def assign_shards(documents: DataFrame, shards: int = 8, bundles: int = BUNDLES) -> DataFrame:
    """Put every document into a shard so that bytes, tokens and rows are balanced together.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32``, ``tokens``
    (words), ``shard`` and ``slot`` (the row's place in its shard, from 0 without gaps).

    Documents with equal texts form a group, which stays together wherever a shard can take it.
    Large groups are placed first, each by itself; there can be no more than
    ``3 * shards / OWN_PLACE`` of them. One that no shard can take, such as a text that makes up a
    third of the table, is split by doc_id. All other groups are gathered by hash into at most
    ``bundles`` bundles, whose summed sizes are what the packing sees, so the work done in one
    place does not grow with the table. A null text has no bytes and equals an empty one.
    Repeated rows count each. An empty table gives an empty result. Only ``doc_id`` and ``text`` are read.
    """
    spark, text = documents.sparkSession, F.coalesce(F.col("text"), F.lit(""))
    measured = stored(documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("tokens"), F.xxhash64(text).alias("_key")), "shard-sizes")
    resources = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    total = measured.agg(*resources).first()
    capacity = [max(total[x] or 0, 1) / shards for x in RESOURCES]
    left = np.ones((shards, len(RESOURCES)))

    def needs(found: pa.Table) -> np.ndarray:
        return np.column_stack([found[x].to_numpy() / full for x, full in zip(RESOURCES, capacity)]).astype(float)

    large = measured.groupBy("_key").agg(*resources).where(
        F.greatest(*[F.col(x) / full for x, full in zip(RESOURCES, capacity)]) > OWN_PLACE).orderBy("_key").toArrow()
    places = zip(large["_key"].to_pylist(), place_groups(needs(large), left, whole=True).tolist())
    own = spark.createDataFrame(list(places), "_group long, _own int")
    known = measured.join(F.broadcast(own), F.col("_key") == F.col("_group"), "left").withColumn(
        "_bundle", F.when(F.col("_own").isNull(), F.pmod(F.xxhash64("_key"), F.lit(bundles))).when(
            F.col("_own") < 0, F.pmod(F.xxhash64("_key", "doc_id"), F.lit(bundles)))).drop("_key", "_group")
    sums = known.where("_bundle IS NOT NULL").groupBy("_bundle").agg(*resources).orderBy("_bundle").toArrow()
    plan = spark.createDataFrame(list(zip(sums["_bundle"].to_pylist(), place_groups(needs(sums), left).tolist())), "_of long, _shared int")
    placed = known.join(F.broadcast(plan), F.col("_bundle") == F.col("_of"), "left").withColumn(
        "shard", F.coalesce("_shared", "_own")).drop("_of", "_bundle", "_shared", "_own")
    return running_total(placed, "shard", "doc_id", F.lit(1).cast("long"), "slot", total["rows"])
