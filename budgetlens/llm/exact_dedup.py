"""Exact deduplication by sorting whole texts.

Splitters sampled from the beginnings and digests of the texts cut them into ranges, each range is
sorted (on disk where it exceeds memory), and equal texts then lie side by side, where whole
neighbours are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOT_SHARE = 1_000
SALTS = 64
#: Characters of a text that the splitters are made of; what Spark samples stays small for texts of any length.
BEGINNING = 64
PLACE = ("_beginning", "_digest", "_run", "_text")


def _sorted_runs(documents: DataFrame, columns: list[Column], normalised: Column | None) -> DataFrame:
    """Range-partition rows by their text, giving ``columns``, ``_id`` and the sort key ``PLACE``.

    A text that holds more than one row in ``HOT_SHARE`` would overload the task that sorts its
    range. Its rows get runs 1 to ``SALTS`` by doc_id, other rows run 0. Where the session has more
    shuffle partitions than these numbers, they grow to that number. For such texts ``_hot_keep`` and
    ``_hot_size`` hold the group's largest doc_id and size. No more than ``HOT_SHARE`` texts can be so
    frequent, so their table is broadcast.
    """
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col("text") if normalised is None else normalised, F.lit(""))
    rows = documents.select(*columns, F.col("doc_id").alias("_id"), text.alias("_text"), F.md5(text).alias("_digest"),
                            F.substring(text, 1, BEGINNING).alias("_beginning"))
    keys = documents.select(F.col("doc_id").alias("_id"), F.md5(text).alias("_hot"))
    groups = keys.groupBy("_hot").agg(F.max("_id").alias("_hot_keep"), F.count("*").alias("_hot_size"))
    total = documents.agg(F.count("*").alias("_rows"))
    hot = groups.where("_hot_size > 1").join(
        F.broadcast(total), F.col("_hot_size") * max(HOT_SHARE, partitions) > F.col("_rows")).drop("_rows")
    salt = F.when(F.col("_hot").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64("_id"), F.lit(max(SALTS, partitions))))
    salted = rows.join(F.broadcast(hot), F.col("_digest") == F.col("_hot"), "left").withColumn("_run", salt.cast("int"))
    return salted.drop("_hot").repartitionByRange("_beginning", "_digest", "_run")


def exact_groups(documents: DataFrame, normalised: Column | None = None) -> DataFrame:
    """One row per document: its group of equal texts and whether it is the one that stays.

    Returns ``doc_id``, ``keep_id`` (the largest doc_id of the group), ``group_size``, ``kept``
    and ``text_sha256``. ``normalised`` is the expression that is compared, the text as it is by
    default. A null text equals an empty one. Rows that repeat a doc_id with the same text count
    each, and all of them are marked as kept if theirs is the largest. An empty table gives an
    empty result. Only ``doc_id`` and ``text`` are read.
    """
    run = Window.partitionBy(*PLACE)
    found = _sorted_runs(documents, [], normalised).select(
        F.col("_id").alias("doc_id"), F.coalesce("_hot_keep", F.max("_id").over(run)).alias("keep_id"),
        F.coalesce("_hot_size", F.count("*").over(run)).alias("group_size"), F.sha2("_text", 256).alias("text_sha256"))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(documents: DataFrame, normalised: Column | None = None) -> DataFrame:
    """The documents, with all their columns, of which one stays per text: the largest doc_id.

    Nulls and empty tables are treated as in ``exact_groups``; of rows that repeat a doc_id and
    its text one stays.
    """
    first = Window.partitionBy(*PLACE).orderBy(F.desc_nulls_last("_id"))
    ranked = _sorted_runs(documents, [F.struct("*").alias("_document")], normalised).withColumn("_place", F.row_number().over(first))
    kept = (F.col("_place") == 1) & (F.col("_hot_size").isNull() | F.col("_id").eqNullSafe(F.col("_hot_keep")))
    return ranked.where(kept).select("_document.*")
