"""Mapped natures that read like the ones the mapping sheet lacks."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def plain(text: str | None) -> str | None:
    """A text in lower case without accents or other combining marks."""
    if text is None:
        return None
    return "".join(x for x in unicodedata.normalize("NFD", text.lower()) if not unicodedata.category(x).startswith("M"))


@F.pandas_udf(T.StringType())
def plain_text(texts: pd.Series) -> pd.Series:
    """``plain`` for a column; Spark has no function that decomposes characters."""
    return texts.map(plain)


def trigrams(text: Column) -> Column:
    """The distinct sequences of three characters in a text with a space at either end."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    starts = F.when(F.length(padded) >= 3, F.sequence(F.lit(1), F.length(padded) - 2)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda at: F.substring(padded, at, F.lit(3))))


def suggest_mappings(unmapped: DataFrame, mapping: DataFrame, least: float = 0.5) -> DataFrame:
    """For each ``nature_key``, the mapping line whose nature shares most of its trigrams.

    Similarity is the number of trigrams in both natures by the number in either. Natures meet
    through the trigrams they share, so those without any in common are never compared. ``unmapped`` has
    ``nature_key`` and ``amount``, ``mapping`` distinct ``nature``, ``grp`` and ``flow``.
    """
    natures = unmapped.select("nature_key", plain_text("nature_key").alias("text")).select("nature_key", trigrams(F.col("text")).alias("own"))
    lines = mapping.select(F.struct("nature", "flow", "grp").alias("line"), plain_text("nature").alias("text")).select("line", trigrams(F.col("text")).alias("other"))
    left = natures.select("nature_key", F.size("own").alias("n_own"), F.explode("own").alias("trigram"))
    right = lines.select("line", F.size("other").alias("n_other"), F.explode("other").alias("_trigram"))
    shared = left.join(right, F.col("trigram") == F.col("_trigram")).groupBy("nature_key", "line", "n_own", "n_other").agg(F.count(F.lit(1)).alias("both"))
    alike = shared.withColumn("similarity", F.col("both") / (F.col("n_own") + F.col("n_other") - F.col("both"))).where(F.col("similarity") >= least)
    best = alike.groupBy(F.col("nature_key").alias("_key")).agg(F.min(F.struct((-F.col("similarity")).alias("less"), "line")).alias("best"))
    return unmapped.join(best, F.col("nature_key") == F.col("_key"), "left").select(
        "nature_key", "amount", F.col("best.line.nature").alias("suggested_nature"), F.col("best.line.flow").alias("suggested_flow"),
        F.col("best.line.grp").alias("suggested_grp"), (-F.col("best.less")).alias("similarity"))
