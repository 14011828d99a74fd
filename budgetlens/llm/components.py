"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """For each node in ``links`` (``a``, ``b``) but the smallest of its component: ``node``, ``root``.

    The links are rewired to ever smaller neighbours, in turn for larger and for smaller
    neighbours, until each node points at the smallest node of its component. Every turn is a
    few joins and sums over the links, and its result is written to the shared folder.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    seen = None
    while seen != (mark := tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())):
        seen = mark
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m"))
        larger = both.join(least, F.col("a") == F.col("of")).where("b > a").select(
            F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        least = larger.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m"))
        smaller = larger.join(least, F.col("a") == F.col("of")).select(
            F.explode(F.array(F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("link"))
        links = stored(smaller.select("link.*").where("a != b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
