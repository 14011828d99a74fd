"""Relational sources: a table or query of a database read through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, *, table: str | None = None, query: str | None = None,
              partition_column: str | None = None, lower_bound: int | str | None = None,
              upper_bound: int | str | None = None, num_partitions: int | None = None,
              properties: dict | None = None) -> DataFrame:
    """Read a table (parallel, split on ``partition_column``) or a query result.

    Column names come from the result metadata. Give ``table`` with a partition
    column, bounds and a partition count to read large tables with one
    connection per partition; a ``query`` is read by one task. Filters and
    column selections on a ``table`` read are pushed into the database's SQL.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if query is not None:
        if partition_column is not None:
            raise ValueError("a query is read by one task; use table= for partitioned reads")
        return reader.option("query", query).load()
    reader = reader.option("dbtable", table)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("partitioned reads need lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()
