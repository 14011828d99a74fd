"""Output sinks: report tables written as Parquet."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing what was there.

    The former table is gone once writing starts, so a failed write leaves none;
    where readers need one at all times, write to a new folder instead, as the
    published report tables do (:mod:`budgetlens.plans.publish`).
    """
    df.write.mode("overwrite").parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return the written table, so later steps start from the data, not the lineage."""
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def write_all(spark: SparkSession, tables: dict[str, tuple[DataFrame, str]],
              max_parallel: int = 8) -> dict[str, DataFrame]:
    """Write independent tables as concurrent Spark jobs and return each written table.

    Small report tables each need only a few tasks, so submitting their jobs
    together keeps the executors busy instead of running them one by one. Any
    failed write raises.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(tables)))) as pool:
        futures = {name: pool.submit(write_and_read, spark, df, path) for name, (df, path) in tables.items()}
        return {name: future.result() for name, future in futures.items()}
