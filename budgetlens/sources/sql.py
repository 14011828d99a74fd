"""Parameterised SQL over registered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, text: str, params: dict | None = None,
            views: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run SQL with named ``:markers`` bound to values; a marker may repeat.

    Spark binds the values as typed literals, so no text is spliced into the
    query and markers inside string literals or comments are left alone.
    ``views`` registers DataFrames as temporary views under the given names.
    """
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=params or {})
