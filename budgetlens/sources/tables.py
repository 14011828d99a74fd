"""Parquet input tables, read with fixed schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from budgetlens.schemas import TABLES


def _located(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    files, found = _located(spark, path)
    return files.exists(found)


def is_folder(spark: SparkSession, path: str) -> bool:
    files, found = _located(spark, path)
    return files.exists(found) and files.getFileStatus(found).isDirectory()


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table ``<data_dir>/<name>.parquet`` with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_postings")


def expense_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "expense_plan")


def revenue_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "revenue_plan")


def nature_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "nature_mapping")


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table that may be missing; a missing table is an empty table with the fixed schema."""
    try:
        df = read_table(spark, data_dir, name)
        df.schema  # resolves the path now, so a missing table is detected here
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], TABLES[name])


def forecast_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast lines; hand-typed and optional, so a missing table means no forecast."""
    return read_optional_table(spark, data_dir, "forecast_lines")


def cube_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cube_export")
