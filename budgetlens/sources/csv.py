"""Hand-kept CSV sheets: the nature mapping and the per-flow forecast files.

The sheets are UTF-8 with a header, may start with a byte-order mark, quote
fields that contain commas, leave fields empty and end with blank lines.
Columns are bound by position with a fixed schema, so a renamed header does not
matter and a malformed row fails the read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetlens.schemas import FORECAST_FILE, NATURE_MAPPING

_CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "mode": "FAILFAST", "enforceSchema": "true"}


def read_mapping_csv(spark: SparkSession, path: str) -> DataFrame:
    """The nature-to-group mapping sheet: nature, group, flow, bound by position."""
    return spark.read.options(**_CSV_OPTIONS).schema(NATURE_MAPPING).csv(path)


def read_forecast_csv(spark: SparkSession, path: str, flow: str) -> DataFrame:
    """One optional forecast file (group, month label, value) for one flow.

    A missing file is an empty forecast, not an error. ``line_id`` numbers the
    file's rows so that downstream steps can count each line once.
    """
    try:
        df = spark.read.options(**_CSV_OPTIONS).schema(FORECAST_FILE).csv(path)
        df.schema  # resolves the path now, so a missing file is detected here
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        df = spark.createDataFrame([], FORECAST_FILE)
    return df.select(F.monotonically_increasing_id().alias("line_id"),
                     F.lit(None).cast("int").alias("entity_id"), F.lit(flow).alias("flow"),
                     "grp", "month_label", "amount")


def parse_sheets(sheets: DataFrame, fields: str, number: str | None = None) -> DataFrame:
    """The lines of whole CSV texts in the column ``content``, bound to ``fields`` by position.

    A byte-order mark, the header and blank lines are left out. An empty field is null, spaces
    belong to the field, and no field holds a line break. Other columns are repeated per line;
    fields replace columns of the same name. ``number`` names a column for a line's place in its text.
    """
    lines = F.split(F.regexp_replace("content", "^\ufeff", ""), "\r?\n")
    names = [x.split()[0] for x in fields.split(", ")]
    kept = [x for x in sheets.columns if x != "content" and x not in names]
    typed = sheets.select(*kept, F.posexplode(F.filter(lines, lambda x: F.length(F.trim(x)) > 0)).alias("_at", "_line")).where("_at > 0")
    line = F.from_csv("_line", fields, {"escape": '"', "mode": "PERMISSIVE", "emptyValue": ""})
    place = [F.col("_at").alias(number)] if number else []
    return typed.select(*kept, *place, line.alias("_fields")).select(*kept, *([number] if number else []), *[F.nullif(F.col(f"_fields.{x}"), F.lit("")).alias(x) for x in names])
