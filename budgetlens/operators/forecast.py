"""Forecast operators: hand-typed forecast lines decoded into cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetlens.functions.keys import normalize_key
from budgetlens.functions.months import month_label_to_number
from budgetlens.schemas import TOTAL


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each forecast line once: rows that share a ``line_id`` are one file line loaded twice.

    Such rows are equal in every column, so a plain ``distinct`` removes the
    copies with a hash aggregate that combines map-side.
    """
    return lines.distinct()


def decoded_lines(lines: DataFrame) -> DataFrame:
    """Forecast lines, each once, with ``grp = K(grp)`` and the decoded ``month_num``."""
    return (distinct_lines(lines)
            .withColumn("grp_raw", F.col("grp"))
            .withColumn("grp", normalize_key("grp_raw"))
            .withColumn("month_num", month_label_to_number("month_label")))


def forecast_cells(lines: DataFrame, by: Sequence[str] = (), summed: bool = True) -> DataFrame:
    """Forecasts per ``(*by, flow, grp, month_num)``; an undecodable label gives a null month.

    Forecast lines are hand-typed and few next to the ledger, so they are
    decoded and normalised row by row inside one aggregate. Zero and negative
    sums are kept; all-null amounts sum to 0.
    """
    by = list(by)
    keyed = distinct_lines(lines).select(*by, "flow", normalize_key("grp").alias("grp"),
                                         month_label_to_number("month_label").alias("month_num"),
                                         F.col("amount").alias("forecast"))
    if not summed:
        # One row per forecast line; for consumers that sum by cell anyway.
        return keyed
    return (keyed.groupBy(*by, "flow", "grp", "month_num")
            .agg(F.coalesce(F.sum("forecast"), F.lit(0)).cast(TOTAL).alias("forecast")))


def month_label_numbers(lines: DataFrame) -> DataFrame:
    """Each distinct month label (null included) with its decoded month and its line count."""
    return (distinct_lines(lines).groupBy("month_label").agg(F.count(F.lit(1)).alias("rows"))
            .select("month_label", month_label_to_number("month_label").alias("month_num"), "rows"))


def forecast_ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validated forecast lines and a quarantine of unusable ones with the first failing reason.

    A line is valid when its normalised group is non-empty, its month label
    decodes and its amount is non-null; zero and negative amounts are valid.
    """
    decoded = decoded_lines(lines)
    reason = (F.when(F.coalesce(F.length("grp"), F.lit(0)) == 0, "group")
              .when(F.col("month_num").isNull(), "month")
              .when(F.col("amount").isNull(), "amount"))
    tagged = decoded.withColumn("reason", reason)
    valid = (tagged.where(F.col("reason").isNull())
             .select("line_id", "entity_id", "flow", "grp", F.col("month_num").cast("int"), "amount"))
    quarantine = tagged.where(F.col("reason").isNotNull()).select("line_id", "reason")
    return valid, quarantine


def typed_amount(text: str) -> Column:
    """A typed amount as money: a decimal number with a point or none; anything else is null."""
    return F.when(F.col(text).rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$"), F.col(text).try_cast("decimal(18,2)"))


def typed_forecast_ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validated lines of typed forecast files and a quarantine with the first failing reason.

    Amounts are text: a decimal number with a point or none. Repeated lines are kept.
    """
    decoded = lines.select("file_id", "entity_id", "flow", normalize_key("grp").alias("grp"),
                           month_label_to_number("month_label").cast("int").alias("month_num"), typed_amount("typed").alias("amount"))
    reason = (F.when(F.coalesce(F.length("grp"), F.lit(0)) == 0, "group")
              .when(F.col("month_num").isNull(), "month").when(F.col("amount").isNull(), "amount"))
    tagged = decoded.withColumn("reason", reason)
    return tagged.where("reason IS NULL").drop("reason"), tagged.where("reason IS NOT NULL").select("file_id", "reason")
