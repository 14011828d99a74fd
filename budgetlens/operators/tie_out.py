"""Account for all money between the report's sources and its cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.functions.rules import final_value_branch
from budgetlens.schemas import TOTAL

#: Each source with the measure that holds it in a cell.
SOURCES = {"ledger": "actual", "plan": "planned", "forecast": "forecast"}
DECIDED_BY = {"forecast_wins": "forecast", "actual_beats_forecast": "ledger", "actual_only": "ledger",
              "negative_forecast": "plan", "plan_fallback": "plan"}


def report_tie_out(lines: DataFrame, cells: DataFrame) -> DataFrame:
    """Per entity and source, where the money of its lines went on the way to the report.

    ``lines`` holds ``entity_id``, ``source``, ``total`` (money of the source's lines) and ``reached``
    (the part whose lines reach a cell, each line once), in any number of rows. ``cells`` are the
    report's cells per entity. Of ``total``, ``lost`` reaches no cell. ``repeated`` is what the cells
    hold beyond the rest, as when a nature is mapped twice. ``decisive`` lies in cells whose final
    value the source decided, ``overruled`` in the others, so that total - lost + repeated =
    decisive + overruled. Null amounts count as 0. A source without lines in an entity has no row.
    """
    names = F.create_map(*[F.lit(x) for pair in DECIDED_BY.items() for x in pair])
    decided = F.element_at(names, final_value_branch(F.col("actual"), F.col("forecast")))
    each = F.inline(F.array(*[F.struct(F.lit(source).alias("source"), F.col(measure).alias("held")) for source, measure in SOURCES.items()]))
    none = F.lit(0).cast(TOTAL)
    held = cells.select("entity_id", decided.alias("_decided"), each).select(
        "entity_id", "source", none.alias("total"), none.alias("reached"),
        F.when(F.col("source") == F.col("_decided"), F.col("held")).otherwise(none).alias("decisive"), "held", F.lit(0).alias("_lines"))
    sources = lines.select("entity_id", "source", F.coalesce("total", none).alias("total"), F.coalesce("reached", none).alias("reached"),
                           none.alias("decisive"), none.alias("held"), F.lit(1).alias("_lines"))
    sums = sources.unionByName(held).groupBy("entity_id", "source").agg(
        *[F.sum(x).alias(x) for x in ("total", "reached", "decisive", "held", "_lines")]).where("_lines > 0")
    return sums.select("entity_id", "source", *[x.cast(TOTAL).alias(name) for name, x in {
        "total": F.col("total"), "lost": F.col("total") - F.col("reached"), "repeated": F.col("held") - F.col("reached"),
        "decisive": F.col("decisive"), "overruled": F.col("held") - F.col("decisive")}.items()])
