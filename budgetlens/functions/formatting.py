"""Text renderings of money used by the report tables and KPI cards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from budgetlens.functions.keys import _col


def _pattern(value: Column, pattern: str) -> Column:
    # format_number with a DecimalFormat pattern rounds the exact binary double, ties to even.
    return F.call_function("format_number", value, F.lit(pattern))


def format_compact(c: Column | str) -> Column:
    """Compact money text: ``-`` for null or 0, ``1,5M``, ``1,5k`` or a whole number.

    The unit is chosen on the unrounded value, so 999999 gives ``1000,0k`` and
    -0.4 gives ``-0``. The decimal separator is a comma; no thousands separator.
    """
    v = _col(c).cast("double")
    mag = F.abs(v)
    text = (F.when(mag >= 1e6, F.concat(_pattern(v / 1e6, "0.0"), F.lit("M")))
            .when(mag >= 1e3, F.concat(_pattern(v / 1e3, "0.0"), F.lit("k")))
            .otherwise(_pattern(v, "0")))
    return F.when(v.isNull() | (v == 0), F.lit("-")).otherwise(F.translate(text, ".", ","))


def format_currency(c: Column | str) -> Column:
    """Brazilian currency text: ``R$ 1.234,50``; a negative keeps its minus after ``R$ ``."""
    return F.concat(F.lit("R$ "), F.translate(F.format_number(_col(c), 2), ",.", ".,"))


def result_sign(c: Column | str) -> Column:
    """``positive`` for a result >= 0 (zero included), else ``negative``."""
    return F.when(_col(c) >= 0, F.lit("positive")).otherwise(F.lit("negative"))
