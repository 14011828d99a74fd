"""Month labels and month numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from budgetlens.functions.keys import _col

# Portuguese three-letter month labels, January to December.
MONTH_LABELS = ("jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez")


def month_label_to_number(c: Column | str) -> Column:
    """1-based position of ``lower(label)`` among the month labels; anything else is null.

    The label is not trimmed: ``' jan'``, English ``'feb'`` and digits give null.
    """
    lookup = F.create_map(*[x for i, label in enumerate(MONTH_LABELS, 1)
                            for x in (F.lit(label), F.lit(i))])
    return F.try_element_at(lookup, F.lower(_col(c)))


def month_number_to_label(c: Column | str) -> Column:
    """Month label for a month number 1 to 12, null otherwise."""
    lookup = F.create_map(*[x for i, label in enumerate(MONTH_LABELS, 1) for x in (F.lit(i), F.lit(label))])
    return F.try_element_at(lookup, _col(c).try_cast("int"))


def whole_number(c: Column | str) -> Column:
    """Read text as a number and keep it as an integer when it is whole.

    ``'1'``, ``'01'``, ``' 1 '`` and ``'1.0'`` give 1; ``'Desconhecido'``, ``'1.5'``
    values outside the integer range and text such as ``'3d'`` or ``'0x1'`` give null. Never raises.
    """
    d = _col(c).try_cast("decimal(38,10)")
    return F.when((d % 1) == 0, d.try_cast("int"))


def validate_month_end(month_end: int) -> int:
    """The report cutoff must be a month 1 to 12; checked before any data is read."""
    if isinstance(month_end, bool) or not isinstance(month_end, int) or not 1 <= month_end <= 12:
        raise ValueError(f"month_end must be an integer from 1 to 12, got {month_end!r}")
    return month_end
