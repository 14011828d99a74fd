"""Normalisation of hand-typed labels used as join keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space at either end of the string: tabs, no-break and ideographic spaces included.
EDGE_WHITESPACE = r"(?U)^\s+|\s+$"

# What squeeze() drops: every whitespace character and the punctuation ( ) . , -
SQUEEZE_CHARS = r"(?U)[\s().,\-]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; inner spacing stays."""
    return F.regexp_replace(_col(c), EDGE_WHITESPACE, "")


def normalize_key(c: Column | str) -> Column:
    """Upper-case and strip edge whitespace; accents, inner spaces and Unicode form stay.

    Null stays null. The function is idempotent, so applying it to an already
    normalised key changes nothing.
    """
    return F.upper(strip_unicode(c))


def squeeze(c: Column | str) -> Column:
    """A key with all whitespace and the characters ( ) . , - removed, to find near duplicates."""
    return F.regexp_replace(_col(c), SQUEEZE_CHARS, "")
