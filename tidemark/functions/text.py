"""Text standardization used by the clean layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs stay."""
    return F.trim(_c(col))


def title_case(col: Column | str) -> Column:
    """Each space-separated word: first character upper case, the rest lower."""
    return F.initcap(_c(col))


def blank_as_null(col: Column | str) -> Column:
    """The empty string becomes NULL; whitespace-only text is kept."""
    c = _c(col)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


# Rules accepted by `standardize_text`.
TEXT_RULES = {
    "trim": trim_spaces,
    "lower": lambda c: F.lower(trim_spaces(c)),
    "upper": lambda c: F.upper(trim_spaces(c)),
    "title": lambda c: title_case(trim_spaces(c)),
}
