"""Text cleaning and formatting expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    concat,
    expr,
    lit,
    lower,
    regexp_replace,
    substring,
    translate,
    when,
)

from doorstep.schema import LATE_LABEL, DEFAULT_CATEGORY, ON_TIME_LABEL

# Tokens that represent missing values in CSV exports.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

_OUTER_WHITE_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def null_if_missing(text: Column) -> Column:
    """Replace values that exactly match one of `MISSING_TOKENS` with null."""
    tokens = expr(f"array({', '.join(map(repr, MISSING_TOKENS))})")
    return when(~array_contains(tokens, text), text)


def normalize_category(name: Column, default: str = DEFAULT_CATEGORY) -> Column:
    """Lowercase, trim, replace spaces with underscores and strip accents from ó, é, á and ü."""
    stripped = regexp_replace(lower(name), _OUTER_WHITE_SPACE, "")
    return coalesce(translate(stripped, " óéáü", "_oeau"), lit(default))


def abbreviate_id(identifier: Column, length: int = 8) -> Column:
    """Truncate an id and append `...`, for display next to the full id."""
    return concat(substring(identifier, 1, length), lit("..."))


def class_label(is_late: Column) -> Column:
    """Map a late flag (boolean or 0/1) to its display label."""
    return when(is_late.cast("boolean"), LATE_LABEL).otherwise(ON_TIME_LABEL)
