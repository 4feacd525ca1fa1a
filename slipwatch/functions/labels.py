"""Comparison helpers for labels, which the source system pads with trailing spaces.

These do not apply to identifiers, which are always compared exactly.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, rtrim, when

UNKNOWN = "???"


def label(col_name: str) -> Column:
    """Trim trailing spaces from a label for grouping, preserving the column name."""
    return rtrim(col_name).alias(col_name)


def _normalize_label(col: Column | str, ignore_case: bool) -> Column:
    return lower(rtrim(col)) if ignore_case else rtrim(col)


def label_in(col_name: str, *values: str, ignore_case: bool = False) -> Column:
    """Return whether the label is in ``values``, or null if the label is null."""
    normalized_values = [_normalize_label(lit(value), ignore_case) for value in values]
    return _normalize_label(col_name, ignore_case).isin(*normalized_values)


def same_label_yn(left: str, right: str, ignore_case: bool = False) -> Column:
    """Return ``Y`` if both labels are non-null and equal, otherwise ``N``."""
    is_equal = _normalize_label(left, ignore_case) == _normalize_label(
        right, ignore_case
    )
    return when(is_equal, "Y").otherwise("N")
