"""Range predicates for Parquet file and page pruning.

These predicates may match extra rows, so they must be followed by an exact join or filter.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from slipwatch.functions.clock import calendar_date

_MAX_RANGES = 32

# Number of equal-width buckets, each summarized by its min and max value.
_NUM_BUCKETS = 1024


def within(column: Column, ranges: Iterable[Sequence], min_gap: object) -> Column:
    """Build a predicate covering the inclusive ranges, merging them across the smaller gaps."""
    merged: list[list] = []
    for low, high in sorted(ranges):
        if merged and low - merged[-1][1] < min_gap:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    if not merged:
        return lit(False)
    indices_by_gap = sorted(
        range(1, len(merged)), key=lambda i: merged[i - 1][1] - merged[i][0]
    )
    group_starts = [0, *sorted(indices_by_gap[: _MAX_RANGES - 1])]
    predicate = lit(False)
    for start, end in zip(group_starts, [*group_starts[1:], len(merged)], strict=True):
        predicate |= column.between(merged[start][0], merged[end - 1][1])
    return predicate


def build_range_filter(df: DataFrame, col_name: str) -> Column:
    """Build a range predicate covering the values of a numeric column in ``df``.

    An outlier, such as a very late-arriving row, adds only one narrow range.
    """
    values_df = df.select(col_name).dropna()
    min_max_aggs = (F.min(col_name), F.max(col_name))
    min_value, max_value = values_df.agg(*min_max_aggs).first()
    if min_value == max_value:
        return col(col_name) == min_value
    bucket_width = float(max_value - min_value) / _NUM_BUCKETS
    bucket = floor(
        (col(col_name).cast("double") - float(min_value)) / bucket_width
    ).alias("cell")
    return within(
        col(col_name),
        values_df.groupBy(bucket).agg(*min_max_aggs).drop("cell").collect(),
        4 * bucket_width,
    )


def collect_date_ranges(spans_df: DataFrame) -> list[tuple[date, date]]:
    """Collect the date ranges from ``start_ts`` to ``stop_ts``, at most one per start date."""
    by_start_date = spans_df.filter("start_ts <= stop_ts").groupBy(
        calendar_date("start_ts")
    )
    return by_start_date.agg(F.max(calendar_date("stop_ts"))).collect()
