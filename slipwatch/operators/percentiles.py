"""Exact percentiles of groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from slipwatch.operators.hot_keys import HotKeys
from slipwatch.operators.sequences import with_running_aggregates
from slipwatch.sources.scratch import stage_result


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute each group's ``value_count`` and percentiles, in columns such as ``p50``.

    Uses the nearest-rank method: percentile p of n values is the one at position
    ``ceil(p * n / 100)``, without interpolation. Positions come from a running sum over the counts
    of the distinct values.
    """
    counts = rows.groupBy(struct(*keys).alias("group"), value_col).count()
    counts = stage_result(counts, "value-counts")
    hot_keys = HotKeys.measure(counts, ["group"], value_col)
    ranked = with_running_aggregates(
        counts, hot_keys, [value_col], {"position": (F.sum, col("count"))}
    )
    group_sizes = counts.groupBy("group").agg(F.sum("count").alias("value_count"))
    percentile_exprs = [
        expr(
            f"min({value_col}) FILTER (WHERE position * 100 >= {p} * value_count) AS p{p}"
        )
        for p in percentiles
    ]
    return (
        ranked.join(stage_result(group_sizes, "group-sizes"), "group")
        .groupBy("group", "value_count")
        .agg(*percentile_exprs)
        .select("group.*", "value_count", *(f"p{p}" for p in percentiles))
    )
