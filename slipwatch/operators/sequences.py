"""Exact, skew-safe ``lead``, ``lag`` and running aggregates that split hot keys across tasks.

Each window runs over a key's slices separately. The values a slice needs from other slices are
pre-aggregated and added to it as one extra *boundary* row, which is dropped afterwards. Without
hot keys these are plain window functions. Results keep the slice column, so that a subsequent
window over ``hot_keys.partition`` needs no further shuffle.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, lit, struct, when

from slipwatch.operators.hot_keys import SLICE_COLUMN, HotKeys

NEXT, PREVIOUS = 1, -1

_IS_BOUNDARY_COL = "_relay"

Aggregate = Callable[[Column | str], Column]


def with_neighbour(
    df: DataFrame,
    hot_keys: HotKeys,
    offset: int,
    order_by: Sequence[str],
    fields: Sequence[str],
    groups: Mapping[str, Sequence[str]],
    base_df: DataFrame | None = None,
) -> DataFrame:
    """Add the ``fields`` of the key's ``NEXT`` or ``PREVIOUS`` row by ``order_by``, as a struct.

    ``groups`` maps each output column name to additional partition columns. A row with a null in
    any of those has no neighbour. If ``df`` only adds columns to a cheaper ``base_df``, the
    boundary rows are computed from ``base_df``.
    """
    base_df = df if base_df is None else base_df
    df = hot_keys.cut(df, order_by[0])
    if hot_keys.found:
        sliced_df = hot_keys.cut(base_df, order_by[0], only_hot=True)
        columns = list(dict.fromkeys([*order_by, *fields]))
        boundary_dfs = [
            _get_boundary_rows(sliced_df, hot_keys, group_cols, columns, offset)
            for group_cols in groups.values()
        ]
        df = _add_boundary_rows(df, boundary_dfs)
    if hot_keys.found or len(groups) > 1:
        df = hot_keys.spread(df)
    neighbour = lead(struct(*fields), offset)
    neighbour_cols = {}
    for name, group_cols in groups.items():
        window = Window.partitionBy(*hot_keys.partition, *group_cols).orderBy(*order_by)
        neighbour_cols[name] = when(_all_not_null(group_cols), neighbour.over(window))
    df = df.withColumns(neighbour_cols)
    return _drop_boundary_rows(df) if hot_keys.found else df


def with_running_aggregates(
    df: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[str],
    aggregates: Mapping[str, tuple[Aggregate, Column]],
    include_own: bool = True,
) -> DataFrame:
    """Add running aggregates per key, ordered by ``order_by``.

    ``aggregates`` maps each output column name to an aggregate function and its input. The
    function must be able to merge its own partial results, like ``F.sum``, ``F.min`` and ``F.max``.
    With ``include_own``, the window frame includes the current row and any rows that tie with it.
    """
    df = df.withColumns({name: value for name, (_, value) in aggregates.items()})
    agg_funcs = {name: agg_func for name, (agg_func, _) in aggregates.items()}

    def build_running_cols(
        partition_cols: Sequence[str], order_cols: Sequence[str], include_current: bool
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        frame = (
            window
            if include_current
            else window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name: agg_func(name).over(frame) for name, agg_func in agg_funcs.items()
        }

    running_cols = build_running_cols(hot_keys.partition, order_by, include_own)
    if not hot_keys.found:
        return (hot_keys.spread(df) if hot_keys.tasks else df).withColumns(running_cols)
    # A boundary row has nulls in the ordering columns, so it sorts first in its slice.
    boundary_df = (
        hot_keys.cut(df, order_by[0], only_hot=True)
        .groupBy(*hot_keys.partition)
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        .withColumns(
            build_running_cols(hot_keys.keys, [SLICE_COLUMN], include_current=False)
        )
    )
    df = hot_keys.spread(
        _add_boundary_rows(hot_keys.cut(df, order_by[0]), [boundary_df])
    )
    return _drop_boundary_rows(df.withColumns(running_cols))


def _get_boundary_rows(
    df: DataFrame,
    hot_keys: HotKeys,
    group_cols: Sequence[str],
    columns: Sequence[str],
    offset: int,
) -> DataFrame:
    """For ``NEXT``, return each slice's first row, assigned to the previous non-empty slice.

    For ``PREVIOUS``, return each slice's last row, assigned to the next non-empty slice.
    """
    boundary_agg = F.min if offset > 0 else F.max
    slice_window = Window.partitionBy(*hot_keys.keys, *group_cols).orderBy(SLICE_COLUMN)
    return (
        df.filter(_all_not_null(group_cols))
        .groupBy(*hot_keys.partition, *group_cols)
        .agg(boundary_agg(struct(*columns)).alias("edge"))
        .select(
            *hot_keys.keys,
            *group_cols,
            "edge.*",
            lag(SLICE_COLUMN, offset).over(slice_window).alias(SLICE_COLUMN),
        )
        .filter(col(SLICE_COLUMN).isNotNull())
    )


def _all_not_null(columns: Sequence[str]) -> Column:
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in columns) or "true")


def _add_boundary_rows(df: DataFrame, boundary_dfs: Sequence[DataFrame]) -> DataFrame:
    df = df.withColumn(_IS_BOUNDARY_COL, lit(False))
    for boundary_df in boundary_dfs:
        df = df.unionByName(
            boundary_df.withColumn(_IS_BOUNDARY_COL, lit(True)),
            allowMissingColumns=True,
        )
    return df


def _drop_boundary_rows(df: DataFrame) -> DataFrame:
    return df.filter(~col(_IS_BOUNDARY_COL)).drop(_IS_BOUNDARY_COL)
