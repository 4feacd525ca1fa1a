"""Sliced windows match standard window functions and split hot keys into multiple partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lead, struct, when

from slipwatch.operators import hot_keys
from slipwatch.operators.hot_keys import SLICE_COLUMN, HotKeys
from slipwatch.operators.percentiles import exact_percentiles
from slipwatch.operators.sequences import (
    NEXT,
    PREVIOUS,
    with_neighbour,
    with_running_aggregates,
)
from tests.support import assert_same_rows, collect_sorted_rows


def make_skewed_df(spark, num_rows):
    """Generate rows where one third share a hot key and one third have a null key.

    Time values are skewed and include ties and nulls.
    """
    return spark.range(num_rows).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 1000) END AS key",
        f"if(id % 97 = 0, NULL, bigint(pow(pmod(hash(id), {num_rows} div 4), 3))) AS time",
        "nullif(pmod(hash(id, 1), 30), 0) AS item",
    )


@pytest.fixture(scope="module", params=[("key",), ()], ids=["by key", "global"])
def sliced(request, slicing_spark):
    df = make_skewed_df(slicing_spark, 900)
    key_skew = HotKeys.measure(df, request.param, "time")
    assert key_skew.cut(df, "time").select(SLICE_COLUMN).distinct().count() > 20
    return df, key_skew


@pytest.mark.parametrize("step", [NEXT, PREVIOUS])
def test_neighbour_lookup_crosses_slice_boundaries_and_skips_empty_slices(sliced, step):
    df, key_skew = sliced
    groups = {"any": (), "alike": ("item",)}
    actual_df = with_neighbour(df, key_skew, step, ["time", "id"], ["id"], groups)

    def unsliced_lead(*extra_keys):
        return lead("id", step).over(
            Window.partitionBy(*key_skew.keys, *extra_keys).orderBy("time", "id")
        )

    expected_df = df.select(
        "id", unsliced_lead(), when(isnotnull("item"), unsliced_lead("item"))
    )
    assert collect_sorted_rows(
        actual_df.selectExpr("id", "any.id AS a", "alike.id AS b")
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("include_own", [True, False])
def test_running_aggregates_carry_across_slices(sliced, include_own):
    df, key_skew = sliced
    order_cols = ["time"] if include_own else ["time", "id"]
    aggregates = {"total": (F.sum, col("item")), "top": (F.max, struct("item", "id"))}
    actual_df = with_running_aggregates(
        df, key_skew, order_cols, aggregates, include_own
    )

    window = Window.partitionBy(*key_skew.keys).orderBy(*order_cols)
    window = (
        window if include_own else window.rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_cols = {
        name: agg_fn(value).over(window) for name, (agg_fn, value) in aggregates.items()
    }
    columns = ("id", "total", "top.id AS top_id")
    assert collect_sorted_rows(actual_df.selectExpr(*columns)) == collect_sorted_rows(
        df.withColumns(expected_cols).selectExpr(*columns)
    )


def test_largest_slice_is_under_half_the_mean_rows_per_task(spark):
    df = make_skewed_df(spark, 4_000_000)
    key_skew = HotKeys.measure(df, ["key"], "time")
    (max_slice_rows,) = (
        key_skew.cut(df, "time")
        .groupBy(*key_skew.partition)
        .count()
        .agg(F.max("count"))
        .first()
    )
    assert key_skew.cuts.count() == 2
    assert max_slice_rows < 4_000_000 / key_skew.tasks / 2


def test_hot_key_threshold_is_respected_with_many_hot_keys(slicing_spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "_MOST_BROADCAST_CUTS", 1000)
    df = slicing_spark.range(600_000).selectExpr("id % 10000 AS key", "id AS time")
    key_skew = HotKeys.measure(df, ["key"], "time")
    (max_slice_rows,) = (
        key_skew.cut(df, "time")
        .groupBy(*key_skew.partition)
        .count()
        .agg(F.max("count"))
        .first()
    )
    assert key_skew.cuts.count() == 10_000 and max_slice_rows <= 40


def test_uniformly_distributed_keys_are_not_sliced(spark):
    df = spark.range(200_000).selectExpr("id % 5000 AS key", "id AS time")
    assert not HotKeys.measure(df, ["key"], "time").found


def test_exact_percentiles_use_nearest_rank(slicing_spark):
    df = make_skewed_df(slicing_spark, 600).dropna(subset="time")
    times_by_key = {}
    for key, time in collect_sorted_rows(df, "key", "time"):
        times_by_key.setdefault(key, []).append(time)
    expected = [
        (key, len(times), *(times[-(-p * len(times) // 100) - 1] for p in (1, 50, 100)))
        for key, times in times_by_key.items()
    ]
    assert_same_rows(
        collect_sorted_rows(exact_percentiles(df, ["key"], "time", (1, 50, 100))),
        expected,
    )
