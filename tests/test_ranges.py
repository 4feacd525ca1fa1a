"""Range joins stay exact and limit broadcast size when a few long ranges span many buckets."""

import pytest

from slipwatch.functions.clock import DAY
from slipwatch.operators import ranges
from slipwatch.operators.ranges import join_ranges, prefilter_by_range_buckets
from tests.support import collect_sorted_rows

START = "TIMESTAMP_NTZ '2021-01-01'"


def count_broadcast_rows(df):
    def count_in_subtree(node):
        if node.nodeName() == "BroadcastExchange":
            return node.metrics().apply("numOutputRows").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        return sum(
            count_in_subtree(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize(
    "users, most_sent", [(20, 110), (60, 0)], ids=["widened", "shuffled"]
)
def test_long_ranges_are_not_broadcast_as_daily_buckets(
    spark, monkeypatch, users, most_sent
):
    monkeypatch.setattr(ranges, "_MOST_PIECES", 100)
    spans_df = spark.range(users).selectExpr(
        "id AS user_id",
        f"{START} + id * INTERVAL 1 DAY AS start_ts",
        f"{START} + (id + 60) * INTERVAL 1 DAY AS stop_ts",
    )
    points_df = spark.range(15_000).selectExpr(
        "id", "id % 100 AS user_id", f"{START} + (id DIV 100) * INTERVAL 1 DAY AS seen"
    )
    expected = [
        (n,) for n in range(15_000) if n % 100 < users and 0 <= n // 100 - n % 100 <= 60
    ]
    joined_df = join_ranges(points_df, spans_df, "user_id", "seen", DAY)
    prefiltered_df = prefilter_by_range_buckets(
        points_df, spans_df, "user_id", "seen", DAY
    )
    assert collect_sorted_rows(joined_df, "id") == expected
    assert set(expected) <= set(collect_sorted_rows(prefiltered_df, "id"))
    assert (
        count_broadcast_rows(joined_df) <= most_sent
        and count_broadcast_rows(prefiltered_df) <= most_sent
    )
