import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id, xxhash64

from slipwatch.llm.batches import row_key
from slipwatch.llm.joins import BloomFilter, Salting, drop_rejected_rows
from tests.llm.corpus import documents, with_edge_case_rows
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def shuffling(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "30")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join_and_reduces_skew(shuffling, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    skewed_df = shuffling.range(12_000).selectExpr(key_expr, "id")
    lookup_df = shuffling.range(10_000).selectExpr("id AS key", "-id AS value")
    joined_df = Salting.measure(skewed_df, "key").join(
        skewed_df, lookup_df, by="id", how=how
    )
    rows = collect_sorted_rows(joined_df.withColumn("task", spark_partition_id()))
    assert [row[:-1] for row in rows] == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    assert np.bincount([row[-1] for row in rows]).max() < 2_000


@pytest.mark.parametrize(("bits", "most_strangers"), [(10, 30), (1, 10_000)])
def test_bloom_filter_has_no_false_negatives_in_spark_or_numpy(
    spark, bits, most_strangers
):
    df = spark.range(10_000)
    keys_df = spark.range(500)
    bloom = BloomFilter(bits)
    matched_ids = [
        row_id for (row_id,) in collect_sorted_rows(bloom.narrow(df, keys_df, "id"))
    ]
    assert (
        matched_ids[:500] == list(range(500))
        and len(matched_ids) <= 500 + most_strangers
    )

    hashes = np.array(
        [row[1] for row in collect_sorted_rows(df.select("id", xxhash64("id")))]
    )
    bitset = bloom.to_array(keys_df, "xxhash64(id)")
    assert bloom.probe(bitset, hashes.view(np.uint64)).tolist() == matched_ids


@pytest.mark.parametrize("bits", [20, 2, 1], ids=["roomy", "crowded", "too small"])
def test_dropped_rows_are_independent_of_bloom_filter_size(shuffling, bits):
    retained = with_edge_case_rows(["kept", "also kept"])
    rejected = [
        (None, "bad"),
        (0, "bad"),
        (0, "bad"),
        *((doc_id, None) for doc_id in range(100, 150)),
    ]
    key_dfs = (
        documents(shuffling, rows).select(row_key())
        for rows in (rejected, retained[:1])
    )
    result_df = drop_rejected_rows(
        documents(shuffling, retained + rejected), *key_dfs, BloomFilter(bits)
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        collect_sorted_rows(documents(shuffling, set(retained))),
    )


def test_retained_documents_are_not_shuffled(shuffling):
    def count_shuffled_rows(plan):
        metric = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        child_total = sum(
            count_shuffled_rows(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    docs = shuffling.range(10_000).selectExpr("id AS doc_id", "string(id) AS text")
    result_df = drop_rejected_rows(docs, docs.filter("doc_id < 100").select(row_key()))
    assert sorted(row.doc_id for row in result_df.collect()) == list(range(100, 10_000))
    assert (
        100 <= count_shuffled_rows(result_df._jdf.queryExecution().executedPlan()) < 500
    )
