import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, sort_array

from slipwatch.llm import near_duplicates as module
from slipwatch.llm.arrays import mix64
from slipwatch.llm.components import label_components
from slipwatch.llm.minhash import CirculantMinHash
from slipwatch.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from slipwatch.llm.queries import near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    assert_equals_definition,
    documents,
    generate_words,
    table,
    write,
)
from tests.support import collect_sorted_rows


def brute_force_components(texts):
    shingles = [
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in texts
    ]
    labels = list(range(len(shingles)))
    for a, b in combinations(range(len(shingles)), 2):
        if 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return list(enumerate(labels))


def generate_borderline_texts(rng):
    """Generate clusters of texts near the similarity threshold and a chain of overlapping texts."""
    base_texts = [generate_words(rng, rng.randint(60, 120)) for _ in range(6)]
    texts = [
        replace_random_words(rng, words, rng.randint(1, 3))
        for words in base_texts
        for _ in range(20)
    ]
    boilerplate = generate_words(rng, 60)
    chain = generate_words(rng, 200)
    texts += [boilerplate + generate_words(rng, rng.randint(8, 30)) for _ in range(60)]
    texts += [chain[start : start + 74] for start in range(0, 120, 10)]
    return rng.sample(texts, len(texts))


def test_signature_is_minimum_rank_under_each_circular_shift():
    minhash = CirculantMinHash(4, 3, universe_bits=6)
    rng = np.random.RandomState(0)
    initial_perm = rng.permutation(64)
    rank_perm = rng.permutation(64)
    elements = np.array([3, 17, 40, 63], np.uint64)
    expected = [
        np.roll(rank_perm, -shift)[initial_perm[elements]].min() for shift in range(12)
    ]
    assert minhash.signature(elements << 58).tolist() == expected


@pytest.mark.parametrize("size", [7, 700, 7000])
def test_signatures_at_threshold_estimate_jaccard_and_share_an_lsh_bucket(size):
    minhash, estimates = CirculantMinHash(), []
    for trial in range(100):
        hashes = mix64(np.arange(size * 8 // 7, dtype=np.uint64) + trial * 10**6)
        signatures = np.array(
            [minhash.signature(hashes[:size]), minhash.signature(hashes[-size:])]
        )
        estimates.append((signatures[0] == signatures[1]).mean())
        assert np.equal(*minhash.buckets(signatures)).any()
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.015)
    assert minhash.miss_probability(0.75) < 1e-5


def test_path_and_star_components_are_merged_across_partitions(spark):
    neighbor_expr = "if(id < 1000, id - 2, 1500) AS other"
    edges_df = spark.range(1500).selectExpr("id AS node", neighbor_expr).repartition(8)
    components = label_components(edges_df, task_links=300).groupBy("component")
    members = collect_sorted_rows(
        components.agg(sort_array(collect_list("node")).alias("nodes")), "nodes"
    )
    assert members == [
        ([*range(-2, 1000, 2)],),
        ([*range(-1, 1000, 2)],),
        ([*range(1000, 1501)],),
    ]


def test_sample_matches_reference(spark, sample):
    assert_equals_definition(
        near_duplicates(spark, sample), sample, "documents", "near_duplicates"
    )


def test_borderline_and_edge_case_texts_match_reference(spark, tmp_path):
    texts = [" ".join(words) for words in generate_borderline_texts(random.Random(0))]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE two three",
        "one two",
        "É",
        "é",
        "again and " * 9,
    ]
    data_dir = write(tmp_path, documents=table(enumerate(texts, start=-5)))
    assert_equals_definition(
        near_duplicates(spark, data_dir), data_dir, "documents", "near_duplicates"
    )


def test_components_match_brute_force_when_all_documents_share_a_bucket(spark):
    texts = generate_borderline_texts(random.Random(1))
    single_bucket_config = SimilarityConfig(
        minhash=CirculantMinHash(bands=1, rows=1, universe_bits=1)
    )
    components_df = group_near_duplicates(
        documents(spark, enumerate(map(" ".join, texts))), single_bucket_config
    )
    assert collect_sorted_rows(
        components_df, "doc_id", "component_id"
    ) == brute_force_components(texts)


def test_large_clusters_need_few_comparisons_per_document(spark, monkeypatch):
    rng, pair_counts = random.Random(2), []
    original = generate_words(rng, 150)
    boilerplate = generate_words(rng, 60)
    texts = [original] * 1000 + [
        replace_random_words(rng, original, 2) for _ in range(1000)
    ]
    texts += [boilerplate + generate_words(rng, 20) for _ in range(1000)]

    def confirm_spy(candidates, *args, confirm=module._confirm):
        pair_counts.append(candidates.select("node", "other").distinct().count())
        return confirm(candidates, *args)

    monkeypatch.setattr(module, "_confirm", confirm_spy)
    components_df = group_near_duplicates(
        documents(spark, enumerate(map(" ".join, texts)))
    )
    expected = [(doc_id, 0 if doc_id < 2000 else doc_id) for doc_id in range(3000)]
    assert collect_sorted_rows(components_df, "doc_id", "component_id") == expected
    assert 1000 <= sum(pair_counts) < 4 * len(texts)


def test_deduplication_handles_identical_rows_and_null_or_reused_ids(spark):
    rows = [(None, "a b"), (7, "A b"), (7, "A b"), (7, "c"), (8, "c"), (None, "d")]
    docs = documents(spark, [*rows, (1, ""), (2, ""), (None, None)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(None, None), (None, "d"), (1, ""), (2, ""), (7, "A b"), (7, "c")]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == expected


def test_job_keeps_every_row_whose_doc_id_equals_its_component_id(spark, tmp_path):
    rows = [(7, "a b"), (7, "A  B"), (8, "a b"), (None, "a b"), (None, "c")]
    components_df = near_duplicates(spark, write(tmp_path, documents=table(rows)))
    expected = [
        (None, None, True),
        (None, 7, False),
        (7, 7, True),
        (7, 7, True),
        (8, 7, False),
    ]
    assert (
        collect_sorted_rows(components_df, "doc_id", "component_id", "kept") == expected
    )
