import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from slipwatch.llm import pseudo_likelihood as module
from slipwatch.llm.pseudo_likelihood import (
    TrainingConfig,
    fit_masked_model,
    score_documents,
)
from slipwatch.llm.queries import read_table
from slipwatch.llm.window_network import WindowNetwork
from tests.llm.corpus import documents, with_edge_case_rows
from tests.support import assert_same_rows, collect_sorted_rows

SMALL_SHARDS = TrainingConfig(shard_words=40_000)


def generate_cyclic_text(rng, n_words):
    """Generate words by cycling through a 30-word vocabulary from a random offset."""
    start = rng.randrange(30)
    return [f"w{(start + i) % 30}" for i in range(n_words)]


def perplexity(model, texts):
    word_counts, scores = model.score(pa.array(texts))
    return np.exp(-scores.sum() / word_counts.sum())


@pytest.fixture(scope="module")
def network():
    untrained = WindowNetwork.untrained(
        np.array([50, 20, 20, 5, 3, 1, 1]), radius=2, width=4
    )
    return replace(
        untrained, weights=np.random.default_rng(0).normal(size=untrained.weights.shape)
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    return with_edge_case_rows(
        " ".join(generate_cyclic_text(rng, 400)) for _ in range(1000)
    )


@pytest.fixture(scope="module")
def model(spark, rows):
    return fit_masked_model(documents(spark, rows), SMALL_SHARDS)


def predict_middle_word_probabilities(network, left_context, right_context):
    texts = np.array(
        [[*left_context, word_id, *right_context] for word_id in range(network.n_words)]
    )
    padded, positions = network.pad(
        texts.ravel(), np.arange(0, texts.size + 1, texts.shape[1])
    )
    return np.exp(network.log_probabilities(padded, positions)).reshape(texts.shape)[
        :, len(left_context)
    ]


def test_probabilities_sum_to_one_and_depend_only_on_context_window(network):
    probs = predict_middle_word_probabilities(network, [0, 1, 2], [3, 4, 5])
    assert probs.sum() == pytest.approx(1)
    assert predict_middle_word_probabilities(
        network, [6, 1, 2], [3, 4, 6]
    ) == pytest.approx(probs)
    assert predict_middle_word_probabilities(
        network, [0, 6, 2], [3, 4, 5]
    ) != pytest.approx(probs)
    assert predict_middle_word_probabilities(
        network, [0, 1, 2], [3, 6, 5]
    ) != pytest.approx(probs)
    assert predict_middle_word_probabilities(network, [], []).sum() == pytest.approx(1)


def test_untrained_network_matches_unigram_model():
    counts = np.array([9, 4, 4, 2, 1])
    probs = predict_middle_word_probabilities(
        WindowNetwork.untrained(counts, 2, 8), [1], [2]
    )
    assert probs == pytest.approx(counts / counts.sum())


def test_gradient_equals_finite_differences(network):
    padded, positions = network.pad(
        np.array([0, 3, 3, 6, 1, 0, 2]), np.array([0, 5, 7])
    )
    rows, gradients = network.gradient(padded, positions)
    step = 1e-6 * np.random.default_rng(1).normal(size=network.weights.shape)
    log_prob_plus, log_prob_minus = (
        replace(network, weights=network.weights + delta)
        .log_probabilities(padded, positions)
        .sum()
        for delta in (step, -step)
    )
    assert (gradients * step[rows]).sum() == pytest.approx(
        (log_prob_plus - log_prob_minus) / 2, rel=1e-4
    )


def test_model_learns_word_order(model):
    rng = random.Random(1)
    words = generate_cyclic_text(rng, 300)
    assert perplexity(model, [" ".join(words)]) < 5
    assert perplexity(model, [" ".join(rng.sample(words, len(words)))]) > 30


def test_model_is_independent_of_partitioning(spark, rows, model):
    refit_model = fit_masked_model(
        documents(spark, rows[::-1]).repartition(7), SMALL_SHARDS
    )
    assert refit_model.network.weights == pytest.approx(model.network.weights, abs=1e-4)


def test_edge_case_rows_are_scored_independently(spark, rows, model):
    scored_rows = collect_sorted_rows(
        score_documents(documents(spark, rows[-20:]), model)
    )
    per_row_results = [
        (doc_id, *model.score(pa.array([text], pa.string())))
        for doc_id, text in rows[-20:]
    ]
    expected = {
        (doc_id, word_counts[0]): scores[0]
        for doc_id, word_counts, scores in per_row_results
    }
    assert_same_rows([row[:2] for row in scored_rows], expected)
    for doc_id, n_words, score, doc_perplexity in scored_rows:
        assert score == pytest.approx(expected[doc_id, n_words], rel=1e-4)
        assert doc_perplexity == (
            pytest.approx(np.exp(-score / n_words)) if n_words else None
        )


def test_model_outperforms_unigram_baseline_on_held_out_sample_documents(spark, sample):
    train_df, held_out_df = read_table(spark, sample).randomSplit([0.8, 0.2], seed=0)
    model = fit_masked_model(train_df)
    texts = [text for (text,) in collect_sorted_rows(held_out_df, "text")]
    unigram_model = replace(
        model, network=replace(model.network, weights=0 * model.network.weights)
    )
    assert perplexity(model, texts) < 0.8 * perplexity(unigram_model, texts)


def test_heavily_duplicated_row_is_distributed_across_shards(spark, monkeypatch):
    def record_shard_sizes(sharded_df, *args, train=module._train_shards):
        partition_counts_df = (
            sharded_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        shard_sizes.extend(size for _, size in collect_sorted_rows(partition_counts_df))
        return train(sharded_df, *args)

    shard_sizes = []
    rows = [*enumerate(["a b c"] * 2000), *[(None, "c b a")] * 1000]
    monkeypatch.setattr(module, "_train_shards", record_shard_sizes)
    fit_masked_model(documents(spark, rows), TrainingConfig(merges=1, shard_words=900))
    assert sum(shard_sizes) == len(rows) and len(shard_sizes) == 11
    assert max(shard_sizes) < 600


def test_tail_words_retain_individual_counts(spark):
    texts = [f"a a a b b c{n % 7} c{n % 3} d{n}" for n in range(400)]
    rows = [*enumerate(texts), (0, texts[0]), (None, "b d1"), (-1, "a"), (-2, "")]
    counts = Counter(word for _, text in rows for word in text.split())
    model = fit_masked_model(
        documents(spark, rows), TrainingConfig(vocabulary=1, merges=1)
    )
    assert np.exp(model.score(pa.array([*counts, "unseen"]))[1]).sum() == pytest.approx(
        1
    )

    rows.append((-3, "unseen b unseen"))
    unigram_model = replace(
        model, network=replace(model.network, weights=0 * model.network.weights)
    )
    scored_rows = collect_sorted_rows(
        score_documents(documents(spark, rows), unigram_model),
        "doc_id",
        "log_likelihood",
    )
    assert len(scored_rows) == len(rows)
    for doc_id, score in scored_rows:
        probs = [
            (counts[word] or 1) / (counts.total() + 1)
            for word in dict(rows)[doc_id].split()
        ]
        assert score == pytest.approx(np.log(probs).sum(), rel=1e-5)


def test_tail_words_are_distinguishable_as_context(spark):
    texts = ["p left", "q left", "r right", "s right"] * 30_000
    model = fit_masked_model(
        documents(spark, enumerate(texts)), TrainingConfig(vocabulary=2)
    )
    _, scores = model.score(pa.array(["p left", "p right", "r right", "r left"]))
    assert scores[0] > scores[1] + 1 and scores[2] > scores[3] + 1


def test_every_word_is_a_training_target(spark):
    texts = [f"a{n} b{n} a{n} b{n}" for n in range(300)]
    network = fit_masked_model(
        documents(spark, enumerate(texts)), TrainingConfig(merges=1)
    ).network
    # A node's weights start at zero and are updated only when a word in its subtree is a target.
    node_weights = network.weights[network.n_embeddings :][: network.n_words - 1]
    assert node_weights.any(axis=1).all()


@pytest.mark.parametrize("width", [3, 4])
def test_tree_deeper_than_top_levels_is_normalised_and_has_correct_gradient(width):
    large_network = WindowNetwork.untrained(
        np.arange(1, 400), radius=2, width=width, aliases=5
    )
    large_network = replace(
        large_network,
        weights=np.random.default_rng(0).normal(size=large_network.weights.shape),
    )
    assert predict_middle_word_probabilities(
        large_network, [0, 401], [398, 7]
    ).sum() == pytest.approx(1)
    test_gradient_equals_finite_differences(large_network)
