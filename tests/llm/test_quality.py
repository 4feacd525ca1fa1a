import random
from itertools import product

import numpy as np
import pytest

from slipwatch.llm.quality import (
    drop_low_quality,
    fit_prior,
    evaluate_documents,
    compute_document_metrics,
)
from slipwatch.llm.queries import quality_verdicts
from slipwatch.sources.literals import create_local_df
from tests.llm.corpus import (
    assert_equals_definition,
    documents,
    generate_words,
    table,
    with_edge_case_rows,
    write,
)
from tests.support import collect_sorted_rows

CLEAN_TEXT = " ".join(generate_words(random.Random(0), 40))


def test_sample_matches_reference(spark, sample):
    result_df = quality_verdicts(spark, sample)
    assert_equals_definition(result_df, sample, "documents", "quality_verdicts")


def test_edge_case_rows_match_reference(spark, tmp_path):
    rng, fragments = random.Random(1), ["a ", "b ", "a\n", "#\t", "\n", "\r\n", "é "]
    texts = ["".join(rng.choices(fragments[: 2 + n % 6], k=n)) for n in range(120)]
    rows = with_edge_case_rows([CLEAN_TEXT, *texts])
    sources = rng.choices(["big", "big", "small", "", None], k=len(rows))
    data_dir = write(tmp_path, documents=table(rows, source=sources, kept=sources))
    result_df = quality_verdicts(spark, data_dir)
    assert_equals_definition(result_df, data_dir, "documents", "quality_verdicts")


def test_overlapping_ngrams_count_each_word_once_and_threshold_is_inclusive(spark):
    texts = [
        "a a a a a a",
        f"v w x y z {CLEAN_TEXT} v w x y z",
        f"v w x y z {CLEAN_TEXT[8:]} v w x y z",
    ]
    evaluated_df = evaluate_documents(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(evaluated_df, "doc_id", "n_repeat_words", "kept") == [
        (0, 6, False),
        (1, 10, True),
        (2, 10, False),
    ]


def test_reordered_words_do_not_count_as_repeated_ngrams(spark):
    phrases = [" ".join(words) for words in product("ab", repeat=5)]
    pairs = list(product(phrases, repeat=2))
    metrics_df = compute_document_metrics(
        documents(spark, enumerate(map(" then ".join, pairs)))
    )
    expected = [
        (doc_id, 10 * (first == second)) for doc_id, (first, second) in enumerate(pairs)
    ]
    assert (
        collect_sorted_rows(metrics_df.select("row_key.doc_id", "n_repeat_words"))
        == expected
    )


def test_clean_documents_are_dropped_for_spam_host_but_kept_for_low_volume_host(spark):
    host_counts = {f"site{n}": (19, 1) for n in range(20)}
    host_counts |= {"spam": (6, 24), "new": (1, 2), None: (1, 9)}
    rows = [
        (host, text)
        for host, (n_good, n_bad) in host_counts.items()
        for text in [CLEAN_TEXT] * n_good + ["buy now"] * n_bad
    ]
    docs = documents(
        spark, enumerate(text for _, text in rows), source=[host for host, _ in rows]
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert dict(collect_sorted_rows(filtered_df.groupBy("source").count())) == {
        host: n_good for host, (n_good, _) in host_counts.items() if host != "spam"
    }


def test_prior_recovers_mean_and_dispersion_of_host_failure_rates(spark):
    rng = np.random.default_rng(0)
    n_docs = rng.integers(1, 60, 5000)
    n_failed = rng.binomial(n_docs, rng.beta(2, 8, len(n_docs)))
    counts = zip(n_docs.tolist(), n_failed.tolist(), strict=True)
    prior = fit_prior(create_local_df(spark, "n_docs bigint, n_failed bigint", counts))
    assert prior == pytest.approx((2 / 10, 1 / 11), rel=0.06)


def test_metrics_are_computed_without_python_udfs_or_shuffles(spark):
    metrics_df = compute_document_metrics(documents(spark, [(1, CLEAN_TEXT)]))
    plan = metrics_df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in ("Python", "Arrow", "Exchange") if node in plan]
