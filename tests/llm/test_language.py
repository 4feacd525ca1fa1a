import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from slipwatch.llm.language import fit_languages, identify_languages
from slipwatch.llm.queries import predicted_languages, read_table
from tests.llm.corpus import (
    documents,
    generate_words,
    table,
    with_edge_case_rows,
    write,
)
from tests.support import assert_same_rows, collect_sorted_rows

ALPHABETS = {"aa": "abcdé", "bb": "cdéfg", "cc": "aéж東h"}


def features(word, ngram_size):
    padded = f" {word} " if ngram_size > 1 else word
    ngrams = [padded[i : i + ngram_size] for i in range(len(padded) - ngram_size + 1)]
    return ngrams if ngram_size else [word]


def word_scores(word, counts):
    for ngram_size in (0, 5, 4, 3, 2, 1):
        counters = [counts[language, ngram_size] for language in ALPHABETS]
        if known := [
            f for f in features(word, ngram_size) if any(f in c for c in counters)
        ]:
            return [
                np.mean([math.log(c[f] / c.total() or 2e-7) for f in known])
                for c in counters
            ]
    return [0.0] * len(ALPHABETS)


@pytest.fixture(scope="module")
def training():
    rng = random.Random(0)
    return [
        (lang, " ".join(generate_words(rng, 60, ALPHABETS[lang])))
        for lang in [*ALPHABETS] * 5
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    labels, texts = zip(
        *training, (None, "unlabelled words"), ("aa", None), strict=True
    )
    return fit_languages(documents(spark, enumerate(texts), lang=labels))


def test_scores_equal_backing_off_word_by_word(model, training):
    rng = random.Random(1)
    counts = defaultdict(Counter)
    for language, text in training:
        for word in text.split():
            for ngram_size in range(6):
                counts[language, ngram_size].update(features(word, ngram_size))
    texts = [
        generate_words(rng, 4, alphabet)
        for alphabet in [*ALPHABETS.values(), "ahfxyz"] * 25
    ]
    languages, scores = model.predict(
        pa.array([", ".join(words).upper() for words in texts])
    )
    for words, language, score in zip(
        texts, languages.to_pylist(), scores, strict=True
    ):
        likelihoods = np.exp(
            np.mean([word_scores(word, counts) for word in words], axis=0)
        )
        assert likelihoods[list(ALPHABETS).index(language)] == pytest.approx(
            likelihoods.max()
        )
        assert score == pytest.approx(likelihoods.max() / likelihoods.sum())


def test_texts_without_letters_are_undetermined_and_unknown_scripts_tie(spark, model):
    rows = with_edge_case_rows(["ωψ", "́ ½"])
    predictions_df = identify_languages(documents(spark, rows), model)
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    for predicate in ("lang_pred = 'und'", "score = 0"):
        assert_same_rows(
            collect_sorted_rows(predictions_df.selectExpr("doc_id", predicate)),
            expected,
        )
    assert (
        collect_sorted_rows(predictions_df.filter("doc_id = 0"))
        == [(0, "aa", 1 / 3)] * 2
    )


def test_max_entries_is_enforced_and_model_without_labels_predicts_undetermined(spark):
    docs_df = documents(spark, [(1, "some words")], source=["site"])
    assert collect_sorted_rows(identify_languages(docs_df, fit_languages(docs_df))) == [
        (1, "und", 0.0)
    ]
    with pytest.raises(ValueError, match="raise min_frequency"):
        fit_languages(docs_df, "source", max_entries=10)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_mask = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(40)]
    texts = [
        "hidden words" if is_held_out else "open words" for is_held_out in held_out_mask
    ]
    data_dir = write(tmp_path, documents=table(enumerate(texts), lang=texts))
    assert collect_sorted_rows(predicted_languages(spark, data_dir).drop("score")) == [
        (doc_id, is_held_out, "open words")
        for doc_id, is_held_out in enumerate(held_out_mask)
    ]


def test_predicts_language_of_held_out_sample_documents(spark, sample):
    evaluation_df = predicted_languages(spark, sample).join(
        read_table(spark, sample), "doc_id"
    )
    (accuracy,) = (
        evaluation_df.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()
    )
    assert accuracy > 0.97


@pytest.mark.parametrize("min_frequency", [0.005, 1.0])
def test_scores_are_independent_of_min_frequency(spark, training, min_frequency):
    labels, texts = zip(*training, strict=True)
    docs_df = documents(spark, enumerate(texts), lang=labels)
    model = fit_languages(docs_df, min_frequency=min_frequency)
    test_scores_equal_backing_off_word_by_word(model, training)


def test_singleton_word_in_large_corpus_contributes_to_language_score(spark):
    texts = ["a " * 100_000] * 60 + ["seldom both", "seldoms both"]
    model = fit_languages(
        documents(spark, enumerate(texts), lang=["large"] * 61 + ["small"])
    )
    languages, scores = model.predict(pa.array(["seldom seldom", "both"]))
    assert languages.to_pylist() == ["large", "small"]
    assert scores / (1 - scores) == pytest.approx([10, 6_000_002 / 2])
