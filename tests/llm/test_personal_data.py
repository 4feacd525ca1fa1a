"""Tests for the semi-Markov model and PII scan. All names, numbers and addresses are fictitious."""

import hashlib
import random
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from slipwatch.llm.personal_data import find_personal_data, fit_tagger
from slipwatch.llm.personal_examples import generate_synthetic_examples
from slipwatch.llm.queries import personal_data_spans, read_table
from slipwatch.llm.semi_markov import Lattice
from tests.llm.corpus import (
    documents,
    generate_words,
    table,
    with_edge_case_rows,
    write,
)
from tests.support import assert_same_rows, collect_sorted_rows


def extract_digits(text):
    return re.sub("[^0-9]", "", text)


def passes_luhn(number):
    weighted = (str(int(digit) * (1 + i % 2)) for i, digit in enumerate(number[::-1]))
    return sum(map(int, "".join(weighted))) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda m: 12 <= len(extract_digits(m)) <= 19 and passes_luhn(extract_digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(extract_digits(m)) <= 15),
}


def enumerate_segmentations(candidates, n_types, position, end):
    """Return every segmentation as ``(candidate, label)`` pairs. Non-entity tokens have no candidate."""
    if position == end:
        return [[]]
    steps = [(None, n_types, position + 1)] + [
        (index, label, stop)
        for index, (start, stop) in enumerate(candidates)
        for label in range(n_types)
        if start == position
    ]
    return [
        [(index, label), *rest]
        for index, label, stop in steps
        for rest in enumerate_segmentations(candidates, n_types, stop, end)
    ]


@pytest.fixture(scope="module")
def tagger(spark, sample):
    return fit_tagger(read_table(spark, sample))


@pytest.mark.parametrize("seed", range(20))
def test_dynamic_programming_matches_brute_force_enumeration(seed):
    rng = np.random.default_rng(seed)
    starts = np.sort(rng.integers(0, 10, 7))
    ends = starts + rng.integers(1, 4, 7)
    scores = rng.normal(size=(7, 2))
    transitions = rng.normal(size=(3, 3))
    transitions[2, 2] = 0

    paths = enumerate_segmentations(list(zip(starts, ends, strict=True)), 2, 0, 14)
    span_counts = np.zeros((len(paths), 7, 2))
    transition_counts = np.zeros((len(paths), 3, 3))
    for i, path in enumerate(paths):
        for (_, prev_label), (candidate, label) in pairwise([(None, 2), *path]):
            transition_counts[i, prev_label, label] += 1
            if candidate is not None:
                span_counts[i, candidate, label] = 1
    path_weights = np.exp(
        (span_counts * scores).sum(axis=(1, 2))
        + (transition_counts * transitions).sum(axis=(1, 2))
    )

    lattice = Lattice(starts, ends)
    np.testing.assert_equal(
        lattice.best(scores, transitions),
        np.nonzero(span_counts[path_weights.argmax()]),
    )
    span_means, transition_means = lattice.expectations(scores, transitions)
    assert span_means == pytest.approx(np.average(span_counts, 0, path_weights))
    assert transition_means.ravel()[:-1] == pytest.approx(
        np.average(transition_counts, 0, path_weights).ravel()[:-1]
    )


def test_tagger_predicts_exact_boundaries_and_types_of_held_out_entities(tagger):
    rng = random.Random(1)
    lines = [" ".join(generate_words(rng, 12)).capitalize() + "." for _ in range(500)]
    texts, expected = zip(
        *generate_synthetic_examples(lines, 1000, seed=99), strict=True
    )
    exact_matches = [
        a == b for a, b in zip(tagger.tag(pa.array(texts)), expected, strict=True)
    ]
    assert np.mean(exact_matches) > 0.97


def test_model_finds_entities_missed_by_regexes_and_ignores_other_numbers(
    spark, tagger
):
    text = (
        "Née 🙂 on 2021-06-01, Dr. Ada Madeup of 12 Nowhere Street paid 1,250.00 in version "
        "3.2.10 with 4000 0000 0000 0001 so call (555) 010-0199 or ada [at] example [dot] org or "
        "ada@example.org and read the Open Source Notes"
    )
    (row,) = find_personal_data(documents(spark, [(1, text)]), tagger).collect()
    assert [
        (kind, text[start:end], learned) for kind, start, end, learned in row.spans
    ] == [
        ("name", "Ada Madeup", True),
        ("address", "12 Nowhere Street", True),
        ("card", "4000 0000 0000 0001", True),
        ("phone", "(555) 010-0199", True),
        ("email", "ada [at] example [dot] org", True),
        ("email", "ada@example.org", False),
    ]


def test_unseen_documents_without_consecutive_digits_or_at_signs_have_no_spans(
    spark, large_sample, tagger
):
    clean_df = read_table(spark, large_sample).filter("text NOT RLIKE '[0-9][0-9]|@'")
    assert (
        collect_sorted_rows(
            find_personal_data(clean_df, tagger).filter("size(spans) > 0"), "doc_id"
        )
        == []
    )


def test_report_matches_regex_reference_on_fuzzed_and_edge_case_texts(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "1.2.",
        "0255.",
        "256",
        "0000",
        "+4 9",
        "000000",
        *"_.@ -(é\n7٣",
    ]
    texts = ["a@b.c_d@e.f", "0" * 3000 + ".1.2.3", "7 " * 3000, "4111 1111 1111 1111 1"]
    rows = with_edge_case_rows(
        texts + ["".join(rng.choices(fragments, k=400)) for _ in range(60)]
    )

    def build_reference_report(text):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, is_valid)) in enumerate(
                REFERENCE_RULES.items()
            )
            for match in re.finditer(
                pattern, text if re.search("[0-9@]", text or "") else ""
            )
            if is_valid(match[0])
        )
        digest = hashlib.sha256(
            ",".join(span[2] for span in spans).encode()
        ).hexdigest()
        counts = (
            sum(span[1] == rule_index for span in spans) for rule_index in range(4)
        )
        return *counts, digest, {span[2] for span in spans}

    expected = [(doc_id, *build_reference_report(text)) for doc_id, text in rows]
    data_dir = write(
        tmp_path, documents=table(rows, spans=[1] * len(rows), line=[1] * len(rows))
    )
    actual = collect_sorted_rows(personal_data_spans(spark, data_dir))
    assert_same_rows([row[:-1] for row in actual], [row[:-1] for row in expected])
    regex_spans = {digest: spans for *_, digest, spans in expected}
    assert all(
        regex_spans[digest] <= set(spans.split(",")) for *_, digest, spans in actual
    )
    assert all(sum(row[column] for row in expected) > 10 for column in (1, 2, 3, 4))
