import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slipwatch.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_documents,
    plan_windows,
)
from slipwatch.llm.queries import packed_pieces, read_table
from tests.llm.corpus import documents, generate_words, with_edge_case_rows
from tests.support import collect_sorted_rows

HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(1, 4), max_size=5)


def check_sequence_sizes(pieces):
    """Assert that sequence IDs and piece offsets are contiguous, and return the sequence sizes."""
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == sizes[piece.sequence_id] and piece.length > 0
        sizes[piece.sequence_id] += piece.length
    assert list(sizes) == list(range(len(sizes)))
    return list(sizes.values())


@given(HISTOGRAMS, st.integers(0, 80))
@settings(deadline=None)
def test_subset_sum_solution_is_optimal(available, capacity):
    subset = solve_subset_sum(available, capacity)
    multiples = (
        range(0, length * count + 1, length) for length, count in available.items()
    )
    optimal_sum = max(
        total for total in map(sum, product(*multiples)) if total <= capacity
    )
    assert subset <= Counter(available) and sum(subset.elements()) == optimal_sum


@given(HISTOGRAMS, st.sampled_from([1, 10**12]))
@settings(deadline=None)
def test_plan_assigns_every_piece_exactly_once_at_any_scale(histogram, scale):
    histogram, assigned = {
        length: count * scale for length, count in histogram.items()
    }, Counter()
    for pattern, repeats in plan_windows(histogram, 40):
        assert sum(pattern.elements()) <= 40
        assigned.update({length: count * repeats for length, count in pattern.items()})
    assert assigned == histogram


def test_plan_beats_first_fit_decreasing():
    assert list(plan_windows({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 2, 2: 1}, 1),
    ]


def test_every_token_of_edge_case_rows_is_packed_once_regardless_of_partitioning(
    spark, encode
):
    rng = random.Random(0)
    rows = with_edge_case_rows(
        " ".join(generate_words(rng, rng.randint(1, 90))) for _ in range(150)
    )
    packed_df = pack_documents(
        documents(spark, rows), window=128, end_id=7, max_slack=2
    )
    pieces = packed_df.collect()
    assert all(126 <= size <= 128 for size in check_sequence_sizes(pieces)[:-1])
    assert Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), start=piece.start
        )
    ) == Counter(
        (doc_id, len(token_ids), *token)
        for doc_id, token_ids in ((doc_id, [*encode(text), 7]) for doc_id, text in rows)
        for token in enumerate(token_ids)
    )
    repacked_df = pack_documents(
        documents(spark, rows[::-1]).repartition(5), None, 128, 7, 2
    )
    first, second = (
        collect_sorted_rows(assemble_sequences(df, 128), "ids")
        for df in (packed_df, repacked_df)
    )
    assert first == second


@pytest.mark.parametrize(("max_slack", "sizes"), [(0, [10, 10, 10]), (10, [6] * 5)])
def test_remainders_are_split_only_when_padding_would_exceed_max_slack(
    spark, encode, max_slack, sizes
):
    docs = documents(spark, enumerate(["a b c d e"] * 5))
    packed_df = pack_documents(docs, window=10, max_slack=max_slack)
    assert check_sequence_sizes(packed_df.collect()) == sizes

    sequences = collect_sorted_rows(
        assemble_sequences(packed_df, window=10, pad_id=9), "sequence_id", "ids"
    )
    token_ids = np.frombuffer(
        b"".join(token_ids for _, token_ids in sequences), "<u4"
    ).tolist()
    assert token_ids == [*encode("a b c d e"), 0, *[9] * (10 - sizes[0])] * 5


def test_sample_has_correct_checksums_and_minimal_padding(spark, sample, encode):
    rows = collect_sorted_rows(read_table(spark, sample), "doc_id", "text")
    tokens_by_doc = {
        doc_id: np.array([*encode(text), 0], "<u4") for doc_id, text in rows
    }
    pieces = packed_pieces(spark, sample).orderBy("start").collect()
    packed_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (start, doc_tokens) == (
            packed_counts[doc_id],
            len(tokens_by_doc[doc_id]),
        )
        assert checksum == zlib.crc32(tokens_by_doc[doc_id][start : start + length])
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    sizes = check_sequence_sizes(pieces)
    assert max(sizes) == 1024 and sum(sizes) > 0.995 * 1024 * len(sizes)
