"""Tests that vectorised word splitting and tokenization match per-text reference results."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slipwatch.llm import encoding
from slipwatch.llm.batches import map_partitions, iter_slices
from slipwatch.llm.texts import Texts, blank_separated_words, folded_words
from tests.llm.corpus import EDGE_CASE_TEXTS

TEXT_FRAGMENTS = [
    *"aZé東ж1.,!'<| \n\t\r\x0b\x1c\x85\xa0 ́🙂\x00",
    "'re",
    "<|endoftext|>",
    "abcdefgh",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=5
)


def group_words_by_text(words):
    return [
        words.strings(np.arange(*bounds)).to_pylist()
        for bounds in pairwise(words.bounds)
    ]


@given(TEXTS)
@settings(deadline=None)
def test_word_splitting_matches_regex_reference(texts):
    column = pa.array(texts, pa.string())
    lowercased = [(text or "").lower() for text in texts]
    for split, pattern in (
        (blank_separated_words, r"[^ \t-\r]+"),
        (folded_words, r"[\pL\pM\pN]+"),
    ):
        assert group_words_by_text(split(column)) == [
            regex.findall(pattern, text) for text in lowercased
        ]


def test_word_hashes_are_consistent_and_do_not_collide():
    words = [
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(30)
        for suffix_len in range(30)
    ]
    words += ["b\0", "b\0\0", "12345678abcdefgh87654321", "1234567887654321abcdefgh"]
    hashes = blank_separated_words(
        pa.array([" ".join(words), "\n".join(words)])
    ).hashes.tolist()
    assert hashes[: len(words)] == hashes[len(words) :]
    assert len(set(hashes)) == len(words)


def test_slices_are_bounded_and_do_not_split_texts():
    texts = pa.array(["abcd", None, "ef", "g" * 50, "", "hi"])
    assert [(part.start, part.stop) for part in iter_slices(texts, 5)] == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]
    assert not list(iter_slices(texts[:0]))


@pytest.mark.parametrize(("setting", "most_rows"), [(None, 4), ("7m", 7)])
def test_arrow_batches_are_small_unless_overridden_by_session_config(
    spark, setting, most_rows
):
    session = spark.newSession()
    if setting:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", setting)
    texts_df = session.range(20, numPartitions=1).selectExpr(
        f"repeat('a', {1 << 20}) || id AS text"
    )
    batch_sizes_df = map_partitions(
        texts_df, lambda batches: ([[len(batch)]] for batch in batches), "rows int"
    )
    assert max(row.rows for row in batch_sizes_df.collect()) == most_rows


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def assert_encodes(request, tokenizer_dir):
    tokenizer_json = (tokenizer_dir / request.param).read_text(encoding="utf-8")
    encoder = encoding.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    def assert_matches_tokenizer(texts):
        encoded = encoder.encode(Texts(pa.array(texts, pa.string())))
        assert [
            encoded.ids[start:end].tolist() for start, end in pairwise(encoded.bounds)
        ] == [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]

    return assert_matches_tokenizer


@given(TEXTS)
@settings(deadline=None, max_examples=300)
def test_chunked_encoding_matches_tokenizer(assert_encodes, texts):
    assert_encodes(texts)


def test_cache_eviction_does_not_change_token_ids(assert_encodes, monkeypatch):
    monkeypatch.setattr(encoding, "_CACHE_BYTES", 0)
    assert_encodes(EDGE_CASE_TEXTS)
    assert_encodes(EDGE_CASE_TEXTS)
