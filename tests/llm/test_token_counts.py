import random
import re

import numpy as np

from slipwatch.llm import token_counts as module
from slipwatch.llm.queries import CLEANUP_REPLACEMENTS, edited_token_counts, read_table
from slipwatch.llm.token_counts import apply_edits, index_tokens
from slipwatch.sources.literals import create_local_df
from slipwatch.sources.scratch import stage_result
from tests.llm.corpus import documents, generate_words, with_edge_case_rows
from tests.support import assert_same_rows, collect_sorted_rows

EDITS_DDL = "doc_id bigint, start bigint, end bigint, replacement string"
TEXT_FRAGMENTS = [
    "the",
    "re",
    "'",
    "é",
    "🙂",
    "7",
    ".",
    ",",
    " ",
    " ",
    " ",
    "\n",
    "\xa0",
    "<|endoftext|>",
]


def test_incremental_counts_match_full_encoding_after_repeated_edits(spark, encode):
    rng = random.Random(0)

    def random_text(max_fragments):
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))

    texts = [random_text(rng.choice([0, 5, 900])) for _ in range(120)]
    index = index_tokens(documents(spark, enumerate(texts)))
    for _ in range(4):
        edits = []
        for doc_id, text in enumerate(texts):
            end = len(text) - rng.choice([0, 0, 30])
            while end >= 0:
                start = max(0, end - rng.choice([0, 0, 1, 1, 3, 3, 9, 300]))
                edits.append(
                    (
                        doc_id,
                        start,
                        end,
                        random_text(rng.choice([0, 1, 1, 2, 2, 3, 3, 400])),
                    )
                )
                text = text[:start] + edits[-1][-1] + text[end:]
                end = start - rng.choice([1, 2, 20, 150, 600])
            texts[doc_id] = text
        index = stage_result(
            apply_edits(index, create_local_df(spark, EDITS_DDL, edits)), "index"
        )
        expected = [
            (doc_id, text, len(encode(text))) for doc_id, text in enumerate(texts)
        ]
        assert collect_sorted_rows(index, "doc_id", "text", "n_tokens") == expected

    for text, char_sums, token_sums in collect_sorted_rows(
        index, "text", "char_sums", "token_sums"
    ):
        sums = np.array([char_sums, token_sums])
        assert char_sums[1] == len(text)
        assert (sums[:, 1 : len(char_sums) // 2] == sums[:, 2::2] + sums[:, 3::2]).all()


def test_small_edit_to_long_document_avoids_full_reencoding(spark, encode):
    text = " ".join(generate_words(random.Random(1), 20_000))
    index = index_tokens(documents(spark, [(1, text)]))
    (row,) = apply_edits(
        index, create_local_df(spark, EDITS_DDL, [(1, 5000, 5003, " new ")])
    ).collect()
    assert (row.tokens_before, row.n_tokens) == (
        len(encode(text)),
        len(encode(row.text)),
    )
    assert 5 < row.reencoded < 300


def test_handles_edge_case_rows_and_edits(spark, encode):
    rows = with_edge_case_rows(["0123456789", "kept"])
    applied = [(0, 1, 4, "b"), (0, 4, 4, "c"), (0, 8, 9, None), (2, 0, 0, "was null")]
    duplicate_or_overlapping = [
        (0, 1, 4, "b"),
        (0, 1, 4, "a"),
        (0, 1, 2, "z"),
        (0, 3, 6, "z"),
    ]
    invalid = [
        (0, -1, 0, "z"),
        (0, 7, 6, "z"),
        (0, 9, 11, "z"),
        (0, None, 1, ""),
        (None, 0, 1, ""),
    ]
    edits_df = create_local_df(
        spark, EDITS_DDL, applied + duplicate_or_overlapping + invalid
    )
    edited_df = apply_edits(index_tokens(documents(spark, rows)), edits_df)

    expected_changes = {0: ("0bc45679", 3), 2: ("was null", 1)}
    expected = [
        (doc_id, *expected_changes.get(doc_id, (text or "", 0)))
        for doc_id, text in rows
    ]
    assert_same_rows(
        collect_sorted_rows(edited_df, "doc_id", "text", "n_edits", "n_tokens"),
        [(*row, len(encode(row[1]))) for row in expected],
    )


def test_out_of_bounds_edits_are_not_aggregated_and_do_not_suppress_valid_edits(
    spark, monkeypatch
):
    def edit_spy(index, *args, original_edit=module._edit):
        edit_counts.extend(collect_sorted_rows(index.selectExpr("size(edits)")))
        return original_edit(index, *args)

    edit_counts = []
    index = index_tokens(documents(spark, [(1, "0123456789")]))
    monkeypatch.setattr(module, "_edit", edit_spy)
    out_of_bounds_df = spark.range(50_000).selectExpr("1L", "id", "id + 11", "'z'")
    edited_df = apply_edits(
        index,
        create_local_df(spark, EDITS_DDL, [(1, 8, 10, "!")]).union(out_of_bounds_df),
    )
    assert collect_sorted_rows(edited_df, "text", "n_edits") == [("01234567!", 1)]
    assert edit_counts == [(1,)]


def test_counts_sample_tokens_before_and_after_cleanup(spark, sample, encode):
    def clean_text(text):
        for pattern, replacement in CLEANUP_REPLACEMENTS.items():
            text = re.sub(pattern, replacement, text)
        return text

    texts = collect_sorted_rows(read_table(spark, sample), "doc_id", "text")
    expected = [
        (doc_id, len(encode(text)), len(encode(clean_text(text))))
        for doc_id, text in texts
    ]
    assert [
        row[:3] for row in collect_sorted_rows(edited_token_counts(spark, sample))
    ] == expected
    assert any(before != after for _, before, after in expected)


def test_cleanup_uses_one_python_worker_per_task(spark, tmp_path, encode):
    text = "Voilà.\n\nSchön!!!\n Déjà, 1234567890"
    documents(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    counts_df = edited_token_counts(spark, str(tmp_path))
    assert (
        counts_df._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow")
        == 1
    )
    expected = (len(encode(text)), len(encode("Voilà.\n\nSchön!\n Déjà, [NUMBER]")))
    assert collect_sorted_rows(counts_df, "n_tokens", "n_tokens_edited") == [expected]
