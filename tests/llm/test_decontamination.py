import random

import numpy as np
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from slipwatch.llm import decontamination
from slipwatch.llm.arrays import mix64
from slipwatch.llm.decontamination import find_leaks, flag_contaminated
from slipwatch.llm.queries import benchmark_leaks, read_table
from slipwatch.llm.tiling import greedy_tiles
from slipwatch.sources.literals import create_local_df
from slipwatch.sources.scratch import stage_result
from tests.llm.corpus import documents, generate_words, with_edge_case_rows
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force_tiles(item, doc, min_length):
    item, doc, tiles = [*item, "item ends"], [*doc, "document ends"], []

    def match_length(i, j):
        return next(n for n in range(len(item)) if item[i + n] != doc[j + n])

    while True:
        starts = ((i, j) for i in range(len(item)) for j in range(len(doc)))
        i, j = max(starts, key=lambda start: match_length(*start))
        if (length := match_length(i, j)) < min_length:
            return tiles
        item[i : i + length], doc[j : j + length] = ["marked"] * length, [
            "taken"
        ] * length
        tiles.append((i, j, length))


def make_benchmark_df(spark, rows):
    return create_local_df(spark, "item_id string, text string", rows).selectExpr(
        "*", "1 AS doc_id"
    )


@given(*[st.lists(st.integers(1, 3), max_size=25)] * 2, st.integers(1, 4))
@settings(deadline=None, max_examples=200)
def test_greedy_tiles_match_brute_force(item, doc, min_length):
    hashes = [mix64(np.array(words, np.uint64)) for words in (item, doc)]
    tiles = greedy_tiles(*hashes, np.arange(len(doc)), min_length)
    assert tiles == brute_force_tiles(item, doc, min_length)


def test_leaks_match_brute_force_over_all_pairs(spark):
    rng = random.Random(0)
    items = [rng.choices("abc", k=rng.randint(2, 16)) for _ in range(25)]
    texts = [rng.choices("aabbccd", k=rng.randint(0, 40)) for _ in range(40)]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark = make_benchmark_df(
        spark, [(str(n), " ".join(item)) for n, item in enumerate(items)]
    )
    actual = find_leaks(docs, benchmark).select("doc_id", "item_id", "tiles").collect()
    expected = {
        (doc_id, str(item_id)): tiles
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for tiles in [brute_force_tiles(item, text, 4)]
        if 2 * sum(length for *_, length in tiles) >= len(item)
    }
    assert {(doc_id, item_id): tiles for doc_id, item_id, tiles in actual} == expected
    assert 50 < len(actual) == len(expected) < 500


def test_flags_reordered_and_reformatted_items_but_not_short_quotes(spark):
    rng = random.Random(1)
    item = generate_words(rng, 40)
    reordered = [
        *item[30:],
        "so",
        *item[10:20],
        *generate_words(rng, 500),
        *item[:10],
        "or",
        *item[20:30],
    ]
    texts = [
        reordered,
        item[:19],
        item[:20],
        generate_words(rng, 50_000) + item,
        rng.sample(item, 40),
    ]
    rows = with_edge_case_rows([*map(" ".join, texts), ",\n".join(item).upper()])
    items = [(item_id, " ".join(item)) for item_id in ("b", "a", "a")] + [
        (None, None),
        ("short", "one"),
    ]
    flagged = flag_contaminated(documents(spark, rows), make_benchmark_df(spark, items))

    leaks = {
        rows[0][1]: (1.0, 4),
        rows[2][1]: (0.5, 1),
        rows[3][1]: (1.0, 1),
        rows[5][1]: (1.0, 1),
    }
    expected = [
        (
            (doc_id, True, 2, "a", *leaks[text])
            if text in leaks
            else (doc_id, False, 0, None, 0.0, 0)
        )
        for doc_id, text in rows
    ]
    assert_same_rows(collect_sorted_rows(flagged), expected)


def test_common_phrase_does_not_generate_candidate_pairs(spark, monkeypatch):
    rng = random.Random(2)
    phrase = "which of the following statements is true".split()
    staged = {}
    items = [" ".join(phrase + generate_words(rng, 12)) for _ in range(300)]
    texts = [items[7]] + [
        " ".join(phrase + generate_words(rng, 12, "qrstu")) for _ in range(300)
    ]

    def spy_stage_result(df, purpose):
        return staged.setdefault(purpose, stage_result(df, purpose))

    monkeypatch.setattr(decontamination, "stage_result", spy_stage_result)
    benchmark = make_benchmark_df(
        spark, [(str(n), item) for n, item in enumerate(items)]
    )
    leaks = find_leaks(documents(spark, enumerate(texts)), benchmark)
    assert collect_sorted_rows(leaks, "doc_id", "item_id") == [(0, "7")]
    assert staged["leak-candidates"].count() == 1


def test_empty_benchmark_flags_nothing(spark):
    flagged = flag_contaminated(
        documents(spark, [(1, "a b c d e")]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(flagged) == [(1, False, 0, None, 0.0, 0)]


def test_sample_leaks_match_substring_search(spark, sample):
    def read_normalized_texts(table_name, id_col):
        rows = collect_sorted_rows(
            read_table(spark, sample, table_name), id_col, "text"
        )
        return {
            row_id: " ".join(regex.findall(r"[\pL\pN]+", text.lower()))
            for row_id, text in rows
        }

    docs = read_normalized_texts("documents", "doc_id")
    items = read_normalized_texts("benchmark", "item_id").values()
    expected = [
        (doc_id,)
        for doc_id, text in docs.items()
        if any(item in text for item in items)
    ]
    assert (
        collect_sorted_rows(
            benchmark_leaks(spark, sample).filter("contaminated"), "doc_id"
        )
        == expected
        != []
    )
