"""Detect benchmark contamination in documents, including reordered passages.

An item has leaked into a document if greedy string tiling covers enough of the item with word
sequences from the document. Every tile starts with a *seed*, a shared minimum-length n-gram:

1. Scan the corpus once, keeping words in n-grams that pass a Bloom filter of the items' seeds. No
   other words can be part of a tile, so these excerpts can replace the full text.
2. Join excerpts to items on their seeds, which also gives an upper bound on each pair's coverage.
3. Run tiling on the candidate pairs that could reach the threshold.

Words are lowercased alphanumeric sequences, so punctuation and whitespace are ignored.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from slipwatch.llm.arrays import to_list_array
from slipwatch.llm.batches import (
    ROW_KEY,
    Columns,
    map_partitions,
    map_slices,
    row_key,
    sanitized_text,
)
from slipwatch.llm.joins import BloomFilter, Salting, drop_rejected_rows
from slipwatch.llm.texts import Words, folded_words, window_hashes
from slipwatch.llm.tiling import greedy_tiles
from slipwatch.sources.scratch import stage_result

# The seed Bloom filter uses one machine word per seed, capped at 128 MB.
_MAX_FILTER_BITS = 24

_TILES_SCHEMA = "tiles array<struct<item_start: int, doc_start: int, length: int>>"


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_tile: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Return one row per document and leaked item, with the item's ``coverage`` and ``tiles``.

    Both inputs are deduplicated by id and text, and null ids are preserved. Items and documents
    with fewer than ``min_tile`` words, including null texts, produce no tiles.

    Args:
        benchmark: DataFrame of any size with ``item_id`` and ``text`` columns.
        min_tile: Minimum tile length in words.
        min_coverage: Minimum fraction of an item's words that its tiles must cover.
    """
    if min_tile < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "tiles need a word at least, and coverage is above 0 and at most 1"
        )
    items = stage_result(
        _prepare_benchmark_items(benchmark, min_tile, min_coverage), "items"
    )
    excerpts = stage_result(
        _extract_candidate_excerpts(docs, items, min_tile), "excerpts"
    )
    pairs = stage_result(_candidates(excerpts, items, min_tile), "leak-candidates")
    with_excerpts = pairs.join(excerpts.drop("seeds"), "row_key")
    item_words = items.selectExpr("item", "item_id", "needed", "words AS item_words")
    joined = Salting.measure(pairs, "item").join(
        with_excerpts, item_words, by="row_key"
    )

    def compute_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            rows = zip(
                batch["item_words"], batch["words"], batch["positions"], strict=True
            )
            tiles = [
                greedy_tiles(*(x.values.to_numpy() for x in row), min_tile)
                for row in rows
            ]
            word_counts = batch["item_words"].value_lengths()
            yield batch["row_key"], batch["item_id"], batch[
                "needed"
            ], word_counts, tiles

    id_type = dict(items.dtypes)["item_id"]
    ddl = f"{ROW_KEY}, item_id {id_type}, needed int, n_words int, {_TILES_SCHEMA}"
    covered_expr = "aggregate(tiles.length, 0, (total, more) -> total + more)"
    leaks = map_partitions(joined, compute_tiles, ddl).filter(
        f"{covered_expr} >= needed"
    )
    return leaks.selectExpr(
        "row_key.doc_id",
        "item_id",
        f"{covered_expr} / n_words AS coverage",
        "tiles",
        "row_key",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_tile: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Return a ``contaminated`` flag and the number of leaked items for each input row.

    ``item_id``, ``coverage`` and ``n_tiles`` describe the item with the highest coverage, with ties
    broken by lowest id. Uncontaminated documents get a null item id and zero for each metric.
    """
    best_expr = (
        "min(struct(-coverage, item_id, coverage, size(tiles) AS n_tiles)) AS best"
    )
    leaks = find_leaks(docs, benchmark, min_tile, min_coverage)
    leak_stats = leaks.groupBy("row_key").agg(
        count("*").alias("n_items"), expr(best_expr)
    )
    return (
        docs.select(row_key())
        .join(leak_stats, "row_key", "left")
        .selectExpr(
            "row_key.doc_id",
            "best IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "best.item_id",
            "coalesce(best.coverage, 0) AS coverage",
            "coalesce(best.n_tiles, 0) AS n_tiles",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_tile: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Drop rows that contain a leaked benchmark item, preserving all columns."""
    return drop_rejected_rows(docs, find_leaks(docs, benchmark, min_tile, min_coverage))


def _filter_starts_within_text(
    words: Words, starts: np.ndarray, length: int
) -> np.ndarray:
    text_ends = words.bounds[np.searchsorted(words.bounds, starts, side="right")]
    return starts[starts + length <= text_ends]


def _prepare_benchmark_items(
    benchmark: DataFrame, min_tile: int, min_coverage: float
) -> DataFrame:
    """Compute each item's word hashes, seeds and coverage threshold in words (``needed``)."""

    def tokenize(batch: pa.RecordBatch) -> Columns:
        words = folded_words(batch["text"])
        seeds = window_hashes(words.hashes, min_tile)
        starts = _filter_starts_within_text(words, np.arange(len(seeds)), min_tile)
        seed_lists = to_list_array(seeds[starts], np.searchsorted(starts, words.bounds))
        return batch["item_id"], to_list_array(words.hashes, words.bounds), seed_lists

    texts = benchmark.select("item_id", sanitized_text()).distinct()
    ddl = f"item_id {texts.dtypes[0][1]}, words array<bigint>, seeds array<bigint>"
    return (
        map_slices(texts, tokenize, ddl)
        .filter("size(seeds) > 0")
        .withColumn("needed", expr(f"int(ceil(size(words) * {min_coverage}BD))"))
        .withColumn("item", monotonically_increasing_id())
    )


def _extract_candidate_excerpts(
    docs: DataFrame, items: DataFrame, min_tile: int
) -> DataFrame:
    """Extract each document's seeds that pass the Bloom filter, and the words they cover."""
    (n_seeds,) = items.selectExpr("coalesce(sum(size(seeds)), 1)").first()
    bloom = BloomFilter(min(n_seeds.bit_length() + 1, _MAX_FILTER_BITS))
    bitset = bloom.to_array(items.selectExpr("explode(seeds) AS seed"), "seed")
    bitset_bc = docs.sparkSession.sparkContext.broadcast(bitset)

    def extract_excerpts(batch: pa.RecordBatch) -> Columns:
        words = folded_words(batch["text"])
        seeds = window_hashes(words.hashes, min_tile)
        starts = _filter_starts_within_text(
            words, bloom.probe(bitset_bc.value, seeds), min_tile
        )
        covered = np.unique(starts[:, None] + np.arange(min_tile))
        offsets = np.searchsorted(covered, words.bounds)
        return (
            batch["row_key"],
            to_list_array(seeds[starts], np.searchsorted(starts, words.bounds)),
            to_list_array(words.hashes[covered], offsets),
            to_list_array(
                covered - np.repeat(words.bounds[:-1], np.diff(offsets)), offsets
            ),
        )

    ddl = f"{ROW_KEY}, seeds array<bigint>, words array<bigint>, positions array<int>"
    excerpts = map_slices(
        docs.select(row_key(), sanitized_text()), extract_excerpts, ddl
    )
    return excerpts.filter("size(seeds) > 0").distinct()


def _candidates(excerpts: DataFrame, items: DataFrame, min_tile: int) -> DataFrame:
    """Return the document-item pairs whose shared seeds could reach the coverage threshold."""
    doc_seeds = excerpts.selectExpr("row_key", "explode(array_distinct(seeds)) AS seed")
    salting = Salting.measure(doc_seeds, "seed")
    seed_matches = salting.join(
        doc_seeds, _select_join_seeds(items, min_tile), by="row_key"
    )
    match_counts = seed_matches.groupBy("row_key", "item", "missing").count()
    return match_counts.filter(f"count * {min_tile} >= missing").select(
        "row_key", "item"
    )


def _select_join_seeds(items: DataFrame, min_tile: int) -> DataFrame:
    """Select the seeds to use as join keys for each item.

    A phrase common to many items would pair all of them with every document that contains it. To
    limit this fan-out, each item's most frequent seeds are pruned, provided they cannot reach the
    coverage threshold on their own, so no leaks are missed. ``missing`` is the number of words
    still to be covered if all pruned seeds match.
    """
    seeds = items.selectExpr("item", "needed", "posexplode(seeds) AS (at, seed)")
    counts = stage_result(
        seeds.groupBy("seed").agg(count("*").alias("uses")), "seed-counts"
    )
    seeds_with_counts = Salting.from_counts(counts, "seed", "uses").join(
        seeds, counts, by="item"
    )
    sorted_seeds = sort_array(collect_list(struct("at", "seed", "uses")))
    seed_freqs_expr = ", ".join(
        f"get(seeds, word - {offset}).uses" for offset in range(min_tile)
    )
    positions_expr = f"sequence(0, size(seeds) + {min_tile - 2})"
    word_freqs_expr = (
        f"transform({positions_expr}, word -> greatest(0, {seed_freqs_expr}))"
    )
    return (
        seeds_with_counts.groupBy("item", "needed")
        .agg(sorted_seeds.alias("seeds"))
        .withColumn("word_uses", sort_array(expr(word_freqs_expr), asc=False))
        .withColumn("most_uses", expr("word_uses[needed - 1]"))
        .selectExpr(
            "item",
            "needed - array_position(word_uses, most_uses) + 1 AS missing",
            "filter(seeds, s -> s.uses <= most_uses).seed AS telling",
        )
        .selectExpr("item", "missing", "explode(telling) AS seed")
    )
