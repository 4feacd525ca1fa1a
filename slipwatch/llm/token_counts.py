"""Incremental token counts that stay up to date under edits without re-encoding whole documents.

An *index* stores each document's text and a segment tree. Its leaves are short runs of pre-tokens,
and every node stores the character and token counts of its subtree. Whether a position is a valid
leaf boundary depends only on the two adjacent characters. An edit therefore affects only the leaves
that contain it or the character on either side; those are re-encoded and their ancestors updated.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, sort_array

from slipwatch.llm.arrays import sizes_to_offsets, to_list_array
from slipwatch.llm.batches import Columns, doc_id, map_slices, sanitized_text
from slipwatch.llm.encoding import Encoder, encoder_for, broadcast_tokenizer
from slipwatch.llm.joins import Salting
from slipwatch.llm.texts import Texts
from slipwatch.sources.scratch import stage_result

INDEX_SCHEMA = "doc_id bigint, text string, n_tokens bigint, char_sums array<int>, token_sums array<int>"

_LEAF_CHUNKS = 16


class Edit(NamedTuple):
    """An edit that replaces the code points in ``[start, end)`` with ``replacement``."""

    start: int
    end: int
    replacement: str


class TokenTree:
    """An array-backed segment tree: node 1 is the root; ``n`` has children ``2n`` and ``2n + 1``.

    ``sums`` has one row of character counts and one of token counts. Leaves may be empty.
    """

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def over(cls, leaves: np.ndarray) -> TokenTree:
        width = 1 << (leaves.shape[1] - 1).bit_length()
        tree = cls(np.zeros((2, 2 * width), np.int32))
        tree._set_leaves(0, leaves)
        return tree

    @property
    def width(self) -> int:
        return self.sums.shape[1] // 2

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf at ``position``, clamped to the text."""
        char_sums, node, start = self.sums[0], 1, 0
        position = min(max(position, 0), char_sums[1] - 1)
        while node < self.width:
            node *= 2
            if start + char_sums[node] <= position:
                start += int(char_sums[node])
                node += 1
        return node - self.width, start, start + int(char_sums[node])

    def replace(self, first: int, end: int, totals: np.ndarray) -> None:
        """Overwrite leaves ``[first, end)`` with new chunks, given as running totals.

        If the chunks need over twice as many leaves, the tree is rebuilt and later leaves shift.
        """
        if totals.shape[1] <= 2 * _LEAF_CHUNKS * (end - first):
            self._set_leaves(first, _totals_to_leaves(totals, end - first))
        else:
            leaves = self.sums[:, self.width :]
            trailing = leaves[:, end:][:, leaves[0, end:] > 0]
            self.sums = self.over(
                np.hstack([leaves[:, :first], _totals_to_leaves(totals), trailing])
            ).sums

    def _set_leaves(self, first: int, leaves: np.ndarray) -> None:
        low = self.width + first
        high = self.width + first + leaves.shape[1]
        self.sums[:, low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            children = self.sums[:, 2 * low : 2 * high]
            self.sums[:, low:high] = children[:, 0::2] + children[:, 1::2]


class _Region(NamedTuple):
    """A range of leaves, their span in the original text, and the edits that affect them."""

    first_leaf: int
    end_leaf: int
    start: int
    end: int
    edits: list[Edit]


def index_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Count each row's tokens and return an index (``INDEX_SCHEMA``) for incremental updates.

    Null text becomes an empty string with no tokens. Null ids and duplicate rows are preserved.

    Args:
        tokenizer: Path to a ``tokenizers`` file; see ``broadcast_tokenizer``.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def index_batch(batch: pa.RecordBatch) -> Columns:
        texts = pc.fill_null(batch["text"], "")
        totals = _running_totals(encoder_for(tokenizer_bc.value), texts)
        return (
            batch["doc_id"],
            texts,
            *_trees_to_columns([TokenTree.over(_totals_to_leaves(t)) for t in totals]),
        )

    return map_slices(
        docs.select(doc_id(), sanitized_text()), index_batch, INDEX_SCHEMA
    )


def apply_edits(
    index: DataFrame, edits: DataFrame, tokenizer: str | None = None
) -> DataFrame:
    """Apply edits to the index, adding ``tokens_before``, ``n_edits`` and ``reencoded`` columns.

    ``edits`` has ``doc_id`` and the fields of ``Edit``, with offsets into the indexed text. A null
    replacement is a deletion. Edits with a null id, a null offset or an out-of-bounds span are
    skipped. Among edits with the same start, the longest is kept, with ties going to the greatest
    replacement. Edits that overlap an earlier one are skipped. Rows that share an id all get the
    edits selected for the longest text. ``index`` is read twice, so it should be materialised.
    """
    edits_by_doc = _group_edits_by_document(index, edits)

    def read_edits(batch: pa.RecordBatch, _: Sequence[str]) -> Iterator[list[Edit]]:
        return (
            [Edit(**edit) for edit in doc_edits or ()]
            for doc_edits in batch["edits"].to_pylist()
        )

    return _edit(
        _select_index_columns(index).join(edits_by_doc, "doc_id", "left"),
        read_edits,
        tokenizer,
    )


def apply_replacements(
    index: DataFrame, replacements: Mapping[str, str], tokenizer: str | None = None
) -> DataFrame:
    """Apply regex replacements to the index, like ``apply_edits`` but without a shuffle.

    Replacements may use backreferences. If matches overlap, the earliest is replaced, with ties
    going to the pattern listed first. Pass a materialised ``index``: computing it in the same
    query requires a second Python worker and tokenizer for every task.
    """
    patterns = {
        re.compile(pattern): template for pattern, template in replacements.items()
    }

    def find_regex_edits(
        _: pa.RecordBatch, texts: Sequence[str]
    ) -> Iterator[list[Edit]]:
        for text in texts:
            edits = (
                Edit(*match.span(), match.expand(template))
                for pattern, template in patterns.items()
                for match in pattern.finditer(text)
            )
            yield sorted(edits, key=lambda edit: edit.start)

    return _edit(_select_index_columns(index), find_regex_edits, tokenizer)


def _group_edits_by_document(index: DataFrame, edits: DataFrame) -> DataFrame:
    """Collect each document's sorted ``edits``, keeping at most one per start offset."""
    candidates = edits.filter(
        "doc_id IS NOT NULL AND 0 <= start AND start <= end"
    ).selectExpr(
        "bigint(doc_id) AS doc_id",
        "struct(start, end, coalesce(string(replacement), '') AS replacement) AS edit",
    )
    candidates = stage_result(candidates.distinct(), "edits")
    lengths = index.groupBy("doc_id").agg(expr("max(char_sums[1]) AS length"))
    with_lengths = Salting.measure(candidates, "doc_id").join(
        candidates, lengths, by="edit"
    )
    return (
        with_lengths.filter("edit.end <= length")
        .groupBy("doc_id", "edit.start")
        .agg(F.max("edit").alias("edit"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list("edit")).alias("edits"))
    )


def _select_index_columns(index: DataFrame) -> DataFrame:
    return index.select("doc_id", "text", "n_tokens", "char_sums", "token_sums")


def _edit(
    index: DataFrame,
    edits_of: Callable[[pa.RecordBatch, Sequence[str]], Iterable[list[Edit]]],
    tokenizer: str | None,
) -> DataFrame:
    tokenizer_bc = broadcast_tokenizer(index.sparkSession, tokenizer)

    def edit_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        trees = _trees_from_batch(batch)
        regions_by_row = list(map(_find_edited_regions, trees, edits_of(batch, texts)))
        # Process each text's regions in reverse, since a growing region shifts only later leaves.
        affected = [
            (row, region)
            for row, regions in enumerate(regions_by_row)
            for region in reversed(regions)
        ]
        rewritten = [
            _rewrite(texts[row], r.edits, r.start, r.end) for row, r in affected
        ]
        new_totals = _running_totals(
            encoder_for(tokenizer_bc.value), pa.array(rewritten, pa.string())
        )
        reencoded = np.zeros(len(texts), np.int64)
        for (row, region), totals in zip(affected, new_totals, strict=True):
            trees[row].replace(region.first_leaf, region.end_leaf, totals)
            reencoded[row] += totals[0, -1] - totals[0, 0]
        applied_edits = [
            [edit for region in regions for edit in region.edits]
            for regions in regions_by_row
        ]
        new_texts = list(map(_rewrite, texts, applied_edits))
        n_edits = list(map(len, applied_edits))
        return (
            batch["doc_id"],
            new_texts,
            *_trees_to_columns(trees),
            batch["n_tokens"],
            n_edits,
            reencoded,
        )

    schema = f"{INDEX_SCHEMA}, tokens_before bigint, n_edits bigint, reencoded bigint"
    return map_slices(index, edit_batch, schema)


def _find_edited_regions(tree: TokenTree, edits: Iterable[Edit]) -> list[_Region]:
    regions, prev_end = [], 0
    for edit in edits:
        if edit.start < prev_end or edit.end > tree.sums[0, 1]:
            continue
        prev_end = edit.end
        if not regions or regions[-1].end < edit.start:
            leaf, start, end = tree.leaf_at(edit.start - 1)
            regions.append(_Region(leaf, leaf + 1, start, end, []))
        if regions[-1].end <= edit.end:
            leaf, _, end = tree.leaf_at(edit.end)
            regions[-1] = regions[-1]._replace(end_leaf=leaf + 1, end=end)
        regions[-1].edits.append(edit)
    return regions


def _rewrite(
    text: str, edits: Iterable[Edit], start: int = 0, end: int | None = None
) -> str:
    parts = []
    for edit in edits:
        parts += [text[start : edit.start], edit.replacement]
        start = edit.end
    return "".join([*parts, text[start:end]])


def _running_totals(encoder: Encoder, column: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's cumulative character and token counts at its chunk boundaries."""
    texts = Texts(column)
    encoded = encoder.encode(texts)
    totals = np.stack([texts.chars_before(encoded.cuts), encoded.id_cuts])
    return (totals[:, start:end] for start, end in pairwise(encoded.firsts.tolist()))


def _totals_to_leaves(totals: np.ndarray, n_leaves: int | None = None) -> np.ndarray:
    n_chunks = totals.shape[1] - 1
    n_leaves = n_leaves or 1 + n_chunks // _LEAF_CHUNKS
    return np.diff(totals[:, np.arange(n_leaves + 1) * n_chunks // n_leaves])


def _trees_to_columns(trees: Sequence[TokenTree]) -> Columns:
    sums = np.hstack([tree.sums for tree in trees])
    offsets = sizes_to_offsets([tree.sums.shape[1] for tree in trees])
    return (
        sums[1, offsets[:-1] + 1],
        to_list_array(sums[0], offsets),
        to_list_array(sums[1], offsets),
    )


def _trees_from_batch(batch: pa.RecordBatch) -> list[TokenTree]:
    sums = np.stack(
        [batch[name].flatten().to_numpy() for name in ("char_sums", "token_sums")]
    )
    offsets = sizes_to_offsets(batch["char_sums"].value_lengths().to_numpy())
    return [TokenTree(sums[:, start:end]) for start, end in pairwise(offsets.tolist())]
