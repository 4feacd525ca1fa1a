"""A semi-Markov conditional random field that tags entities by surface form and context.

A token is a run of letters, a run of digits or a punctuation mark. A *candidate* is a single-line
token span whose opening and closing shapes were seen in training entities. It is scored with
span-level features, such as its full pattern and digit count, that a token-level model cannot
capture. Dynamic programming then decodes all boundaries and types jointly.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from slipwatch.llm.arrays import mix64
from slipwatch.llm.semi_markov import Lattice, fit_weights
from slipwatch.llm.spans import Span
from slipwatch.llm.texts import HASH_BASE, Texts

Example = tuple[str, Sequence[Span]]

# Character and token classes. Each ASCII punctuation mark has its own class, starting at _MARK.
_BREAK, _BLANK, _LOWER, _CAPITAL, _ALL_CAPITALS, _DIGITS, _OTHER, _MARK = range(8)
_NUM_SHAPES = 2 * (_MARK + len(string.punctuation))

# Maximum number of start tokens per chunk when scoring candidates.
_CHUNK_SIZE = 5_000


@dataclass(frozen=True)
class SpanTagger:
    """A fitted entity tagging model.

    Attributes:
        kinds: The entity types.
        outline: The allowed shapes and maximum length of an entity.
        features: The hashes of features that occur in more than one training example.
        weights: A zero row for unknown features, followed by one row per known feature.
        transitions: The label-to-label transition scores.
    """

    kinds: tuple[str, ...]
    outline: _EntityShapes
    features: pd.Index
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[Example],
        max_tokens: int = 20,
        max_candidates: int = 500_000,
    ) -> SpanTagger:
        """Train on texts and their labelled entities, which must not overlap.

        Entities that exceed ``max_tokens`` or do not align with token boundaries are treated as
        plain text. If the candidate count could exceed ``max_candidates``, the examples with the
        most candidates are dropped.
        """
        tokens = _Tokens(pa.array([text for text, _ in examples], pa.string()))
        entities = {
            bounds: kind
            for bounds, kind in tokens.locate([spans for _, spans in examples]).items()
            if bounds[1] - bounds[0] <= max_tokens
        }
        if not entities:
            raise ValueError("the examples have no entity to learn from")
        kinds = tuple(sorted(set(entities.values())))
        entity_shapes = _EntityShapes.of(
            tokens.shapes, *np.array(list(entities)).T, max_tokens
        )
        start_tokens = entity_shapes.first_tokens(tokens.shapes)
        start_tokens = start_tokens[
            _smallest_groups_mask(
                tokens.rows(start_tokens), max_candidates // max_tokens
            )
        ]
        starts, ends, hashes = tokens.candidates(start_tokens, entity_shapes)
        labels = [
            entities.get(bounds)
            for bounds in zip(starts.tolist(), ends.tolist(), strict=True)
        ]
        gold = np.array(labels, object)[:, None] == np.array(kinds, object)
        features = _select_recurring_features(hashes, tokens.rows(starts))
        feature_ids = 1 + features.get_indexer(hashes.ravel()).reshape(hashes.shape)
        return cls(
            kinds,
            entity_shapes,
            features,
            *fit_weights(Lattice(starts, ends), feature_ids, gold),
        )

    def tag(self, column: pa.Array) -> list[list[Span]]:
        """Return the entities in each text's highest-scoring segmentation."""
        tokens = _Tokens(column)
        spans_by_text = [[] for _ in range(len(column))]
        start_tokens = self.outline.first_tokens(tokens.shapes)
        chunks = np.array_split(start_tokens, 1 + len(start_tokens) // _CHUNK_SIZE)
        scored = zip(*(self._promising(tokens, chunk) for chunk in chunks), strict=True)
        starts, ends, scores = map(np.concatenate, scored)
        if len(starts):
            selected, types = Lattice(starts, ends).best(scores, self.transitions)
            locations = tokens.places(starts[selected], ends[selected])
            for kind_idx, (row, start, end) in zip(types, locations, strict=True):
                spans_by_text[row].append(Span(self.kinds[kind_idx], start, end))
        return spans_by_text

    def _promising(
        self, tokens: _Tokens, start_tokens: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Score candidates and prune those that cannot outscore outside tokens in any context."""
        starts, ends, hashes = tokens.candidates(start_tokens, self.outline)
        scores = sum(
            self.weights[1 + self.features.get_indexer(column)] for column in hashes.T
        )
        max_entry_gain = (self.transitions - self.transitions[:, -1:]).max(axis=0)
        max_exit_gain = (self.transitions - self.transitions[-1]).max(axis=1)
        is_viable = (scores + (max_entry_gain + max_exit_gain)[:-1] > 0).any(axis=1)
        return starts[is_viable], ends[is_viable], scores[is_viable]


@dataclass(frozen=True)
class _EntityShapes:
    """Allowed shapes of single-token entities, and first and last shape bigrams of longer ones."""

    alone: np.ndarray
    opening: np.ndarray
    closing: np.ndarray
    max_tokens: int

    @classmethod
    def of(
        cls, shapes: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_tokens: int
    ) -> _EntityShapes:
        single_token, (opening, closing) = np.zeros(_NUM_SHAPES, bool), np.zeros(
            (2, _NUM_SHAPES, _NUM_SHAPES), bool
        )
        is_multi_token = ends - starts > 1
        single_token[shapes[starts[~is_multi_token]]] = True
        opening[shapes[starts[is_multi_token]], shapes[starts[is_multi_token] + 1]] = (
            True
        )
        closing[shapes[ends[is_multi_token] - 2], shapes[ends[is_multi_token] - 1]] = (
            True
        )
        return cls(single_token, opening, closing, max_tokens)

    def first_tokens(self, shapes: np.ndarray) -> np.ndarray:
        can_start = (self.opening | self.alone[:, None]).ravel()
        return np.flatnonzero(
            can_start.take(shapes[:-1].astype(np.int64) * _NUM_SHAPES + shapes[1:])
        )

    def allows(
        self, shapes: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        is_valid_start = self.opening[shapes[first], shapes[first + 1]]
        is_valid_end = self.closing[shapes[last - 1], shapes[last]]
        return np.where(
            first == last, self.alone[shapes[first]], is_valid_start & is_valid_end
        )


class _Tokens:
    """The tokens of a batch of texts. Line breaks and text separators are also tokens.

    A token's *shape* encodes its class and whether the next token follows on the same line with no
    whitespace in between.
    """

    def __init__(self, column: pa.Array):
        self._texts = Texts(column)
        char_classes = self._texts.classes(_class_of)
        caseless = char_classes - (char_classes == _CAPITAL)
        splits = (
            np.flatnonzero((caseless[1:] != caseless[:-1]) | (caseless[1:] >= _MARK))
            + 1
        )
        boundaries = np.concatenate([[0], splits, [len(char_classes)]])
        non_blank = np.flatnonzero(char_classes[boundaries[:-1]] != _BLANK)
        self._starts = boundaries[non_blank]
        self._ends = boundaries[non_blank + 1]
        self._classes = char_classes[self._starts]
        self._classes += (self._classes == _CAPITAL) & (
            char_classes[self._ends - 1] == _CAPITAL
        )
        self.shapes = 2 * self._classes + (
            char_classes.take(self._ends, mode="clip") > _BLANK
        )

    def candidates(
        self, first: np.ndarray, entity_shapes: _EntityShapes
    ) -> tuple[np.ndarray, ...]:
        """Return the starts, ends and feature hashes of candidates beginning at the given tokens."""
        batches = []
        span_state = np.zeros((5, len(first)), np.uint64)
        for length in range(1, entity_shapes.max_tokens + 1):
            on_same_line = self._classes[first + length - 1] != _BREAK
            first = first[on_same_line]
            last = first + length - 1
            span_state = self._extend(
                span_state[:, on_same_line], last, joined=length > 1
            )
            is_valid = entity_shapes.allows(self.shapes, first, last)
            features = self._features(
                span_state[:, is_valid], first[is_valid], last[is_valid]
            )
            batches.append((first[is_valid], last[is_valid] + 1, features))
        starts, ends, features = map(np.concatenate, zip(*batches, strict=True))
        order = np.argsort(starts, kind="stable")
        return starts[order], ends[order], features[order]

    def locate(
        self, spans_by_text: Sequence[Sequence[Span]]
    ) -> dict[tuple[int, int], str]:
        """Map the token bounds of each span to its kind, skipping spans not aligned with tokens."""
        to_chars = self._texts.chars_before
        token_by_start = {
            pos: token for token, pos in enumerate(to_chars(self._starts).tolist())
        }
        token_by_end = {
            pos: token for token, pos in enumerate(to_chars(self._ends).tolist())
        }
        return {
            (token_by_start[offset + start], token_by_end[offset + end] + 1): kind
            for offset, spans in zip(
                to_chars(self._texts.starts[:-1]), spans_by_text, strict=True
            )
            for kind, start, end in spans
            if offset + start in token_by_start and offset + end in token_by_end
        }

    def rows(self, tokens: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each token."""
        return (
            np.searchsorted(self._texts.starts, self._starts[tokens], side="right") - 1
        )

    def places(self, starts: np.ndarray, ends: np.ndarray) -> list[list[int]]:
        """Convert each token span to ``[row, start, end]``, with offsets in code points."""
        to_chars = self._texts.chars_before
        rows = self.rows(starts)
        offsets = to_chars(self._texts.starts[rows])
        columns = (
            rows,
            to_chars(self._starts[starts]) - offsets,
            to_chars(self._ends[ends - 1]) - offsets,
        )
        return np.column_stack(columns).tolist()

    def _extend(
        self, span_state: np.ndarray, last: np.ndarray, joined: bool
    ) -> np.ndarray:
        """Update the accumulated features of each span with one more token."""
        exact_pattern, coarse_pattern, class_mask, digit_count, has_large_number = (
            span_state
        )
        token_class = self._classes[last].astype(np.uint64)
        token_digits = self._digits(last)
        spacing = (self.shapes[last - 1] & 1) * joined
        prefix = (
            self._texts.data[self._starts[last, None] + np.arange(3)].view("S3").ravel()
        )
        return np.stack(
            [
                _hash(exact_pattern, spacing, self._form(last)),
                _hash(coarse_pattern, spacing, token_class),
                class_mask | (np.uint64(1) << token_class),
                digit_count + token_digits,
                has_large_number
                | (token_digits > 3)
                | ((token_digits == 3) & (prefix > b"255")),
            ]
        )

    def _features(
        self, span_state: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        exact_pattern, coarse_pattern, class_mask, digit_count, has_large_number = (
            span_state
        )
        left = first - 1
        right = last + 1
        no_space_after = self.shapes[last] & 1
        second_left = left - (self._classes[left] != _BREAK)
        templates = [
            (last - first,),
            (exact_pattern,),
            (coarse_pattern,),
            (coarse_pattern, has_large_number),
            (class_mask,),
            (digit_count,),
            (class_mask, digit_count),
            (self._form(first), self._form(last)),
            (self._word(last),),
            (self._word(left),),
            (self._word(second_left),),
            (self._word(second_left), self._word(left)),
            (self.shapes[left],),
            (self.shapes[second_left], self.shapes[left]),
            (no_space_after, self.shapes[right]),
            (no_space_after, self._form(right)),
        ]
        return np.column_stack(
            [_hash(*parts, idx) for idx, parts in enumerate(templates)]
        )

    def _digits(self, tokens: np.ndarray) -> np.ndarray:
        sizes = self._ends[tokens] - self._starts[tokens]
        return (sizes * (self._classes[tokens] == _DIGITS)).astype(np.uint64)

    def _form(self, tokens: np.ndarray) -> np.ndarray:
        return _hash(self._classes[tokens], self._digits(tokens))

    def _word(self, tokens: np.ndarray) -> np.ndarray:
        """Hash word tokens by their text, and other tokens by their class and digit count."""
        is_word = np.isin(self._classes[tokens], (_LOWER, _CAPITAL, _ALL_CAPITALS))
        words = tokens[is_word]
        hashes = self._form(tokens)
        hashes[is_word] = self._texts.hashes(self._starts[words], self._ends[words])
        return hashes


def _smallest_groups_mask(group_ids: np.ndarray, max_total: int) -> np.ndarray:
    """Return a mask selecting whole groups, smallest first, up to ``max_total`` elements."""
    sizes = np.bincount(group_ids)
    by_size = np.argsort(sizes, kind="stable")
    return np.isin(group_ids, by_size[np.cumsum(sizes[by_size]) <= max_total])


def _select_recurring_features(hashes: np.ndarray, rows: np.ndarray) -> pd.Index:
    """Return the features that occur in more than one text. The rest would only overfit."""
    rows_by_feature = pd.Series(np.repeat(rows, hashes.shape[1])).groupby(
        hashes.ravel()
    )
    is_shared = rows_by_feature.min() < rows_by_feature.max()
    return is_shared.index[is_shared]


def _hash(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    hashed = first.astype(np.uint64)
    for part in others:
        hashed = mix64(hashed + HASH_BASE) + np.asarray(part, np.uint64)
    return hashed


def _class_of(char: str) -> int:
    if char in "\n\r":
        return _BREAK
    if char.isspace():
        return _BLANK
    if char.isalpha():
        return _CAPITAL if char.isupper() else _LOWER
    if char in string.punctuation:
        return _MARK + string.punctuation.index(char)
    return _DIGITS if char in string.digits else _OTHER
