"""Credential detection with a single automaton for all rules.

One backward pass over a text's bytes finds every position where a match of any rule starts. Its
cost does not depend on the number of rules. A second automaton then scans forward from only those
positions to find the end of each match.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce

from slipwatch.llm.automata import Automaton
from slipwatch.llm.batches import (
    Columns,
    doc_id,
    map_slices,
    prepare_workers,
    iter_slices,
    sanitized_text,
)
from slipwatch.llm.spans import SPAN_FIELDS, Span, sort_spans, mask_spans
from slipwatch.llm.texts import Texts


class SecretRule(NamedTuple):
    """A detection rule for one kind of secret, with leftmost-longest, non-overlapping matches.

    A match is reported if it is at least ``min_bytes`` long and fully matches ``confirm``, when
    set. A rejected match still consumes its text. Put large repetition counts in these two checks,
    because in ``pattern`` they multiply the states of the combined automaton.
    """

    kind: str
    pattern: str
    min_bytes: int = 1
    confirm: str | None = None


_ASSIGNMENT = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?[a-z0-9+/_.=-]"""
)
_KEY_LABEL = "[A-Z ]*PRIVATE KEY-----"

# Assignments to credential-like names, cloud access key IDs, and long hexadecimal keys.
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT + "+", confirm=_ASSIGNMENT + "{8,}"),
    SecretRule("access", "AKIA[A-Z0-9]+", 16),
    SecretRule("hex", "[0-9a-f]{32,}"),
)

# The base rules plus the published formats of common tokens and keys.
SECRET_RULES = (
    *BASE_RULES,
    SecretRule("upper_hex", "[0-9A-F]{8,}", 32, confirm="[0-9]*[A-F][0-9A-F]*"),
    SecretRule("github", "gh[opsur]_[A-Za-z0-9]+", 40),
    SecretRule("google", r"AIza[\w-]+", 39),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("stripe", "[rs]k_live_[A-Za-z0-9]+", 28),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+"),
    SecretRule("bearer", r"Bearer [\w.~+/=-]+", 27),
    SecretRule("url_login", r"://[^\s:/@]+:[^\s:/@]+@"),
    SecretRule(
        "private_key",
        rf"-----BEGIN {_KEY_LABEL}([A-Za-z0-9+/=\s]+-----END {_KEY_LABEL})?",
    ),
)


class SecretScanner:
    """Scans texts for secrets using rules compiled into automata."""

    def __init__(self, rules: Sequence[SecretRule] = SECRET_RULES):
        self.rules = tuple(rules)
        patterns = [rule.pattern for rule in rules]
        self.starts = Automaton.searching_backwards(patterns)
        self.ends = Automaton.anchored(
            patterns + [rule.confirm or rule.pattern for rule in rules]
        )

    def scan(self, column: pa.Array) -> list[list[Span]]:
        """Return the secret spans in each text, sorted by start offset and then by rule order."""
        texts = Texts(column)
        kinds = [rule.kind for rule in self.rules]
        states = self.starts.run(texts.raw[::-1])[::-1]
        match_starts = np.flatnonzero(self.starts.accepts.any(axis=1)[states])
        spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
        for rule_idx, kind in enumerate(kinds):
            rule_starts = match_starts[
                self.starts.accepts[states[match_starts], rule_idx]
            ]
            for start, end in self._matches(texts.raw, rule_starts, rule_idx):
                row = np.searchsorted(texts.starts, start, side="right") - 1
                offset, start, end = texts.chars_before(
                    np.array([texts.starts[row], start, end])
                )
                spans_by_text[row].append(
                    Span(kind, int(start - offset), int(end - offset))
                )
        return [spans and sort_spans(spans, kinds) for spans in spans_by_text]

    def _matches(
        self, raw: bytes, starts: np.ndarray, rule_idx: int
    ) -> list[tuple[int, int]]:
        matches, next_idx = [], 0
        while next_idx < len(starts):
            start = int(starts[next_idx])
            end, state = self.ends.longest_match(raw, start, rule_idx)
            confirmed = self.ends.accepts[state, len(self.rules) + rule_idx]
            if confirmed and end - start >= self.rules[rule_idx].min_bytes:
                matches.append((start, end))
            next_idx = np.searchsorted(starts, end)
        return matches


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = SECRET_RULES
) -> DataFrame:
    """Return one row per input row, with its ``doc_id`` and the ``spans`` of detected secrets.

    Null IDs and duplicate rows are preserved, and a null or empty text has no spans. Spans of
    different kinds may overlap; those with the same start offset are sorted by rule order.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(SecretScanner(rules))

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], scanner.value.scan(batch["text"])

    ddl = f"doc_id bigint, spans array<struct<{SPAN_FIELDS}>>"
    return map_slices(docs.select(doc_id(), sanitized_text()), scan_batch, ddl)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    mask: str = "[REDACTED]",
    length: str | None = None,
) -> DataFrame:
    """Replace each secret with ``mask``, preserving all rows and columns. Null texts stay null.

    ``length`` optionally names a character count column to recompute for redacted rows.
    """
    prepare_workers(docs.sparkSession)
    scanner = docs.sparkSession.sparkContext.broadcast(SecretScanner(rules))

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        """Redact texts, returning null for those without secrets to avoid sending them back."""
        spans_by_text = (
            spans
            for chunk in iter_slices(texts)
            for spans in scanner.value.scan(texts[chunk])
        )
        redacted = [
            mask_spans(texts[row].as_py(), spans, mask) if spans else None
            for row, spans in enumerate(spans_by_text)
        ]
        return pa.array(redacted, texts.type)

    redacted = redact_texts(sanitized_text())
    updates = {"text": redacted} | ({length: F.length(redacted)} if length else {})
    return docs.withColumns(
        {name: coalesce(new_col, name) for name, new_col in updates.items()}
    )
