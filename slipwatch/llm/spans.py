"""Typed text spans reported by the secret and PII scanners."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

SPAN_FIELDS = "kind: string, start: int, end: int"


class Span(NamedTuple):
    """A typed text span. Offsets are in code points, and the end is exclusive."""

    kind: str
    start: int
    end: int


def sort_spans(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Sort spans by start offset, then by their kind's index in ``kinds``, then by end offset."""
    return sorted(
        spans, key=lambda span: (span.start, kinds.index(span.kind), span.end)
    )


def mask_spans(text: str, spans: Iterable[Span], mask: str) -> str:
    """Replace each group of overlapping spans with one ``mask``. Spans must be sorted by start."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], mask]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
