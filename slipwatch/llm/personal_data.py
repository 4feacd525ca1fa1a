"""Detect personal data (PII) with validated regexes and a semi-Markov conditional random field.

The regex patterns detect email and IP addresses, card numbers and international phone numbers. They
also label a corpus sample, which is combined with synthetic examples to train the model. The model
adds what the patterns miss: mistyped card numbers, local phone numbers, obfuscated email addresses,
social security and account numbers, street addresses, and names that follow a title or a greeting.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, length

from slipwatch.llm.batches import Columns, doc_id, map_slices, row_key, sanitized_text
from slipwatch.llm.personal_examples import generate_synthetic_examples
from slipwatch.llm.span_tagger import SpanTagger
from slipwatch.llm.spans import SPAN_FIELDS, Span, sort_spans

# Approximate number of documents to sample per requested training line.
_DOCUMENTS_PER_LINE = 5

# Oversampling weight for lines containing a digit or an at sign, since most lines have neither.
_SAMPLING_BOOST = 30


def _digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has a valid card number length and Luhn checksum."""
    digits = _digits(match)[::-1]
    checksum = sum(digits[0::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_digits(match)) <= 15


class _Pattern(NamedTuple):
    """A regex ``expression`` with a validator, ``check``, and a cheap prefilter, ``hint``.

    Every valid match must contain a match of ``hint``.
    """

    expression: regex.Pattern
    hint: str
    check: Callable[[str], bool] = bool

    def spans(self, kind: str, text: str) -> Iterator[Span]:
        matches = self.expression.finditer(text)
        return (Span(kind, *match.span()) for match in matches if self.check(match[0]))


# (*SKIP) does not affect the matches. It avoids retrying a failed run from each of its characters.
_PATTERNS = {
    "email": _Pattern(
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+"),
        "@",
    ),
    "ip": _Pattern(
        regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), r"[0-9]\.[0-9]+\.", _is_ip
    ),
    "card": _Pattern(
        regex.compile(r"[0-9](?:[ -]?[0-9])+"), "[0-9][0-9 -]{11}", _is_card
    ),
    "phone": _Pattern(regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), r"\+[0-9]", _is_phone),
}

PATTERN_KINDS = tuple(_PATTERNS)


def find_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Return each input row's ``doc_id`` and PII ``spans``, flagging tagger spans as ``learned``.

    Includes every pattern match, plus every tagger entity not contained in a pattern match. Spans
    are sorted by start offset, with ties in ``PATTERN_KINDS`` order. Null ids and duplicate rows
    are preserved, and null or empty text has no spans.
    """
    tagger_bc = docs.sparkSession.sparkContext.broadcast(tagger)
    kinds = PATTERN_KINDS + tagger.kinds

    def merge_spans(matched: list[Span], tagged: list[Span]) -> list[tuple]:
        learned = set(_exclude_contained_spans(tagged, matched))
        return [
            (*span, span in learned) for span in sort_spans([*matched, *learned], kinds)
        ]

    def detect_spans(batch: pa.RecordBatch) -> Columns:
        spans = map(
            merge_spans,
            match_patterns(batch["text"]),
            tagger_bc.value.tag(batch["text"]),
        )
        return batch["doc_id"], list(spans)

    schema = f"doc_id bigint, spans array<struct<{SPAN_FIELDS}, learned: boolean>>"
    return map_slices(docs.select(doc_id(), sanitized_text()), detect_spans, schema)


def fit_tagger(
    docs: DataFrame,
    max_lines: int = 1500,
    max_line_chars: int = 600,
    n_synthetic: int = 2000,
) -> SpanTagger:
    """Train on a bounded corpus sample and on synthetic examples built from its PII-free lines.

    The sample has at most ``max_lines`` lines of at most ``max_line_chars`` characters, and does
    not depend on how ``docs`` is partitioned. For an empty corpus the lines are also synthetic.
    """
    labelled = [
        (line, _label_line(line))
        for line in _sample_lines(docs, max_lines, max_line_chars)
    ]
    clean_lines = [line for line, spans in labelled if not spans]
    return SpanTagger.fit(
        [*labelled, *generate_synthetic_examples(clean_lines, n_synthetic)]
    )


def match_patterns(texts: pa.Array) -> list[list[Span]]:
    """Return each text's leftmost non-overlapping matches per pattern, excluding invalid ones."""
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, pattern in _PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern.hint)
        ).to_pylist():
            spans_by_row[row] += pattern.spans(kind, texts[row].as_py())
    return [spans and sort_spans(spans, PATTERN_KINDS) for spans in spans_by_row]


def _exclude_contained_spans(spans: list[Span], others: list[Span]) -> Iterator[Span]:
    """Yield the spans not contained in any of ``others``. Both lists must be sorted by start."""
    pending, max_end = others[::-1], 0
    for span in spans:
        while pending and pending[-1].start <= span.start:
            max_end = max(max_end, pending.pop().end)
        if span.end > max_end:
            yield span


def _label_line(line: str) -> list[Span]:
    """Return non-overlapping pattern matches, ignoring the checksum for 16-digit card numbers."""
    lenient_card = _PATTERNS["card"]._replace(
        check=lambda m: _is_card(m) or len(_digits(m)) == 16
    )
    patterns = {**_PATTERNS, "card": lenient_card}
    labels = []
    matches = (
        span for kind, pattern in patterns.items() for span in pattern.spans(kind, line)
    )
    for span in sort_spans(matches, PATTERN_KINDS):
        if not labels or labels[-1].end <= span.start:
            labels.append(span)
    return labels


def _sample_lines(docs: DataFrame, max_lines: int, max_chars: int) -> list[str]:
    modulus = max(1, docs.count() // (max_lines * _DOCUMENTS_PER_LINE))
    sample = docs.select(row_key(), sanitized_text()).filter(
        f"pmod(xxhash64(row_key), {modulus}) = 0"
    )
    lines = sample.selectExpr("explode(split(text, '\\n')) AS line")
    candidates = lines.filter(length("line").between(1, max_chars)).distinct()
    sort_key = expr(
        f"shiftrightunsigned(xxhash64(line), 1) / if(line RLIKE '[0-9@]', {_SAMPLING_BOOST}, 1)"
    )
    return [row.line for row in candidates.orderBy(sort_key, "line").take(max_lines)]
