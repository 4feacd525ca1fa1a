"""Tests for the automata and the secret scanner. All credentials here are fake."""

import hashlib
import random
import re
from itertools import product

import pyarrow as pa
import pytest

from slipwatch.llm.automata import Automaton
from slipwatch.llm.queries import secret_spans
from slipwatch.llm.secret_scan import SECRET_RULES, SecretScanner, redact_secrets
from tests.llm.corpus import documents, table, with_edge_case_rows, write
from tests.support import assert_same_rows, collect_sorted_rows

PATTERNS = ["(a|b)*abb", "a{2,3}c?", r"(?i)B[^a]\d*", "c.a", "(ab?)+c"]

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}

FAKE_SECRETS = {
    "assign": "API_KEY': 'not-a-real-key",
    "access": "AKIA" + "Z" * 16,
    "hex": "0f" * 16,
    "upper_hex": "0F" * 16,
    "github": "ghp_" + "z" * 36,
    "google": "AIza" + "z" * 35,
    "slack": "xoxb-0000-made-up-for-a-test",
    "stripe": "sk_live_" + "z" * 24,
    "jwt": "eyJzzz.eyJzzz.zzz",
    "bearer": "Bearer " + "z" * 20,
    "url_login": "://nobody:nothing@",
    "private_key": "-----BEGIN EC PRIVATE KEY-----\nzzzz\n-----END EC PRIVATE KEY-----",
}


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner()


def test_automata_agree_with_python_regexes():
    forward_dfa = Automaton.anchored(PATTERNS)
    reverse_dfa = Automaton.searching_backwards(PATTERNS)
    for text in map("".join, product("abc1", repeat=5)):
        start_mask = reverse_dfa.accepts[reverse_dfa.run(text.encode()[::-1])[::-1]]
        for i, pattern in enumerate(map(re.compile, PATTERNS)):
            assert start_mask[:, i].tolist() == [
                bool(pattern.match(text, pos)) for pos in range(5)
            ]
            longest = max(
                (end for end in range(6) if pattern.fullmatch(text[:end])), default=0
            )
            assert forward_dfa.longest_match(text.encode(), 0, i)[0] == longest


def test_equivalent_patterns_compile_to_same_minimal_dfa_size():
    for pattern in ("(a|b)*abb", "(a*b*)*(ab|aab)b"):
        assert len(Automaton.anchored([pattern]).transitions) == 5


def test_parallel_lanes_match_sequential_run_when_states_never_converge():
    automaton = Automaton.searching_backwards(["c(aa)*b"])
    data = (b"b" + b"a" * 999 + b"c") * 3
    expected, state = [], 0
    for byte in data:
        expected.append(state := automaton.transitions[state, automaton.symbols[byte]])
    assert automaton.run(data).tolist() == expected


@pytest.mark.parametrize("pattern", ["^a", r"(a)\1", "a(?=b)", "a+?", "a*"])
def test_unsupported_patterns_are_rejected(pattern):
    with pytest.raises(ValueError):
        Automaton.anchored([pattern])


def test_each_rule_detects_its_format_and_matches_do_not_span_texts(scanner):
    assert list(FAKE_SECRETS) == [rule.kind for rule in SECRET_RULES]
    spans = scanner.scan(
        pa.array([f"né🙂 {secret} end" for secret in FAKE_SECRETS.values()])
    )
    assert spans == [
        [(kind, 4, 4 + len(secret))] for kind, secret in FAKE_SECRETS.items()
    ]
    assert (
        scanner.scan(pa.array(["token=", "abcdefghij", "0f" * 8, "0f" * 8])) == [[]] * 4
    )


def test_report_matches_regex_reference_on_fuzzed_and_edge_case_texts(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "SeCrEt",
        "api_key",
        "AKIA",
        "0123456789",
        "abcdef" * 3,
        *"=:= '\"é\nXK",
    ]
    fragments += ["passwd=", "ApiKey: ", "0" * 31, "ABCDEFGHIJK"]
    texts = ["token=secret = abcdefghij", "passwd" + " " * 9000 + "=" + "f" * 50_000]
    rows = with_edge_case_rows(
        texts + ["".join(rng.choices(fragments, k=80)) for _ in range(400)]
    )

    def build_reference_report(text):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                REFERENCE_RULES.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        digest = hashlib.sha256(
            ",".join(span[2] for span in spans).encode()
        ).hexdigest()
        return (
            *(sum(span[1] == rule_index for span in spans) for rule_index in range(3)),
            digest,
        )

    expected = [(doc_id, *build_reference_report(text)) for doc_id, text in rows]
    data_dir = write(tmp_path, documents=table(rows, spans=[1] * len(rows)))
    assert_same_rows(
        collect_sorted_rows(secret_spans(spark, data_dir).drop("spans")), expected
    )
    assert all(sum(row[column] for row in expected) > 50 for column in (1, 2, 3))


def test_redaction_masks_overlapping_secrets_once_and_preserves_other_text(spark):
    rows = with_edge_case_rows(
        [f"é token = {FAKE_SECRETS['hex']} and {FAKE_SECRETS['access']}!", "plain"]
    )
    docs = documents(spark, rows)
    redacted_text = "é [REDACTED] and [REDACTED]!"
    redacted_df = redact_secrets(docs, length="n_chars")
    expected = [
        (doc_id, redacted_text if text == rows[0][1] else text) for doc_id, text in rows
    ]
    assert redacted_df.dtypes == docs.dtypes
    assert collect_sorted_rows(redacted_df) == collect_sorted_rows(
        documents(spark, expected)
    )
