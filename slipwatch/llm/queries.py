"""Jobs that run each corpus operator on a folder of tables with production settings.

The folder contains ``documents.parquet`` (doc_id, text, lang, source), ``benchmark.parquet``
(item_id, text) and ``pages.parquet`` (page_id, url).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from slipwatch.llm.decontamination import flag_contaminated
from slipwatch.llm.language import fit_languages, identify_languages
from slipwatch.llm.near_duplicates import group_near_duplicates
from slipwatch.llm.packing import pack_documents
from slipwatch.llm.personal_data import PATTERN_KINDS, find_personal_data, fit_tagger
from slipwatch.llm.pseudo_likelihood import fit_masked_model, score_documents
from slipwatch.llm.quality import evaluate_documents
from slipwatch.llm.secret_scan import BASE_RULES, find_secrets
from slipwatch.llm.token_counts import apply_replacements, index_tokens
from slipwatch.llm.urls import RULE_SCHEMA, evaluate_urls
from slipwatch.sources.literals import create_local_df
from slipwatch.sources.scratch import stage_result

# Allowlist and blocklist rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# Regex replacements that collapse repeated punctuation and mask email domains and long numbers.
CLEANUP_REPLACEMENTS = {
    r"([!#$%&*?])\1+": r"\1",
    r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+": "@[HOST]",
    r"[0-9][0-9]{8,}": "[NUMBER]",
}

# Hold out 25% of the documents to evaluate the language classifier's accuracy.
_HOLDOUT_PREDICATE = "coalesce(crc32(binary(string(doc_id))) % 4 = 2, false)"


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    return flag_contaminated(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into sequences of 1,024 tokens and return the pieces with checksums."""
    return pack_documents(read_table(spark, folder)).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents that share 75% of their five-word shingles.

    The report identifies documents only by id, so every row whose id equals its component id is
    marked as kept.
    """
    return group_near_duplicates(read_table(spark, folder)).selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "coalesce(doc_id = component_id, kept) AS kept",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's credential spans, with counts and a digest for the base rule kinds."""
    kinds = tuple(rule.kind for rule in BASE_RULES)
    return _build_span_report(
        find_secrets(read_table(spark, folder)), kinds, f"s.kind IN {kinds}"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the pattern matches."""
    docs = read_table(spark, folder)
    return _build_span_report(
        find_personal_data(docs, fit_tagger(docs)), PATTERN_KINDS, "NOT s.learned"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document using the quality rules and its source's failure rate."""
    return evaluate_documents(read_table(spark, folder)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "too_short OR repeats_words AS base_failed",
        "kept",
        "host",
        "host_failure_rate",
        "host_blocked",
    )


def edited_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens before and after applying the cleanup replacements."""
    token_index = stage_result(index_tokens(read_table(spark, folder)), "token-index")
    return apply_replacements(token_index, CLEANUP_REPLACEMENTS).selectExpr(
        "doc_id",
        "tokens_before AS n_tokens",
        "n_tokens AS n_tokens_edited",
        "n_edits",
        "reencoded AS reencoded_chars",
    )


def pseudo_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Train a masked language model on the corpus and use it to score each document."""
    docs = read_table(spark, folder)
    return score_documents(docs, fit_masked_model(docs))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict every document's language."""
    docs = read_table(spark, folder)
    predictions = identify_languages(
        docs, fit_languages(docs.filter(~expr(_HOLDOUT_PREDICATE)))
    )
    return predictions.selectExpr(
        "doc_id", f"{_HOLDOUT_PREDICATE} AS held_out", "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by the longest rule that fits its URL."""
    rules = create_local_df(spark, RULE_SCHEMA, URL_RULES)
    return evaluate_urls(read_table(spark, folder, "pages"), rules)


JOBS = (
    quality_verdicts,
    near_duplicates,
    benchmark_leaks,
    secret_spans,
    personal_data_spans,
    predicted_languages,
    pseudo_likelihoods,
    edited_token_counts,
    packed_pieces,
    url_verdicts,
)


def _build_span_report(
    spans_df: DataFrame, kinds: Sequence[str], base_filter: str
) -> DataFrame:
    """Format spans as ``kind:start:end``, and count and hash those matching ``base_filter``.

    ``base_filter`` is a SQL predicate that refers to each span as ``s``.
    """

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return spans_df.withColumn(
        "basic", expr(f"filter(spans, s -> {base_filter})")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(basic, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans('basic')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )
