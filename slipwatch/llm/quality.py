"""Rule-based quality filtering for documents and their source hosts.

If most of a host's documents fail the rules, the rest are likely to be low quality too. Each host's
failure rate is shrunk towards a beta prior fitted to all hosts, so that a small host is not blocked
because of a few bad documents. Only built-in Spark expressions are used.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from slipwatch.llm.batches import row_key, sanitized_text
from slipwatch.llm.joins import Salting, drop_rejected_rows
from slipwatch.sources.scratch import stage_result

_REPEAT_WINDOW_WORDS = 5
_WHITESPACE_CHARS = r"\\x20\\x09-\\x0D"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    Attributes:
        min_words: Minimum number of words in a document.
        max_repeat_percent: Maximum percentage of a document's words covered by repeated 5-grams.
        max_symbol_percent: Maximum number of markup symbols per 100 words.
        max_dup_line_percent: Maximum percentage of lines that duplicate an earlier line.
        max_host_failure_rate: Maximum smoothed fraction of a host's documents that may fail a rule.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    max_host_failure_rate: float = 0.5


class BetaPrior(NamedTuple):
    """A beta distribution parameterised by its mean and correlation, ``1 / (alpha + beta + 1)``."""

    mean: float
    correlation: float

    def shrink(self, n_failed: Column, n_docs: Column) -> Column:
        """Return the posterior mean, in a form that is valid when alpha + beta is 0 or infinite."""
        data_weight = self.correlation
        prior_weight = 1 - self.correlation
        return (n_failed * data_weight + self.mean * prior_weight) / (
            n_docs * data_weight + prior_weight
        )


def evaluate_documents(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the quality metrics, rule violations and ``kept`` flag for each input row.

    A document is kept if it passes every rule and its host is not blocked. Null or empty text has
    no words and fails as too short. Documents with a null host skip the host check. Duplicate rows
    each count towards their host, and a value exactly at a threshold passes.
    """
    metrics_df = stage_result(
        _apply_rules(compute_document_metrics(docs, host), rules), "measures"
    )
    hosts = evaluate_hosts(metrics_df, rules)
    host_status = hosts.select("host", "host_failure_rate", "host_blocked")
    salting = Salting.from_counts(hosts, "host", "n_docs")
    with_host_df = salting.join(
        metrics_df.filter("host IS NOT NULL"), host_status, by="row_key"
    )
    null_host_df = metrics_df.filter("host IS NULL").withColumn(
        "host_blocked", lit(False)
    )
    evaluated_df = with_host_df.unionByName(null_host_df, allowMissingColumns=True)
    return evaluated_df.selectExpr(
        "row_key.doc_id", "*", "NOT (failed OR host_blocked) AS kept"
    )


def drop_low_quality(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as kept, with all their columns."""
    return drop_rejected_rows(
        docs, evaluate_documents(docs, host, rules).filter("NOT kept")
    )


def compute_document_metrics(
    docs: DataFrame, host: str | Column = "source"
) -> DataFrame:
    """Count each row's words, symbols, lines and repetitions without a shuffle."""
    host = col(host) if isinstance(host, str) else host
    texts = docs.select(
        row_key(),
        host.cast("string").alias("host"),
        coalesce(sanitized_text(), lit("")).alias("text"),
    )
    split_df = texts.selectExpr(
        "row_key",
        "host",
        f"array_remove(split(text, '[{_WHITESPACE_CHARS}]'), '') AS words",
        f"filter(split(text, '\\n'), line -> line RLIKE '[^{_WHITESPACE_CHARS}]') AS lines",
        "bigint(regexp_count(text, '[#*$%&|<>]')) AS n_symbols",
    )
    return split_df.selectExpr(
        "row_key",
        "host",
        "bigint(size(words)) AS n_words",
        "bigint(length(concat_ws('', words))) AS word_chars",
        "n_symbols",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"if(size(words) > {_REPEAT_WINDOW_WORDS}, {_repeated_word_count_sql()}, 0L) AS n_repeat_words",
    )


def evaluate_hosts(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``failed`` flags into a failure rate and blocked status per non-null ``host``."""
    counts = (
        metrics_df.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(count("*").alias("n_docs"), count_if("failed").alias("n_failed"))
    )
    hosts = stage_result(counts, "hosts")
    rate = fit_prior(hosts).shrink(col("n_failed"), col("n_docs"))
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > rules.max_host_failure_rate}
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial distribution to ``n_failed`` out of ``n_docs`` by the method of moments.

    The correlation measures overdispersion: variance between hosts beyond sampling noise. Without
    overdispersion it is zero, and every host gets the overall failure rate.
    """
    n_hosts, n_docs, n_failed, squared_rates, squared_sizes = hosts.selectExpr(
        "count(*)",
        "sum(n_docs)",
        "sum(n_failed)",
        "sum(n_failed / n_docs * n_failed)",
        "sum(double(n_docs) * n_docs)",
    ).first()
    mean = n_failed / n_docs if n_hosts else 0.0
    if n_hosts < 2 or n_docs == n_hosts or n_failed in (0, n_docs):
        return BetaPrior(mean, 0.0)
    chi_squared = (squared_rates - n_failed * mean) / (mean * (1 - mean))
    correlation = (chi_squared - (n_hosts - 1)) / (
        n_docs - squared_sizes / n_docs - (n_hosts - 1)
    )
    return BetaPrior(mean, min(max(correlation, 0.0), 1.0))


def _apply_rules(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    violations = {
        "too_short": f"n_words < {rules.min_words}",
        "repeats_words": f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words",
        "repeats_lines": f"100 * n_dup_lines > {rules.max_dup_line_percent} * n_lines",
        "many_symbols": f"100 * n_symbols > {rules.max_symbol_percent} * n_words",
    }
    flagged_df = metrics_df.withColumns(
        {name: expr(sql) for name, sql in violations.items()}
    )
    return flagged_df.withColumn("failed", expr(" OR ".join(violations)))


def _sql_let(name: str, value: str, body: str) -> str:
    """Build a SQL let binding that evaluates ``value`` once, even if lambdas in ``body`` use it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _repeated_word_count_sql() -> str:
    """Build SQL that counts the ``words`` covered by n-grams occurring more than once.

    Sorting makes duplicate n-grams adjacent. Each occurrence then contributes the words not covered
    by the previous one. Most texts have no duplicate n-grams and skip the sort.
    """
    terms = ", ".join(f"words[i + {offset}]" for offset in range(_REPEAT_WINDOW_WORDS))
    ngrams = f"transform(sequence(0, size(words) - {_REPEAT_WINDOW_WORDS}), i -> concat_ws(' ', {terms}))"
    ordered = "sort_array(transform(windows, (phrase, at) -> struct(phrase AS phrase, at AS at)))"
    is_duplicate = (
        "w.phrase = get(ordered, i - 1).phrase OR w.phrase = get(ordered, i + 1).phrase"
    )
    starts = (
        f"sort_array(transform(filter(ordered, (w, i) -> {is_duplicate}), w -> w.at))"
    )
    increments = f"transform(starts, (at, i) -> least({_REPEAT_WINDOW_WORDS}, at - get(starts, i - 1)))"
    n_covered = _sql_let(
        "starts", starts, f"aggregate({increments}, 0L, (total, more) -> total + more)"
    )
    all_unique = "size(array_distinct(windows)) = size(windows)"
    return _sql_let(
        "windows",
        ngrams,
        f"if({all_unique}, 0L, {_sql_let('ordered', ordered, n_covered)})",
    )
