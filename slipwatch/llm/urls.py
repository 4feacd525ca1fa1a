"""URL allowlists and blocklists, matched on hashed host and path expressions.

A rule is a host and a path prefix. Each URL is expanded into the lookup expressions that could
match a rule, so matching is an equi-join regardless of list size. The join key is a short prefix
of each expression's SHA-256 digest, and the full digest then confirms the match. Only built-in
Spark expressions are used.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    conv,
    explode,
    expr,
    lit,
    regexp_extract,
    sha2,
    substring,
    translate,
    unhex,
)

from slipwatch.llm.joins import Salting
from slipwatch.sources.scratch import stage_result

RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"

# Size of a hashed rule in the join table, excluding the rule text.
_RULE_OVERHEAD_BYTES = 128


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = 4,
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Return the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each ``page_id``.

    A rule matches its host and all subdomains if the URL's path starts with the rule's path.
    Precedence is longest rule, then longest host, then block over allow. Unmatched URLs get the
    ``default`` verdict. A null ``url``, or one without ``://``, has an empty host and path and no
    rule. Each input row produces one output row, including duplicates and rows with a null id.

    Args:
        rules: Rules with ``RULE_SCHEMA``; see ``hash_rules``.
        prefix_bytes: Digest bytes used as the join key, from 1 to 7. Does not affect the result.
        broadcast_bytes: Broadcast threshold. Larger lists use a shuffle join with hot keys salted.
    """
    hashed_rules = stage_result(hash_rules(rules, prefix_bytes), "url-rules")
    size_bytes, depths, dir_lengths, other_lengths = hashed_rules.selectExpr(
        f"coalesce(sum(octet_length(rule) + {_RULE_OVERHEAD_BYTES}), 0)",
        "collect_set(depth)",
        "collect_set(path_length) FILTER (WHERE endswith(rule, '/'))",
        "collect_set(path_length) FILTER (WHERE NOT endswith(rule, '/'))",
    ).first()

    # The null sentinel never matches. It preserves every URL and is used to count duplicates.
    expressions = array_append(
        _build_lookup_expressions(depths, dir_lengths, other_lengths), lit(None)
    )
    exploded = parse_urls(pages).withColumn("expression", explode(expressions))
    probes = _with_digest(exploded, "expression", prefix_bytes).drop("expression")

    lookup = hashed_rules.selectExpr(
        "prefix",
        "digest AS rule_digest",
        "struct(length(rule), depth, verdict = 'block', rule, verdict) AS ranked",
    )
    if size_bytes <= broadcast_bytes:
        matched = probes.join(broadcast(lookup), "prefix", "left")
    else:
        salting = Salting.measure(probes, "prefix")
        matched = salting.join(probes, lookup, by="page_id, host, path", how="left")
    best_matches = matched.groupBy("page_id", "host", "path").agg(
        expr("max(ranked) FILTER (WHERE digest = rule_digest) AS winner"),
        expr("count_if(digest IS NULL) AS copies"),
    )
    return best_matches.withColumn("copy", expr("explode(sequence(1, copies))")).select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def parse_urls(pages: DataFrame) -> DataFrame:
    """Extract each page's ASCII-lowercased ``host`` and its ``path`` without query or fragment."""
    url = coalesce(col("url").cast("string"), lit(""))
    return pages.select(
        "page_id",
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )


def hash_rules(rules: DataFrame, prefix_bytes: int = 4) -> DataFrame:
    """Return one row per distinct ``rule``, with its ``digest`` and ``prefix``.

    Rules without a host or verdict are ignored, and a rule without a path matches every path.
    Conflicting verdicts resolve to block. A rule that could never match, or whose verdict is
    neither allow nor block, fails the job.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("a hash prefix has 1 to 7 bytes")
    cleaned = rules.filter("host != '' AND verdict IS NOT NULL").select(
        _ascii_lower(col("host")).alias("host"),
        expr("coalesce(path, '') AS path"),
        "verdict",
    )
    is_valid = "verdict IN ('allow', 'block') AND host NOT LIKE '%/%' AND left(path, 1) IN ('', '/')"
    error_expr = (
        "raise_error(concat_ws(' ', 'malformed URL rule:', verdict, host, path))"
    )
    deduplicated = cleaned.groupBy(
        expr(f"if({is_valid}, host || path, {error_expr}) AS rule"),
        expr("size(split(host, '[.]')) AS depth"),
        expr("length(path) AS path_length"),
    ).agg(expr("if(bool_or(verdict = 'block'), 'block', 'allow') AS verdict"))
    return _with_digest(deduplicated, "rule", prefix_bytes)


def _build_lookup_expressions(
    depths: list[int], dir_lengths: list[int], other_lengths: list[int]
) -> Column:
    """Combine host suffixes and path prefixes, using only depths and lengths found in the rules."""

    def to_sql_array(values: list[int]) -> str:
        return f"CAST(array({', '.join(map(str, sorted(values)))}) AS array<int>)"

    hosts = f"array_distinct(transform({to_sql_array(depths)}, n -> substring_index(host, '.', -n)))"
    dir_ends = f"filter({to_sql_array(dir_lengths)}, n -> substr(path, n, 1) = '/')"
    other_ends = f"filter({to_sql_array(other_lengths)}, n -> n <= length(path))"
    with_hosts = f"n -> transform({hosts}, suffix -> suffix || substr(path, 1, n))"
    return expr(f"flatten(transform(concat({dir_ends}, {other_ends}), {with_hosts}))")


def _with_digest(df: DataFrame, column: str, prefix_bytes: int) -> DataFrame:
    hashed = df.withColumn("digest", unhex(sha2(column, 256)))
    prefix = conv(F.hex(substring("digest", 1, prefix_bytes)), 16, 10).cast("bigint")
    return hashed.withColumn("prefix", prefix)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
