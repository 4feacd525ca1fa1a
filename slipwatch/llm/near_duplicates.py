"""Near-duplicate clustering using circulant MinHash, LSH banding and exact Jaccard similarity.

Documents with identical shingle sets collapse into one *node*, so exact duplicates add no further
cost. Nodes that share an LSH bucket are candidates, but a bucket's pairs are never enumerated:

1. Each member (a *follower*) is compared with the bucket's most central node (its *leader*). This
   resolves a cluster of near-duplicates in a linear number of comparisons.
2. If a bucket's members still span several components, for example because they only share
   boilerplate, it may contain more edges. Its members go through a prefix filter (Xiao et al.,
   2008), which finds all such edges from their rarest shingles.

Bucket sizes are therefore never capped, and the clusters match those from comparing all candidates.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    desc,
    expr,
    max_by,
    monotonically_increasing_id,
    row_number,
    size,
)

from slipwatch.llm.arrays import sizes_to_offsets, to_list_array
from slipwatch.llm.batches import ROW_KEY, Columns, map_slices, row_key, sanitized_text
from slipwatch.llm.components import label_components
from slipwatch.llm.joins import BloomFilter, Salting, drop_rejected_rows
from slipwatch.llm.minhash import CirculantMinHash, shingle_sets
from slipwatch.sources.scratch import stage_result


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard threshold (in percent) and MinHash settings for matching documents."""

    shingle_words: int = 5
    min_percent: int = 75
    minhash: CirculantMinHash = CirculantMinHash()

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "a shingle has a word at least, and a link 1 to 100 percent"
            )


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Each connected component is identified by its smallest ``doc_id``, and that document is kept.
    Null or blank texts never match. Null ids sort last. Rows with the same id and text get the same
    result, while rows that share only an id are treated as separate documents.
    """
    texts = docs.select(row_key(), sanitized_text())
    signatures = stage_result(_sign(texts, config), "signatures")
    nodes = stage_result(_deduplicate_shingle_sets(signatures), "nodes")
    representatives = _select_representatives(
        nodes, _cluster_nodes(texts, nodes, config)
    )
    assignments = Salting.from_counts(nodes, "digest", "copies").join(
        signatures.filter("n_shingles > 0"), representatives, by="row_key", how="left"
    )
    assignments = assignments.unionByName(
        signatures.filter("n_shingles = 0"), allowMissingColumns=True
    )
    return assignments.selectExpr(
        "row_key.doc_id",
        "n_shingles",
        "coalesce(keeper, row_key).doc_id AS component_id",
        "coalesce(keeper = row_key, true) AS kept",
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per component, preserving all columns. Repeated rows are also deduplicated."""
    assignments = group_near_duplicates(docs, config).select("row_key", "kept")
    keep_flags = stage_result(assignments, "verdicts")
    duplicate_keys = (
        keep_flags.filter("kept").groupBy("row_key").count().filter("count > 1")
    )
    return drop_rejected_rows(docs, keep_flags.filter("NOT kept"), duplicate_keys)


def _sign(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        sets = list(shingle_sets(batch["text"], config.shingle_words))
        minhash = config.minhash
        buckets = minhash.buckets(
            np.array([minhash.signature(shingles) for shingles in sets])
        )
        return (
            batch["row_key"],
            [len(shingles) for shingles in sets],
            [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            to_list_array(buckets.ravel(), minhash.bands * np.arange(len(sets) + 1)),
        )

    ddl = f"{ROW_KEY}, n_shingles bigint, digest binary, buckets array<bigint>"
    return map_slices(texts, compute_signatures, ddl)


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Assign a node id to each distinct non-empty shingle set and record its ``first`` document."""
    return (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            expr("min(struct(row_key.doc_id IS NULL AS unnamed, row_key)) AS first"),
            count("*").alias("copies"),
            any_value("n_shingles").alias("size"),
            any_value("buckets").alias("buckets"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _select_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each ``digest`` with an edge or multiple documents to its representative (``keeper``)."""
    linked_nodes = nodes.join(components, "node").select("digest", "first", "component")
    linked_nodes = stage_result(linked_nodes, "linked")
    representatives = linked_nodes.groupBy("component").agg(
        F.min("first").row_key.alias("keeper"), count("*").alias("nodes")
    )
    representatives = stage_result(representatives, "keepers")
    near_duplicates = Salting.from_counts(representatives, "component", "nodes").join(
        linked_nodes, representatives, by="digest"
    )
    exact_duplicates = nodes.filter("copies > 1").join(components, "node", "left_anti")
    return near_duplicates.select("digest", "keeper").union(
        exact_duplicates.select("digest", "first.row_key")
    )


def _cluster_nodes(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one edge."""
    percent = config.min_percent
    node_buckets = nodes.selectExpr("node", "size", "explode(buckets) AS bucket")
    shared_buckets = stage_result(
        node_buckets.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    bucket_salting = Salting.from_counts(shared_buckets, "bucket", "count")
    members = stage_result(
        _get_bucket_members(
            bucket_salting.join(node_buckets, shared_buckets, by="node"), nodes
        ),
        "members",
    )
    sets = _stage_shingle_sets(
        texts, members.filter("is_first").select("row_key", "node"), config
    )

    leaders = stage_result(_select_bucket_leaders(members), "leaders")
    followers = bucket_salting.join(
        members.select("bucket", "node", "size"), leaders, by="node"
    )
    followers = stage_result(followers.filter("node != other"), "followers")
    size_filter = (
        f"100 * least(size, other_size) >= {percent} * greatest(size, other_size)"
    )
    leader_salting = Salting.from_counts(leaders, "other", "count")
    components = label_components(
        _confirm(followers.filter(size_filter), sets, leader_salting, percent)
    )

    unresolved = _find_unresolved_followers(followers, components, bucket_salting).join(
        sets, "node"
    )
    unresolved = stage_result(unresolved, "unsettled")
    if unresolved.isEmpty():
        return components
    pairs = stage_result(_pair_by_rare_shingles(unresolved, percent), "pairs")
    unresolved_sets = unresolved.select("node", "shingles")
    new_edges = _confirm(
        pairs, unresolved_sets, Salting.measure(pairs, "other"), percent
    )
    if new_edges.isEmpty():
        return components
    return label_components(new_edges.union(components))


def _get_bucket_members(counted: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return a row per node and shared bucket. ``centrality`` is the sum of the node's bucket sizes."""
    node_window = Window.partitionBy("node")
    return counted.join(nodes.select("node", "first.row_key"), "node").select(
        "bucket",
        "node",
        "size",
        "row_key",
        F.sum("count").over(node_window).alias("centrality"),
        (col("bucket") == F.min("bucket").over(node_window)).alias("is_first"),
    )


def _select_bucket_leaders(members: DataFrame) -> DataFrame:
    """Select each bucket's most central node as the comparison target (``other``) for its members."""
    sort_key = expr("struct(centrality, -size, row_key, node, size)")
    return (
        members.groupBy("bucket")
        .agg(F.max(sort_key).alias("top"), count("*").alias("count"))
        .selectExpr("bucket", "count", "top.node AS other", "top.size AS other_size")
    )


def _stage_shingle_sets(
    texts: DataFrame, node_keys: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Recompute and stage the given nodes' shingle sets, which is cheaper than storing all sets."""

    def compute_shingles(batch: pa.RecordBatch) -> Columns:
        sets = list(shingle_sets(batch["text"], config.shingle_words))
        return batch["node"], to_list_array(
            np.concatenate(sets), sizes_to_offsets([*map(len, sets)])
        )

    candidates = (
        BloomFilter().narrow(texts, node_keys, "row_key").dropDuplicates(["row_key"])
    )
    node_texts = candidates.join(node_keys, "row_key").select("node", "text")
    return stage_result(
        map_slices(node_texts, compute_shingles, "node bigint, shingles array<bigint>"),
        "sets",
    )


def _confirm(
    candidates: DataFrame, sets: DataFrame, by_other: Salting, percent: int
) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose exact Jaccard similarity meets the threshold."""
    pairs = candidates.select("node", "other").distinct()
    paired_sets = by_other.join(
        pairs.join(sets, "node"), sets.toDF("other", "other_shingles"), by="node"
    )
    overlap = "bigint(size(array_intersect(shingles, other_shingles)))"
    is_similar = f"{100 + percent} * {overlap} >= {percent}L * (size(shingles) + size(other_shingles))"
    return stage_result(paired_sets.filter(is_similar).select("node", "other"), "links")


def _find_unresolved_followers(
    followers: DataFrame, components: DataFrame, bucket_salting: Salting
) -> DataFrame:
    """Return the followers that share a bucket with a follower from a different ``component``."""
    assignments = followers.join(components, "node", "left").selectExpr(
        "bucket", "node", "coalesce(component, node) AS component"
    )
    bucket_flags = assignments.groupBy("bucket").agg(
        expr("min(component) < max(component) AS mixed")
    )
    unresolved = bucket_salting.join(
        assignments, bucket_flags.filter("mixed"), by="node", how="left_semi"
    )
    return unresolved.groupBy("node").agg(F.min("component").alias("component"))


def _pair_by_rare_shingles(unresolved: DataFrame, percent: int) -> DataFrame:
    """Return candidate pairs covering every edge between unresolved nodes in different components.

    For each shingle, nodes in the component where it occurs most are never paired with each other.
    Nodes too large or too dissimilar to match any node with that shingle are pruned.
    """
    prefixes = stage_result(_select_prefix_shingles(unresolved, percent), "prefixes")
    component_stats = prefixes.groupBy("shingle", "component").agg(
        count("*").alias("holders"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        count("*").alias("components"),
        F.sum("holders").alias("holders"),
        max_by("component", "holders").alias("main"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    cross_component_shingles = shingle_stats.filter(
        "components > 1 AND least_size <= most_reach"
    )
    cross_component_shingles = stage_result(cross_component_shingles, "contested")
    shingle_salting = Salting.from_counts(
        cross_component_shingles, "shingle", "holders"
    )
    candidates = shingle_salting.join(prefixes, cross_component_shingles, by="node")
    candidates = stage_result(
        candidates.filter("least_size <= reach AND size <= most_reach"), "hopeful"
    )
    node_struct = "struct(node, component, size, reach, component = main AS in_main)"
    minority_nodes = candidates.filter("component != main").selectExpr(
        "shingle", f"{node_struct} AS outsider"
    )
    pairs = shingle_salting.join(
        candidates.selectExpr("shingle", f"{node_struct} AS own"),
        minority_nodes,
        by="own",
    )
    return pairs.filter(
        "(own.in_main OR own.component < outsider.component) "
        "AND own.size <= outsider.reach AND outsider.size <= own.reach"
    ).selectExpr("own.node", "outsider.node AS other")


def _select_prefix_shingles(unresolved: DataFrame, percent: int) -> DataFrame:
    """Select each node's prefix: the shingles that could be the rarest one shared with a match.

    The overlap is limited to that shingle and the more frequent ones. This gives an upper bound on
    the size of the other node, returned as ``reach``.
    """
    node_shingles = unresolved.withColumn("size", size("shingles")).selectExpr(
        "node", "component", "size", "explode(shingles) AS shingle"
    )
    shared_shingles = stage_result(
        node_shingles.groupBy("shingle").count().filter("count > 1"), "shingles"
    )
    with_counts = Salting.from_counts(shared_shingles, "shingle", "count").join(
        node_shingles, shared_shingles, by="node"
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    ranked = with_counts.withColumn(
        "most_shared", row_number().over(frequency_window).cast("bigint")
    )
    max_size_expr = f"({100 + percent} * most_shared) DIV {percent} - size AS reach"
    prefixes = ranked.filter(f"100 * most_shared >= {percent}L * size")
    return prefixes.selectExpr("shingle", "node", "component", "size", max_size_expr)
