"""Pack tokenised documents into training sequences using minimum bin slack bin packing.

Each document is split into full windows, which are never shuffled, and at most one shorter
*remainder*. Packing the remainders depends only on their lengths, so the plan is computed from a
length histogram whose size is bounded by the window size, regardless of corpus size. Spark then
indexes the remainders within each length and derives each one's position from its index.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    row_number,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)

from slipwatch.llm.arrays import (
    sizes_to_offsets,
    parent_row_indices,
    concat_ranges,
    to_binary_array,
)
from slipwatch.llm.batches import (
    ROW_KEY,
    Columns,
    map_partitions,
    row_key,
    iter_slices,
    sanitized_text,
)
from slipwatch.llm.encoding import ID_BYTES, encoder_for, broadcast_tokenizer
from slipwatch.llm.texts import Texts
from slipwatch.sources.literals import create_local_df
from slipwatch.sources.scratch import stage_result

# Salting limits for indexing pieces of one length: minimum buckets and approximate maximum size.
_MIN_GROUPS = 64
_MAX_ROWS_PER_GROUP = 50_000

_SLOT_SCHEMA = (
    "length bigint, first_number bigint, end_number bigint, per_window bigint, "
    "first_position bigint, stride bigint"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    window: int = 1024,
    end_id: int = 0,
    max_slack: int = 8,
) -> DataFrame:
    """Split documents into pieces and assign each a ``sequence_id`` and an ``offset`` within it.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``;
    ``ids`` stores them as little-endian 32-bit integers. Sequences are numbered from 0 and filled
    contiguously. Every row is packed and terminated with ``end_id``, including duplicates and rows
    with a null id. Null or empty text yields only ``end_id``. Partitioning affects only the order
    of the sequences.

    Args:
        tokenizer_path: Path to a ``tokenizers`` file; see ``broadcast_tokenizer``.
        max_slack: Maximum padding in any sequence except the last. Remainders that cannot be packed
            within this limit are concatenated and split again at window boundaries. Pass
            ``window`` to avoid splitting any document that fits in one window.
    """
    pieces = stage_result(
        _split_documents(docs, tokenizer_path, window, end_id), "pieces"
    )
    full_df, n_full = _place_whole_windows(
        pieces.filter(col("length") == window), window
    )
    remainders = _place_remainders(
        pieces.filter(col("length") < window), window, max_slack
    )
    remainders = remainders.withColumn("position", col("position") + n_full * window)
    return _split_at_window_boundaries(
        full_df.unionByName(remainders, allowMissingColumns=True), window
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, piece lengths and document ids."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "ids"))
    )
    token_ids = expr("aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids))")
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(token_ids, window * ID_BYTES, padding).alias("ids"),
            col("pieces.length").alias("lengths"),
            col("pieces.doc_id").alias("doc_ids"),
        )
    )


def plan_windows(
    histogram: Mapping[int, int], window: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (a multiset of lengths) and the number of windows that use it.

    Each window is seeded with the longest remaining piece, as it is the hardest to place later
    (Fleszar and Hindi, 2002). A pattern stays optimal while enough pieces remain, so it is reused
    as many times as possible.
    """
    remaining = Counter(dict(sorted(histogram.items(), reverse=True)))
    while remaining := +remaining:
        longest = Counter([next(iter(remaining))])
        pattern = longest + solve_subset_sum(
            remaining - longest, window - next(iter(longest))
        )
        repeats = min(remaining[length] // count for length, count in pattern.items())
        remaining.subtract(
            {length: count * repeats for length, count in pattern.items()}
        )
        yield pattern, repeats


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the piece counts by length that maximise total length within ``capacity``.

    Bit ``s`` of ``reachable`` is set if a subset of the pieces seen so far sums to ``s``. Ties are
    broken by using the fewest pieces of the lengths that appear later in ``available``.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in available.items():
        history.append((length, reachable))
        for _ in range(min(count, capacity // length)):
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    selected = Counter()
    remaining = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not (prev_reachable >> remaining) & 1:
            selected[length] += 1
            remaining -= length
    return selected


def _split_documents(
    docs: DataFrame, tokenizer_path: str | None, window: int, end_id: int
) -> DataFrame:
    """Split documents into full windows, indexed by ``serial`` per ``task``, and remainders."""
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        last_serial = -1
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            encoded = encoder_for(tokenizer_bc.value).encode(Texts(chunk["text"]))
            ids = np.insert(encoded.ids, encoded.bounds[1:], end_id)
            n_tokens = np.diff(encoded.bounds) + 1
            n_pieces = -(-n_tokens // window)
            doc_idx = parent_row_indices(n_pieces)
            starts = window * concat_ranges(0, n_pieces)
            lengths = np.minimum(n_tokens[doc_idx] - starts, window)
            serials = last_serial + np.cumsum(lengths == window)
            last_serial = serials[-1]
            pieces = to_binary_array(ids, sizes_to_offsets(lengths))
            yield chunk["row_key"].take(doc_idx), starts, lengths, n_tokens[
                doc_idx
            ], serials, pieces

    schema = f"{ROW_KEY}, start bigint, length bigint, doc_tokens bigint, serial bigint, ids binary"
    pieces = map_partitions(
        docs.select(row_key(), sanitized_text()), split_partition, schema
    )
    return pieces.withColumn("task", spark_partition_id())


def _place_whole_windows(pieces: DataFrame, window: int) -> tuple[DataFrame, int]:
    """Add a global token ``position`` using per-task counts, and also return the window count."""
    counts = dict(sorted(pieces.groupBy("task").count().collect()))
    task_offsets = zip(counts, accumulate(counts.values(), initial=0), strict=False)
    offsets_df = create_local_df(
        pieces.sparkSession, "task int, earlier bigint", task_offsets
    )
    position = (col("earlier") + col("serial")) * window
    positioned_df = pieces.join(broadcast(offsets_df), "task").withColumn(
        "position", position
    )
    return positioned_df, sum(counts.values())


def _place_remainders(pieces: DataFrame, window: int, max_slack: int) -> DataFrame:
    """Add a token ``position`` relative to the start of the remainder sequences."""
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = create_local_df(
        pieces.sparkSession, _SLOT_SCHEMA, _plan_slots(histogram, window, max_slack)
    )
    n_buckets = max(
        _MIN_GROUPS, ceil(max(histogram.values(), default=0) / _MAX_ROWS_PER_GROUP)
    )
    assigned_df = (
        _number_within_lengths(pieces, n_buckets)
        .join(broadcast(slots), "length")
        .filter("number >= first_number AND number < end_number")
        .withColumn("turn", expr("number - first_number"))
    )
    position = (
        "first_position + (turn DIV per_window) * stride + (turn % per_window) * length"
    )
    return assigned_df.withColumn("position", expr(position))


def _plan_slots(
    histogram: Mapping[int, int], window: int, max_slack: int
) -> Iterator[tuple]:
    """Yield slots mapping runs of equal-length pieces to positions in the concatenated output."""

    def total_length(pattern: Counter) -> int:
        return sum(length * count for length, count in pattern.items())

    def exceeds_slack(pattern: Counter) -> bool:
        return window - total_length(pattern) > max_slack

    position, next_index = 0, Counter()
    for pattern, repeats in sorted(
        plan_windows(histogram, window), key=lambda p: exceeds_slack(p[0])
    ):
        stride = total_length(pattern) if exceeds_slack(pattern) else window
        offset = 0
        for length, count in pattern.items():
            first_index = next_index[length]
            next_index[length] += count * repeats
            yield length, first_index, next_index[
                length
            ], count, position + offset, stride
            offset += length * count
        position += stride * repeats


def _number_within_lengths(pieces: DataFrame, n_buckets: int) -> DataFrame:
    """Number pieces from 0 within each length, salting to avoid skew on common lengths."""
    salted_df = pieces.withColumn(
        "salt", expr(f"pmod(xxhash64(row_key, start), {n_buckets})")
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    sizes = salted_df.groupBy("length", "salt").count()
    offsets_df = sizes.select(
        "length", "salt", (running_total - col("count")).alias("earlier")
    )
    rank = row_number().over(
        Window.partitionBy("length", "salt").orderBy("row_key", "start")
    )
    joined_df = salted_df.join(offsets_df.hint("shuffle_hash"), ["length", "salt"])
    return joined_df.withColumn("number", col("earlier") + rank - 1)


def _split_at_window_boundaries(pieces: DataFrame, window: int) -> DataFrame:
    head = f"least(length, {window} - position % {window})"
    parts = pieces.selectExpr(
        "*", f"stack(2, 0L, {head}, {head}, length - {head}) AS (skip, size)"
    )
    return parts.filter("size > 0").selectExpr(
        "row_key.doc_id",
        "start + skip AS start",
        "size AS length",
        "doc_tokens",
        f"(position + skip) DIV {window} AS sequence_id",
        f"(position + skip) % {window} AS offset",
        f"substring(ids, int({ID_BYTES} * skip + 1), int({ID_BYTES} * size)) AS ids",
    )
