"""Helpers for applying vectorized functions to documents in size-bounded Arrow batches."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slipwatch.llm.arrays import sizes_to_offsets

# Intermediate arrays take roughly a dozen times the memory of the input text.
SLICE_BYTES = 2 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

ROW_KEY = "row_key struct<doc_id: bigint, text_hash: bigint>"

Columns = Sequence[pa.Array | np.ndarray | list]


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` with invalid UTF-8 replaced by the Unicode replacement character."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def row_key() -> Column:
    """Return the join key linking results to documents, even when ids are null or duplicated."""
    text_hash = xxhash64(col("text").cast("string")).alias("text_hash")
    return struct(doc_id(), text_hash).alias("row_key")


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column into slices of about ``target_bytes`` without splitting any single text."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    _, starts = np.unique(
        sizes_to_offsets(lengths)[:-1] // target_bytes, return_index=True
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns in ``ddl`` schema order."""
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=large_types)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Apply ``func`` to batch slices bounded by the size of their ``text`` column."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield func(batch[row_slice])

    return map_partitions(df, process_slices, ddl)


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and add this checkout to the Python workers' ``PYTHONPATH``.

    Several copies of each batch are held off-heap, so large batches can get an executor killed for
    exceeding its memory limit. A batch size already configured on the session is not overridden.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 2 * SLICE_BYTES)
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
