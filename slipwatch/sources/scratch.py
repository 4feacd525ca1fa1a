"""Intermediate data in the cluster's shared directory, where it survives executor loss.

A returned DataFrame may still read a staged result, so those are kept until the application ends.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from slipwatch.session import run_concurrently
from slipwatch.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_temp_paths: ContextVar[list[str]] = ContextVar("short_lived")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A path that nothing has used yet, inside ``spark.checkpoint.dir``."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        temp_dir = Path(tempfile.mkdtemp(prefix="slipwatch-")).as_uri()
        Folder(spark, temp_dir).remove_at_exit()
        context.setCheckpointDir(temp_dir)
        checkpoint_dir = context.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/slipwatch-{context.applicationId}/{purpose}-{uuid4().hex}"


def stage_result(
    rows: DataFrame,
    purpose: str,
    reader: SparkSession | None = None,
    folders: str | None = None,
) -> DataFrame:
    """Materialize ``rows`` as Parquet and read them back in ``reader`` or their own session.

    This truncates the lineage like ``checkpoint()``. Parquet also gives Spark size statistics
    for choosing a join strategy, and allows column pruning in downstream reads.
    ``folders`` optionally names a low-cardinality partition column, for partition pruning.
    """
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.parquet(path, partitionBy=folders)
    if (staged_paths := _temp_paths.get(None)) is None:
        Folder(spark, path).remove_at_exit()
    else:
        staged_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_concurrently(**named_dfs: DataFrame) -> list[DataFrame]:
    """Stage independent DataFrames concurrently, using each keyword as the ``purpose``."""
    spark = next(iter(named_dfs.values())).sparkSession
    return run_concurrently(
        spark, *(partial(stage_result, named_dfs[name], name) for name in named_dfs)
    )


@contextmanager
def short_lived_stages(spark: SparkSession) -> Iterator[None]:
    """Delete results staged inside the block on exit, so a stream does not leak scratch files."""
    staged_paths: list[str] = []
    token = _temp_paths.set(staged_paths)
    try:
        yield
    finally:
        _temp_paths.reset(token)
        for path in staged_paths:
            Folder(spark, path).remove()
