"""Stage-level checkpointing, so that a long job can resume after an interruption."""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from slipwatch.sources.files import Folder
from slipwatch.sources.scratch import new_scratch_path, short_lived_stages

_INPUTS_FILE = "inputs.txt"


class ScratchStages:
    """Checkpoints in the cluster's scratch space. Only the latest is retained until the job ends.

    This limits storage use to one stage's input, intermediate data and output.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._latest: Folder | None = None

    def result(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Write a stage's output and read it back. The previous result becomes unreadable."""
        path = new_scratch_path(self._spark, name)
        folder = Folder(self._spark, path)
        folder.remove_at_exit()
        _write(self._spark, compute, path)
        if self._latest is not None:
            self._latest.remove()
        self._latest = folder
        return self._spark.read.parquet(path)


class PersistentStages:
    """Checkpoints in a ``target`` directory that later runs can reuse. Nothing is deleted.

    Each stage attempt writes to its own Parquet directory. A ``<stage>.done`` marker then records
    the completed attempt, so partial output from interrupted attempts is never read. A target is
    tied to a fingerprint of the files behind ``inputs``, and a mismatch raises ``ValueError``.
    """

    def __init__(self, spark: SparkSession, target: str, inputs: Sequence[DataFrame]):
        self._spark = spark
        self._target = target
        self._folder = Folder(spark, target)
        fingerprint = "\n".join(map(_fingerprint_files, inputs))
        if not self._folder.holds(_INPUTS_FILE):
            self._folder.publish_text(_INPUTS_FILE, fingerprint)
        elif self._folder.read_text(_INPUTS_FILE) != fingerprint:
            raise ValueError(
                f"{target} was begun with other input files; name a new target"
            )

    def result(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return a stage's checkpointed output, computing it only if no earlier run completed it."""
        marker = f"{name}.done"
        if not self._folder.holds(marker):
            attempt_dir = f"{name}-{uuid4().hex}"
            _write(self._spark, compute, f"{self._target}/{attempt_dir}")
            self._folder.publish_text(marker, attempt_dir)
        return self._spark.read.parquet(
            f"{self._target}/{self._folder.read_text(marker)}"
        )


def _write(spark: SparkSession, compute: Callable[[], DataFrame], path: str) -> None:
    with short_lived_stages(spark):
        compute().write.parquet(path)


def _fingerprint_files(table: DataFrame) -> str:
    """Return a table's file count and a hash of the file paths, sizes and modification times."""
    fields = ("file_path", "file_size", "file_modification_time")
    files = table.select(*(f"_metadata.{field}" for field in fields)).distinct()
    count, digest = files.selectExpr("count(*)", "hex(bit_xor(xxhash64(*)))").first()
    return f"{count} files, {digest}"
