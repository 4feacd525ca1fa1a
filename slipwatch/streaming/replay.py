"""Replay historical data as a stream, to backfill or test a streaming job."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from slipwatch.session import build_stateful_session
from slipwatch.sources.catalog import Source, Sources
from slipwatch.sources.files import Folder
from slipwatch.sources.layouts import SOURCES, TableSpec
from slipwatch.sources.outputs import Outputs
from slipwatch.streaming.feeds import read_feed

DEFAULT_NUM_BATCHES = 3

# A batch is split into one file per core, as long as each file gets about this many rows.
_MIN_ROWS_PER_FILE = 50_000

# A watermark evicts state only between batches, so a stateful job holds two full batches in memory.
# Each batch is therefore capped at about this many rows per core.
_MOST_STATEFUL_ROWS = 200_000

# Replay state can be rebuilt from the feed, so retain few versions and skip checksum files.
_MINIMAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.minBatchesToRetain": "2",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


class Replay:
    """Streams tables in about ``batches`` micro-batches each, for a job writing to ``outputs``.

    For a ``stateful`` job, large inputs are split into more batches to keep state bounded.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        target: str | None,
        batches: int,
        stateful: bool = False,
    ):
        self.spark = spark
        self.batches = batches
        self.stateful = stateful
        self.sources = Sources.of(spark, source)
        self.outputs = Outputs(spark, target)
        self._reader = build_stateful_session(spark) if stateful else spark
        if stateful:
            for key, value in _MINIMAL_CHECKPOINT_CONF.items():
                self._reader.conf.set(key, value)

    def table(self, name: str) -> DataFrame:
        """Stream a source table in file order.

        The table is copied first if it has too few files or no plain path, or the job is stateful.
        """
        df = self.sources[name]
        path = self.sources.plain_path(name)
        num_files = len(df.inputFiles())
        if path and num_files >= self.batches and not self.stateful:
            return self._stream(path, SOURCES[name], num_files)
        return self.copy(df, SOURCES[name], name)

    def copy(
        self, rows: DataFrame, spec: TableSpec, name: str, order_by: str | None = None
    ) -> DataFrame:
        """Write ``rows`` to a feed under the target and stream it. Restarts reuse the same feed."""
        path = f"{self.outputs.folder}/feeds/{name}"
        folder = Folder(self.spark, path)
        if not folder.holds("_SUCCESS"):
            num_rows = rows.count()
            num_cores = self.spark.sparkContext.defaultParallelism
            num_files = self.batches * min(
                num_cores, 1 + num_rows // (self.batches * _MIN_ROWS_PER_FILE)
            )
            if self.stateful:
                num_files = max(num_files, ceil(num_rows / _MOST_STATEFUL_ROWS))
            if order_by:
                writer = rows.repartitionByRange(num_files, order_by).write
            else:
                writer = rows.write.option(
                    "maxRecordsPerFile", ceil(num_rows / num_files)
                )
            writer.parquet(path, mode="append")
            folder.date_in_name_order()
        return self._stream(path, spec, len(folder.names()))

    def _stream(self, path: str, spec: TableSpec, num_files: int) -> DataFrame:
        files_per_batch = max(1, round(num_files / self.batches))
        if self.stateful:
            files_per_batch = min(
                files_per_batch, self.spark.sparkContext.defaultParallelism
            )
        return read_feed(self._reader, path, spec, files_per_batch)
