"""Parquet file stream readers and ``foreachBatch`` helpers.

Jobs that must accept arbitrarily late rows keep their state in stored tables rather than in the
state store. That state is unbounded, and a table does not need to be loaded into memory.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from slipwatch.sources.catalog import Sources
from slipwatch.sources.layouts import ROW_DATE_COL, TableSpec
from slipwatch.sources.outputs import Outputs
from slipwatch.sources.scratch import short_lived_stages


def read_feed(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in a folder, with their declared schema."""
    reader = _build_file_reader(spark).schema(spec.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder).select(*spec.names)


def read_site_feed(
    spark: SparkSession, folder: str, sources: Sources, name: str
) -> DataFrame:
    """Stream files in a site table's schema, mapped to the canonical column names and types."""
    raw_df = _build_file_reader(spark).schema(sources.site_schema(name)).parquet(folder)
    return sources.adopt(name, raw_df).drop(ROW_DATE_COL)


def with_arrival_time(feed: DataFrame) -> DataFrame:
    """Add ``arrival_ts``, the source file's modification time in the session time zone."""
    modified_ts = col("_metadata.file_modification_time").cast("timestamp_ntz")
    return feed.withColumn("arrival_ts", modified_ts)


def user_cluster_key() -> Column:
    """Hash ``user_id`` into a clustering key, so a batch can skip the files of other users."""
    return F.hash("user_id").alias("user_no")


def union_orders_and_edits(orders: DataFrame, edits: DataFrame) -> DataFrame:
    """Union the two feeds, so a single query reads both and commits their offsets together."""
    return orders.withColumn("is_order", lit(True)).unionByName(
        edits.withColumn("is_order", lit(False)), allowMissingColumns=True
    )


def build_foreach_batch_writer(
    stream: DataFrame,
    outputs: Outputs,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch(df, load_id)`` and checkpoints under the target.

    An interrupted micro-batch is retried with the same rows and ``load_id``. ``process_batch``
    should write the rows once and continue from the written copy. Any results it stages are
    removed after the batch.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_stages(outputs.spark):
            process_batch(batch_df, f"{name} #{batch_id}")

    checkpoint = f"{outputs.folder}/checkpoints/{name}"
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        run_batch
    )


def run_available_now(writer: DataStreamWriter) -> StreamingQuery:
    """Process all currently available input, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query


def _build_file_reader(spark: SparkSession) -> DataStreamReader:
    """Build a stream reader with an effectively unlimited ``maxFileAge``.

    By default, Spark ignores files more than a week older than the newest one.
    """
    return spark.readStream.option("maxFileAge", "36500d")
