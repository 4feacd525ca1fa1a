"""Spark session creation and concurrent execution of independent jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    "spark.app.name": "slipwatch",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single search overflows the default codegen cache, and streaming jobs rerun the search.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(conf_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Results are independent of its config, including the time zone."""
    conf = SparkConf().setAll(
        [*{**DEFAULT_SPARK_CONF, **(conf_overrides or {})}.items()]
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()


def build_stateful_session(spark: SparkSession) -> SparkSession:
    """Copy the session for stateful streaming, with one shuffle partition per core.

    Each partition commits its own state files in every micro-batch and is never coalesced, so the
    high partition counts suited to large batch jobs would slow down small batches. Only the latest
    state version is retained in memory, since the previous one still contains the expired rows.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    )
    session.conf.set("spark.sql.streaming.maxBatchesToRetainInMemory", 1)
    return session


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run a small number of independent jobs concurrently to improve cluster utilization."""
    wrap_thread_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, wrap_thread_target(job)) for job in jobs
        ]
        return [future.result() for future in futures]
