"""Corpus preprocessing pipeline, from raw documents to packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns, regardless of their names. Empty input
produces empty output, and null ids are treated as regular ids.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from slipwatch.llm.decontamination import drop_contaminated
from slipwatch.llm.near_duplicates import drop_near_duplicates
from slipwatch.llm.packing import pack_documents
from slipwatch.llm.quality import drop_low_quality
from slipwatch.llm.queries import read_table
from slipwatch.llm.secret_scan import redact_secrets
from slipwatch.llm.stages import PersistentStages, ScratchStages


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality sources and documents, including null and empty documents."""
    return drop_low_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate near duplicates and identical rows, keeping the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least half of a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` for modified texts. No rows are dropped."""
    return redact_secrets(docs, length="n_chars" if "n_chars" in docs.columns else None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences and return the segments with ids and checksums."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages in order, materializing each output before the next stage reads it.

    If ``target`` is set, all stage outputs are persisted in that directory, and an interrupted run
    resumes after its last completed stage. Otherwise, each output is deleted as soon as the next
    one is written.
    """
    docs = read_table(spark, sf_dir)
    if target:
        store = PersistentStages(
            spark, target, [docs, read_table(spark, sf_dir, "benchmark")]
        )
    else:
        store = ScratchStages(spark)
    for name, stage in STAGES:
        docs = store.result(name, partial(stage, spark, docs, sf_dir))
    return docs
