"""Tests for stored tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from slipwatch.sources.files import Folder
from slipwatch.sources.layouts import TableSpec
from slipwatch.sources.scratch import new_scratch_path, short_lived_stages, stage_result
from slipwatch.sources.table import StoredTable
from tests.support import collect_sorted_rows

TABLE_SPEC = TableSpec.of("id bigint, note string", skip_by="id")


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table"), TABLE_SPEC)


def make_notes_df(spark, start, end, note):
    return spark.range(start, end, numPartitions=1).select(
        lit(note).alias("note"), "id"
    )


def test_missing_table_reads_as_empty_with_declared_schema(table):
    assert not table.exists()
    assert table.read().dtypes == [("id", "bigint"), ("note", "string")]
    table.create_if_absent()
    assert table.exists() and table.read().isEmpty()


def test_commits_and_load_ids_are_visible_to_another_reader(spark, table):
    reader = StoredTable(spark, table.path, TABLE_SPEC)
    table.append(make_notes_df(spark, 0, 1, "a"), ["first"])
    table.append(make_notes_df(spark, 0, 1, "b"), ["second"])
    snapshot_df = reader.read()
    assert reader.has_load("first") and reader.has_load("second")

    table.replace(make_notes_df(spark, 5, 6, "c"), ["third"])
    assert collect_sorted_rows(reader.read()) == [(5, "c")]
    assert reader.has_load("third") and not reader.has_load("first")
    assert collect_sorted_rows(snapshot_df) == [(0, "a"), (0, "b")]
    assert len(table.unused_folders()) == 2


def test_compaction_preserves_rows_and_load_ids(spark, table):
    table.append(make_notes_df(spark, 0, 1, "a"), ["first"])
    table.append(make_notes_df(spark, 1, 2, "b"))
    table.compact()
    assert collect_sorted_rows(table.read()) == [(0, "a"), (1, "b")] and table.has_load(
        "first"
    )
    assert len(table.unused_folders()) == 2


def test_append_rejects_schema_mismatch(spark, table):
    table.create_if_absent()
    with pytest.raises(ValueError, match="other columns: id bigint, note string"):
        StoredTable(spark, table.path, TableSpec.of("id bigint")).append(spark.range(1))
    assert table.read().isEmpty()


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(make_notes_df(spark, 0, 1, "a"))
    failing_df = spark.range(100).selectExpr(
        "id", "if(id = 99, raise_error('lost'), 'b') AS note"
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_df, ["failed"])
    assert collect_sorted_rows(table.read()) == [(0, "a")] and not table.has_load(
        "failed"
    )


def test_upsert_rewrites_only_affected_files(spark, table):
    table.append(make_notes_df(spark, 0, 2, "a"))
    unaffected_files = set(table.read().inputFiles())
    table.append(make_notes_df(spark, 10, 12, "b"))
    table.replace_keys(spark.range(11, 13), make_notes_df(spark, 11, 13, "c"))
    assert collect_sorted_rows(table.read()) == [
        (0, "a"),
        (1, "a"),
        (10, "b"),
        (11, "c"),
        (12, "c"),
    ]
    assert unaffected_files < set(table.read().inputFiles())
    assert len(table.unused_folders()) == 1


def test_replace_where_keeps_rows_when_predicate_is_null(spark, table):
    table.append(
        make_notes_df(spark, 0, 1, None)
        .union(make_notes_df(spark, 1, 2, "old"))
        .coalesce(1)
    )
    table.replace_where(col("note") == "old", make_notes_df(spark, 2, 3, "new"))
    assert collect_sorted_rows(table.read()) == [(0, None), (2, "new")]


def test_second_writer_of_a_version_fails(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.names() == ["1.json"] and folder.read_text("1.json") == "first"


def test_only_short_lived_stages_are_removed(spark):
    def get_input_paths(staged_df):
        return [Path(uri.removeprefix("file://")) for uri in staged_df.inputFiles()]

    retained_files = get_input_paths(stage_result(spark.range(3), "lasting"))
    with short_lived_stages(spark):
        temp_files = get_input_paths(stage_result(spark.range(3), "passing"))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        file.exists() and file.is_relative_to(checkpoint_dir) for file in retained_files
    )
    assert temp_files and not any(file.exists() for file in temp_files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )
