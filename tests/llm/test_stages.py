from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from slipwatch.llm.queries import read_table
from slipwatch.llm.stages import PersistentStages, ScratchStages
from slipwatch.sources.scratch import stage_result
from tests.llm.corpus import table, write
from tests.support import collect_sorted_rows


def get_input_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scratch_space_keeps_only_the_latest_result(spark):
    stages = ScratchStages(spark)
    intermediate_dfs = []
    first_df = stages.result("first", lambda: spark.range(5))

    def run_second_stage():
        intermediate_dfs.append(stage_result(first_df.filter("id > 2"), "working"))
        return intermediate_dfs[0]

    second_df = stages.result("second", run_second_stage)
    assert [
        get_input_folder(df).exists() for df in (first_df, *intermediate_dfs, second_df)
    ] == [False, False, True]
    assert collect_sorted_rows(second_df) == [(3,), (4,)]


def test_failed_stage_is_retried_and_completed_stage_is_skipped(spark, target):
    def run_stage(id_expr):
        stages = PersistentStages(spark, target, [])
        return collect_sorted_rows(
            stages.result("only", lambda: spark.range(2).selectExpr(f"{id_expr} AS id"))
        )

    with pytest.raises(PySparkException, match="stopped"):
        run_stage("if(id = 0, id, raise_error('stopped'))")
    assert run_stage("id") == run_stage("id + 10") == [(0,), (1,)]


def test_existing_target_rejects_changed_inputs(spark, tmp_path, target):
    data_dir = write(tmp_path, documents=table([(1, "one")]))
    for _ in range(2):
        PersistentStages(spark, target, [read_table(spark, data_dir)])
    write(tmp_path, documents=table([(1, "one"), (2, "two")]))
    with pytest.raises(ValueError, match="other input files"):
        PersistentStages(spark, target, [read_table(spark, data_dir)])
