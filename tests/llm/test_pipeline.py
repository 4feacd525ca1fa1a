"""End-to-end pipeline tests and empty-input tests for every job. The credential used is fake."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from slipwatch.llm import queries
from slipwatch.sources.scratch import stage_result
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    documents,
    generate_words,
    table,
    write,
)
from tests.support import assert_same_rows, collect_sorted_rows


def test_each_stage_produces_expected_rows(spark, tmp_path, encode):
    rng = random.Random(0)
    clean_text, null_id_text, benchmark_text, prefix = (
        " ".join(generate_words(rng, 100)) for _ in range(4)
    )
    redacted = [(1, clean_text), (None, null_id_text), (3, f"{prefix} [REDACTED]")]
    decontaminated = [*redacted[:2], (3, f"{prefix} password=made-up-value")]
    deduplicated = [
        *decontaminated,
        (4, " ".join([*generate_words(rng, 30), benchmark_text])),
    ]
    near_duplicate = " ".join(replace_random_words(rng, clean_text.split(), 1))
    markup_text = clean_text.replace(" ", " | ")
    high_quality = [
        *deduplicated,
        (1, clean_text),
        (5, clean_text.upper()),
        (6, near_duplicate),
    ]
    low_quality = [
        *enumerate(EDGE_CASE_TEXTS, start=10),
        (7, markup_text),
        (1, None),
        (None, None),
    ]
    data_dir = write(
        tmp_path, benchmark=pa.table({"item_id": [1], "text": [benchmark_text]})
    )

    docs = documents(spark, high_quality + low_quality)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), expected in zip(
        filters, (high_quality, deduplicated, decontaminated, redacted), strict=True
    ):
        result_df = stage_result(stage(spark, docs, data_dir), name)
        assert result_df.dtypes == docs.dtypes
        assert_same_rows(
            collect_sorted_rows(result_df),
            collect_sorted_rows(documents(spark, expected)),
        )
        docs = result_df

    tokens_by_doc = defaultdict(list)
    for doc_id, _, piece in collect_sorted_rows(
        pack(spark, docs, data_dir), "doc_id", "start", "ids"
    ):
        tokens_by_doc[doc_id] += np.frombuffer(piece, "<u4").tolist()
    assert tokens_by_doc == {doc_id: [*encode(text), 0] for doc_id, text in redacted}


def test_sample_keeps_most_good_documents_and_drops_contaminated_ones(spark, sample):
    packed_ids = set(collect_sorted_rows(corpus_pipeline.run(spark, sample), "doc_id"))
    labels_df = queries.read_table(spark, sample, "labels")
    good_ids, bad_ids = (
        set(collect_sorted_rows(labels_df.filter(f"quality = {label}"), "doc_id"))
        for label in (1, 0)
    )
    assert len(good_ids & packed_ids) > 0.75 * len(good_ids) and len(
        bad_ids & packed_ids
    ) < 0.25 * len(bad_ids)
    contaminated_df = queries.benchmark_leaks(spark, sample).filter("contaminated")
    assert packed_ids.isdisjoint(collect_sorted_rows(contaminated_df, "doc_id"))


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, target, monkeypatch
):
    texts = [" ".join(generate_words(random.Random(seed), 50)) for seed in range(2)]
    benchmark = pa.table({"item_id": [1], "text": texts[:1]})
    data_dir = write(
        tmp_path, documents=table(enumerate([*texts, "short"])), benchmark=benchmark
    )
    first_stage, *_, last_stage = corpus_pipeline.STAGES

    def interrupt(*_):
        raise InterruptedError

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, (last_stage[0], interrupt)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, target)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first_stage[0], interrupt), last_stage]
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir, target), "doc_id"
    ) == [(0,), (1,)]


@pytest.mark.parametrize("job", [*queries.JOBS, corpus_pipeline.run])
def test_empty_tables_produce_empty_result(spark, tmp_path, job):
    empty_table = table([]).select(["doc_id", "text"])
    benchmark, pages = (
        empty_table.rename_columns(names)
        for names in (["item_id", "text"], ["page_id", "url"])
    )
    data_dir = write(tmp_path, documents=table([]), benchmark=benchmark, pages=pages)
    assert collect_sorted_rows(job(spark, data_dir)) == []
