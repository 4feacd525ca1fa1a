import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from slipwatch.llm.__main__ import build_parser, main
from slipwatch.llm.queries import JOBS
from tests.llm.corpus import write
from tests.support import collect_sorted_rows


def test_help_lists_every_job_with_description():
    help_text = build_parser().format_help()
    assert (
        all(job.__name__ in help_text for job in JOBS) and "Allow or block" in help_text
    )


def test_job_writes_output_and_fails_if_it_already_exists(spark, tmp_path, target):
    pages = pa.table(
        {"page_id": [1, 2], "url": ["http://example.net/x", "http://example.org/x"]}
    )
    argv = [
        "url_verdicts",
        "--source",
        write(tmp_path, pages=pages),
        "--output",
        target,
    ]
    main(argv)
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv)
    assert collect_sorted_rows(spark.read.parquet(target), "page_id", "verdict") == [
        (1, "block"),
        (2, "allow"),
    ]
