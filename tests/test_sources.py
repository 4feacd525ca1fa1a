"""Test reading and ingesting a site's source tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from slipwatch import Binding, Sources
from slipwatch.plans.ingest import (
    convert_site_sources,
    ingest_sources,
    read_staged_sources,
)
from slipwatch.plans.search import review_listing
from slipwatch.reports.quality import peek_access_log
from slipwatch.sources.catalog import SourceSchemaError
from slipwatch.sources.layouts import SOURCES
from tests.hospital import Hospital
from tests.support import assert_same_rows, collect_sorted_rows, select


def expected_profile(folder):
    profile = []
    for table, schema in SOURCES.items():
        raw_rows = select(folder, f"SELECT * FROM {table}")
        distinct_rows = set(raw_rows)
        for position, column in enumerate(schema.names):
            null_count = sum(row[position] is None for row in distinct_rows)
            profile.append(
                (table, column, len(raw_rows), len(distinct_rows), null_count)
            )
    return profile


def test_ingest_stages_distinct_rows_unchanged_and_overwrites_on_rerun(
    spark, crowded, empty, target
):
    assert_same_rows(
        collect_sorted_rows(ingest_sources(spark, crowded, target)),
        expected_profile(crowded),
    )
    assert_same_rows(
        collect_sorted_rows(read_staged_sources(spark, target)["order_log"]),
        select(crowded, "SELECT DISTINCT * FROM order_log"),
    )
    assert_same_rows(
        collect_sorted_rows(ingest_sources(spark, empty, target)),
        expected_profile(empty),
    )


def test_ingest_fails_before_writing_on_schema_mismatch(spark, tmp_path, target):
    folder = Hospital().write(tmp_path)
    pq.write_table(
        pa.table({"provider_id": [1], "user_id": ["U1"]}), f"{folder}/providers.parquet"
    )
    expected_error = "providers.provider_id is bigint, not string; providers has no column provider_type"
    with pytest.raises(SourceSchemaError, match=expected_error):
        ingest_sources(spark, folder, target)
    with pytest.raises(FileNotFoundError, match="order_log"):
        read_staged_sources(spark, target)
    with pytest.raises(SourceSchemaError, match=expected_error):
        Sources(spark, folder, checked=True)["providers"]


def test_bindings_map_site_file_table_and_column_names(spark, tmp_path):
    pq.write_table(
        pa.table({"note": ["x"], "Chart No": ["Z1"]}), tmp_path / "charts.pq"
    )
    visits_df = spark.sql(
        "SELECT 7L AS service_code, 1L AS visit, 2L AS enc_type_code, 'x' AS note"
    )
    visits_df.createOrReplaceTempView("site_visits")
    bindings = {
        "valid_patients": Binding(file="charts.pq", columns={"patient_id": "Chart No"}),
        "encounters": Binding(table="site_visits", columns={"encounter_id": "visit"}),
    }
    sources = Sources(spark, str(tmp_path), bindings, checked=True)
    for name, expected in (("valid_patients", ("Z1",)), ("encounters", (1, 2, 7))):
        assert sources[name].columns == SOURCES[name].names
        assert collect_sorted_rows(sources[name]) == [expected]


def test_decimal_ids_are_cast_when_declared_and_rejected_otherwise(
    spark, crowded, tmp_path
):
    bindings = {}
    for name, schema in SOURCES.items():
        table = pq.read_table(f"{crowded}/{name}.parquet")
        bindings[name] = Binding(
            convert=[f.name for f in schema.fields if f.type == "bigint"]
        )
        for column in bindings[name].convert:
            decimals = (
                table[column].cast(pa.decimal128(19, 0)).cast(pa.decimal128(18, 0))
            )
            table = table.set_column(schema.names.index(column), column, decimals)
        pq.write_table(table, tmp_path / f"{name}.parquet")
    listing_df = review_listing(spark, Sources(spark, str(tmp_path), bindings))
    assert_same_rows(
        collect_sorted_rows(listing_df), select(crowded, "SELECT * FROM review_listing")
    )

    partially_bound_sources = Sources(
        spark, str(tmp_path), {"order_log": Binding(convert=["order_id"])}
    )
    with pytest.raises(
        SourceSchemaError, match=r"^order_log.encounter_id is decimal\(18,0\)"
    ):
        convert_site_sources(spark, partially_bound_sources)


@pytest.mark.parametrize("value", ["1.5", str(2**63)])
def test_conversion_fails_on_lossy_cast(spark, value):
    def get_conversion_stats(*values):
        codes_df = spark.sql(
            f"SELECT explode(array({', '.join(values)}, NULL)) AS code"
        )
        codes_df.selectExpr(
            "*", "'' AS code_set", "'' AS code_name"
        ).createOrReplaceTempView("codes")
        bindings = {"code_names": Binding(table="codes", convert=["code"])}
        return collect_sorted_rows(
            convert_site_sources(spark, Sources(spark, bindings=bindings))
        )

    max_bigint = 2**63 - 1
    assert get_conversion_stats("7.0", str(max_bigint)) == [
        ("code_names", "code", 3, 1, 7, max_bigint, 2**63 + 6)
    ]
    with pytest.raises(
        PySparkException, match="code_names.code has a value that is no bigint"
    ):
        get_conversion_stats("7.0", value)


def test_rejects_binding_for_unknown_table(spark):
    with pytest.raises(SourceSchemaError, match="order_logs"):
        Sources(spark, bindings={"order_logs": Binding()})


def test_peek_returns_full_row_with_minimum_key(spark, crowded, empty):
    min_key_clause = (
        "QUALIFY rank() OVER (ORDER BY access_time, process_id, access_instant) = 1"
    )
    (row,) = collect_sorted_rows(peek_access_log(spark, crowded))
    assert row in select(crowded, f"SELECT * FROM access_log {min_key_clause}")
    assert peek_access_log(spark, empty).isEmpty()
