"""Test helpers for comparing results and injecting job failures."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from unittest import mock

import duckdb
from pyspark.sql import DataFrame

from slipwatch.definitions import with_definitions
from slipwatch.sources.files import Folder
from slipwatch.sources.layouts import INPUTS

SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table in the folder."""
    connection = duckdb.connect()
    for name in INPUTS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def select(folder: str, statement: str) -> list[tuple]:
    """Run a DuckDB query that can reference the library's SQL definitions by name."""
    with connect_duckdb(folder) as connection:
        return connection.sql(with_definitions(statement)).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame as sorted tuples, selecting only ``columns`` if given."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, rounding float keys so precision errors don't affect order."""

    def sort_key(row: tuple) -> list:
        return [
            (v is not None, float(f"{v:.6g}") if isinstance(v, float) else v)
            for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(map(_values_match, got, wanted)), (
            got,
            wanted,
        )
    assert len(actual) == len(expected)


def assert_equals_sql(
    dtypes: list[tuple], rows: list[tuple], folder: str, sql: str
) -> None:
    """Assert that a result's column names, types and rows match a standalone SQL query."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_same_rows(rows, expected.fetchall())


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of rows read by its Parquet scans."""

    def sum_scan_rows(node: object) -> int:
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_after_commits(allowed: int, under: str = "") -> Iterator[None]:
    """Let ``allowed`` table commits succeed, then raise ``Stopped`` before the next one.

    Only applies to tables whose path contains ``under``.
    """
    original_publish = Folder.publish_text
    remaining_commits = iter(range(allowed))

    def publish_or_stop(folder: Folder, name: str, text: str) -> None:
        if under in str(folder._path) and next(remaining_commits, None) is None:
            raise Stopped
        original_publish(folder, name, text)

    with mock.patch.object(Folder, "publish_text", publish_or_stop):
        yield
