"""Ingest a site's source extracts."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, inline

from slipwatch.functions.clock import calendar_date
from slipwatch.session import run_concurrently
from slipwatch.sources.catalog import Source, Sources
from slipwatch.sources.layouts import EVENT_TIME_COLUMNS, ROW_DATE_COL, SOURCES
from slipwatch.sources.literals import create_local_df
from slipwatch.sources.outputs import Outputs
from slipwatch.sources.table import StoredTable

# Clustering column of each large staged table, which enables data skipping for short periods.
_CLUSTERED_BY = {
    "order_log": "order_id",
    "order_edits": "order_id",
    "med_orders": "order_id",
    "proc_orders": "order_id",
    "access_log": "access_time",
}

_CONTROL_TOTALS_DDL = (
    "table_name string, column_name string, row_count bigint, null_rows bigint, "
    "min_value bigint, max_value bigint, value_sum decimal(38,0)"
)


def ingest_sources(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Validate, deduplicate and stage the twelve source tables, and return column profiles.

    Nothing is written if a column is missing or has the wrong type. Staged tables use canonical
    table and column names and overwrite earlier versions. Order tables are sorted by ID and the
    access log by time, and both logs get a date column, so later jobs read only the days they need.
    """
    sources = Sources.of(spark, source)
    outputs = Outputs(spark, target)
    sources.check()

    def ingest_table(name: str) -> DataFrame:
        source_df = sources[name]
        staged_table = _get_staged_table(outputs, name)
        date_cols = (
            {ROW_DATE_COL: calendar_date(EVENT_TIME_COLUMNS[name])}
            if name in EVENT_TIME_COLUMNS
            else {}
        )
        staged_table.replace(source_df.withColumns(date_cols), distinct=True)
        return _profile_table(
            name, staged_table.read().drop(ROW_DATE_COL), source_df.count()
        )

    profiles = run_concurrently(
        spark, *(partial(ingest_table, name) for name in SOURCES)
    )
    return reduce(DataFrame.unionByName, profiles)


def convert_site_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Return control totals for the columns that the site has declared for type conversion.

    Totals are computed after conversion, for reconciliation against the site's own totals. The
    job fails on an undeclared type mismatch or a lossy conversion.
    """
    sources = Sources.of(spark, source)
    sources.check(sources.bindings)
    conversions = {
        name: binding.convert
        for name, binding in sources.bindings.items()
        if binding.convert
    }
    totals = (
        _compute_control_totals(name, sources[name], columns)
        for name, columns in conversions.items()
    )
    return reduce(DataFrame.union, totals, create_local_df(spark, _CONTROL_TOTALS_DDL))


def read_staged_sources(spark: SparkSession, target: str) -> Sources:
    """Read the tables staged in ``target`` by ``ingest_sources`` as a source for other jobs."""
    staged_tables = {
        name: _get_staged_table(Outputs(spark, target), name) for name in SOURCES
    }
    if missing_tables := [
        name for name, table in staged_tables.items() if not table.exists()
    ]:
        raise FileNotFoundError(f"not staged in {target}: {', '.join(missing_tables)}")
    return Sources(
        spark, frames={name: table.read() for name, table in staged_tables.items()}
    )


def _get_staged_table(outputs: Outputs, name: str) -> StoredTable:
    table_spec = (
        SOURCES[name].plus(f"{ROW_DATE_COL} date")
        if name in EVENT_TIME_COLUMNS
        else SOURCES[name]
    )
    table_spec = (
        table_spec.clustered(_CLUSTERED_BY[name])
        if name in _CLUSTERED_BY
        else table_spec
    )
    return outputs.table(f"staged/{name}", table_spec)


def _compute_control_totals(
    name: str, converted_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    total_exprs = (
        f"struct('{name}', '{column}', count(*), count_if({column} IS NULL), min({column}), "
        f"max({column}), sum(CAST({column} AS decimal(38,0))))"
        for column in columns
    )
    return converted_df.selectExpr(f"array({', '.join(total_exprs)}) AS totals").select(
        inline("totals")
    )


def _profile_table(name: str, staged_df: DataFrame, rows_read: int) -> DataFrame:
    null_counts = [
        expr(f"count_if({column} IS NULL) AS {column}") for column in staged_df.columns
    ]
    return (
        staged_df.agg(count("*").alias("rows_staged"), *null_counts)
        .unpivot("rows_staged", staged_df.columns, "column_name", "null_rows")
        .selectExpr(
            f"'{name}' AS table_name",
            "column_name",
            f"{rows_read}L AS rows_read",
            "rows_staged",
            "null_rows",
        )
    )
