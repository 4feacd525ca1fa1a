"""Catalog of the twelve source tables, with site-specific locations and column mappings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property, partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, DecimalType, IntegralType, StructType

from slipwatch.functions.clock import DAY, calendar_date
from slipwatch.session import run_concurrently
from slipwatch.sources.layouts import (
    EVENT_TIME_COLUMNS,
    INPUTS,
    ROW_DATE_COL,
    SOURCES,
    Field,
)
from slipwatch.sources.pruning import within

_EXACT_NUMERIC_TYPES = (IntegralType, DecimalType)


class SourceSchemaError(ValueError):
    """Raised when a source table is missing a declared column or has a type mismatch."""


@dataclass(frozen=True)
class Binding:
    """Site-specific location and column mapping for one source table.

    Attributes:
        file: A Parquet file or folder inside the source folder; ``<name>.parquet`` by default.
        table: A catalog table or view to read instead of a file.
        columns: Mapping from canonical column names to the site's names, where they differ.
        convert: Canonical names of the numeric columns that the site stores as a different
            integer or decimal type. The job fails if a value cannot be cast losslessly.
        date: For a log table, a column holding the date of each row's timestamp, such as a
            partition column. Lets jobs read only the dates they need.
    """

    file: str | None = None
    table: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)
    convert: Sequence[str] = ()
    date: str | None = None

    def site_name(self, column: str) -> str:
        return self.columns.get(column, column)


@dataclass(frozen=True)
class Sources:
    """Source tables by name: ``sources["order_log"]`` returns a lazy, typed scan.

    Attributes:
        folder: Base folder containing the table files.
        bindings: Site-specific bindings, keyed by table name.
        frames: DataFrames to use instead of reading from storage, keyed by table name.
        checked: Whether to validate each table's schema with ``check`` before its first use.
    """

    spark: SparkSession
    folder: str = ""
    bindings: Mapping[str, Binding] = field(default_factory=dict)
    frames: Mapping[str, DataFrame] = field(default_factory=dict)
    checked: bool = False

    def __post_init__(self) -> None:
        if unknown := sorted({*self.bindings, *self.frames} - set(INPUTS)):
            raise SourceSchemaError(f"no such source table: {', '.join(unknown)}")
        for name, binding in self.bindings.items():
            if unknown := sorted(
                {*binding.columns, *binding.convert} - set(INPUTS[name].names)
            ):
                raise SourceSchemaError(
                    f"no such column of {name}: {', '.join(unknown)}"
                )

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Sources:
        """Create ``Sources`` from a folder path, or return an existing instance unchanged."""
        return source if isinstance(source, Sources) else cls(spark, str(source))

    def with_frames(self, **frames: DataFrame) -> Sources:
        """Return a copy with the given DataFrames overriding the named tables."""
        return replace(self, frames={**self.frames, **frames})

    def refreshed(self) -> Sources:
        """Return a copy without cached file listings, so newly arrived files are picked up."""
        return replace(self, checked=False)

    def __getitem__(self, name: str) -> DataFrame:
        df = self._listed(name)
        return df.drop(ROW_DATE_COL) if name in EVENT_TIME_COLUMNS else df

    def on_days(self, name: str, date_ranges: Iterable[tuple[date, date]]) -> DataFrame:
        """Return a superset of a log's rows within the inclusive date ranges.

        Other dates are pruned at read time if the log has a date column, as staged logs do.
        """
        df = self._listed(name)
        date_col = (
            col(ROW_DATE_COL)
            if ROW_DATE_COL in df.columns
            else calendar_date(EVENT_TIME_COLUMNS[name])
        )
        return df.filter(within(date_col, date_ranges, 2 * DAY)).drop(ROW_DATE_COL)

    def site_schema(self, name: str) -> StructType:
        """Return a table's schema with the site's column names and types."""
        return self._site_rows(name).schema

    def adopt(self, name: str, df: DataFrame) -> DataFrame:
        """Rename and cast the site's columns to the canonical schema."""
        binding = self.bindings.get(name, Binding())
        site_types = {column.name.lower(): column.dataType for column in df.schema}

        def build_select_expr(column: Field) -> str:
            site_col = binding.site_name(column.name)
            if column.name not in binding.convert:
                return f"`{site_col}` AS {column.name}"
            return f"{_build_lossless_cast(site_col, site_types[site_col.lower()], name, column)} AS {column.name}"

        date_exprs = (
            [f"date(`{binding.date}`) AS {ROW_DATE_COL}"] if binding.date else []
        )
        return df.selectExpr(*map(build_select_expr, INPUTS[name].fields), *date_exprs)

    @cached_property
    def _tables(self) -> dict[str, DataFrame]:
        """Table cache. Files are listed once so that all stages of a job see the same files."""
        return dict(self.frames)

    def _listed(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.adopt(name, self._site_rows(name))
        return self._tables[name]

    def _site_rows(self, name: str) -> DataFrame:
        binding = self.bindings.get(name, Binding())
        if self.checked or binding.convert:
            self.check([name])
        if name in self.frames:
            return self[name]
        if binding.table:
            return self.spark.table(binding.table)
        if binding.convert or binding.date:
            return self.spark.read.parquet(self._path(name, binding))
        column_defs = (
            f"`{binding.site_name(column.name)}` {column.type}"
            for column in INPUTS[name].fields
        )
        return self.spark.read.schema(", ".join(column_defs)).parquet(
            self._path(name, binding)
        )

    def plain_path(self, name: str) -> str | None:
        """Return the table's path if its files can be read with the declared schema, else None."""
        binding = self.bindings.get(name, Binding())
        if name in self.frames or binding.table or binding.columns or binding.convert:
            return None
        return self._path(name, binding)

    def code_names(self, code_set: str, code_col: str, name: str) -> DataFrame:
        """Return one code set as a lookup table, with columns aliased ``code_col`` and ``name``."""
        codes_df = self["code_names"].filter(col("code_set") == code_set)
        return codes_df.selectExpr(f"code AS {code_col}", f"code_name AS {name}")

    def check(self, names: Iterable[str] = SOURCES) -> None:
        """Raise ``SourceSchemaError`` if any declared column is missing or has the wrong type.

        A missing Parquet column is read as nulls, which would silently empty the cohort. This
        check reads only file footers and catalog metadata.
        """
        errors_by_table = run_concurrently(
            self.spark, *(partial(self._problems, name) for name in names)
        )
        if any(errors_by_table):
            raise SourceSchemaError("; ".join(chain.from_iterable(errors_by_table)))

    def _problems(self, name: str) -> list[str]:
        binding = self.bindings.get(name, Binding())
        if name in self.frames:
            df, binding = self.frames[name], Binding()
        elif binding.table:
            df = self.spark.table(binding.table)
        else:
            df = self.spark.read.parquet(self._path(name, binding))
        site_types = {column.name.lower(): column.dataType for column in df.schema}
        errors = []
        for expected in INPUTS[name].fields:
            column = binding.site_name(expected.name)
            site_type = site_types.get(column.lower())
            is_convertible = expected.name in binding.convert and isinstance(
                site_type, _EXACT_NUMERIC_TYPES
            )
            if site_type is None:
                errors.append(f"{name} has no column {column}")
            elif site_type.simpleString() != expected.type and not is_convertible:
                errors.append(
                    f"{name}.{column} is {site_type.simpleString()}, not {expected.type}"
                )
        return errors

    def _path(self, name: str, binding: Binding) -> str:
        return f"{self.folder}/{binding.file or name + '.parquet'}"


Source = str | Sources


def _build_lossless_cast(
    site_col: str, site_type: DataType, table: str, target: Field
) -> str:
    """Build a SQL cast that raises on data loss. Integers of up to 18 digits always fit a bigint."""
    cast_expr = f"try_cast(`{site_col}` AS {target.type})"
    fits_bigint = (
        isinstance(site_type, DecimalType)
        and site_type.scale == 0
        and site_type.precision <= 18
    )
    if fits_bigint and target.type == "bigint":
        return f"bigint(`{site_col}`)"
    is_lossless = (
        f"try_cast({cast_expr} AS {site_type.simpleString()}) <=> `{site_col}`"
    )
    error_expr = (
        f"raise_error('{table}.{target.name} has a value that is no {target.type}')"
    )
    return f"if({is_lossless}, {cast_expr}, {error_expr})"
