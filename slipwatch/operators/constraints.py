"""Validate not-null, length and key constraints on load, since Parquet does not enforce them."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, lit, nullif

from slipwatch.sources.layouts import TableSpec
from slipwatch.sources.scratch import stage_result


class ValidationResult(NamedTuple):
    """Valid rows, and rejected rows with a ``reason`` column."""

    storable: DataFrame
    rejected: DataFrame


class _Constraint(NamedTuple):
    """A single-column constraint. ``broken`` and ``length`` are SQL expressions."""

    column: str
    problem: str
    broken: str
    length: str


def _build_constraints(spec: TableSpec) -> list[_Constraint]:
    constraints = []
    for name, _, max_length, required in spec.fields:
        if required:
            constraints.append(_Constraint(name, "null", f"{name} IS NULL", "NULL"))
        if max_length:
            too_long = f"coalesce(length({name}), 0) > {max_length}"
            constraints.append(
                _Constraint(name, "too_long", too_long, f"length({name})")
            )
    return constraints


def meets_constraints(spec: TableSpec) -> Column:
    """Check whether a row meets all of the table's constraints. The result is never null."""
    return expr(
        " AND ".join(
            ["true", *(f"NOT ({rule.broken})" for rule in _build_constraints(spec))]
        )
    )


def violation_reason(spec: TableSpec, *extra_reasons: Column) -> Column:
    """Concatenate ``extra_reasons`` and violation codes like ``user_id_too_long``; null if none."""
    codes = (
        f"if({rule.broken}, '{rule.column}_{rule.problem}', NULL)"
        for rule in _build_constraints(spec)
    )
    return nullif(
        concat_ws(",", *extra_reasons, expr(f"array({', '.join(codes)})")), lit("")
    )


def validate_rows(df: DataFrame, spec: TableSpec) -> ValidationResult:
    """Split rows into valid and rejected sets according to the table's constraints.

    Values are never truncated to fit, because a truncated ID would identify a different person.
    """
    is_valid = meets_constraints(spec)
    return ValidationResult(
        df.filter(is_valid),
        df.filter(~is_valid).withColumn("reason", violation_reason(spec)),
    )


def list_violations(
    df: DataFrame, spec: TableSpec, *passthrough_cols: str
) -> DataFrame:
    """Return one row per constraint violation, with ``column_name``, ``problem`` and ``length``."""
    checks = ", ".join(
        f"named_struct('column_name', '{rule.column}', 'problem', '{rule.problem}', "
        f"'length', {rule.length}, 'broken', {rule.broken})"
        for rule in _build_constraints(spec)
    )
    check_results = df.filter(~meets_constraints(spec)).selectExpr(
        *passthrough_cols, f"inline(array({checks}))"
    )
    return check_results.filter("broken").drop("broken")


def repeated_keys(
    df: DataFrame, key_cols: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Find duplicate keys and flag those whose rows differ in ``compare_cols``.

    Only the key columns are shuffled for the whole table. The few rows with duplicate keys are
    then fetched and compared in full.
    """
    duplicate_keys = df.groupBy(*key_cols).count().filter("count > 1").drop("count")
    return (
        df.join(
            stage_result(duplicate_keys, "repeated-keys"), list(key_cols), "left_semi"
        )
        .groupBy(*df.columns)
        .count()
        .groupBy(*compare_cols)
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
        .groupBy(*key_cols)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("distinct_rows").alias("distinct_rows"),
            count("*").alias("kept_versions"),
        )
        .withColumn("is_conflict", col("kept_versions") > 1)
    )
