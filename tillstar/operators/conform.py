"""Conform staged rows to a warehouse table's schema. Values are never truncated: the whole row is rejected instead."""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, length, when
from pyspark.sql.types import DataType, StringType

from tillstar.functions.text import empty_to_null, concat_matching_names
from tillstar.operators.frames import records
from tillstar.operators.quality import measure_key
from tillstar.schema import Field, TableSpec


class ConformanceError(ValueError):
    """Raised when staged rows violate the table spec and the job is not allowed to quarantine them."""


class _Violation(NamedTuple):
    field: Field
    problem: str
    applies: Column


def get_conforming_rows(staged_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the conforming rows, with the table's columns selected by name and cast to its types."""
    casts = (_cast(field).alias(field.name) for field in spec.fields)
    return staged_df.filter(~is_rejected(staged_df, spec)).select(*casts)


def get_rejected_rows(staged_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rejected rows with their original values, plus ``problems`` such as ``state:too_long``."""
    violations = _build_violations(spec, _find_type_mismatches(staged_df, spec))
    return staged_df.filter(_any_violation(violations)).withColumn(
        "problems", _format_violations(violations)
    )


def is_rejected(staged_df: DataFrame, spec: TableSpec) -> Column:
    """Return a predicate that is true if any value in a staged row violates the table spec."""
    return _any_violation(
        _build_violations(spec, _find_type_mismatches(staged_df, spec))
    )


def text_violations(spec: TableSpec) -> Column:
    """Return a row's null-key and length ``problems``, which are detectable before cleaning; null if there are none."""
    return _format_violations(_build_violations(spec, converted={}))


def find_invalid_values(staged_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per invalid value: ``row_key``, ``column_name``, ``problem`` and ``value_length``.

    The problem is ``null_key``, ``too_long`` or, for a failed or lossy cast, ``wrong_type``.
    """
    violations = _build_violations(spec, _find_type_mismatches(staged_df, spec))
    violation_structs = records(
        {
            "column_name": field.name,
            "problem": when(condition, problem),
            "value_length": _length(field),
        }
        for field, problem, condition in violations
    )
    return (
        staged_df.filter(_any_violation(violations))
        .select(
            col(spec.key).cast("string").alias("row_key"), inline(violation_structs)
        )
        .filter(col("problem").isNotNull())
    )


def require_conforming(staged_df: DataFrame, spec: TableSpec) -> None:
    """Raise ``ConformanceError`` if any value violates the table spec."""
    violation = find_invalid_values(staged_df, spec).first()
    if violation:
        raise ConformanceError(
            f"{spec.name}.{violation.column_name}: {violation.problem} in row {violation.row_key!r}"
        )


def require_unique_keys(source_df: DataFrame, spec: TableSpec) -> int:
    """Return the row count, or raise ``ConformanceError`` on duplicate keys, which would make a merge ambiguous."""
    key_stats = measure_key(source_df, spec.key).first()
    if not key_stats.passed:
        raise ConformanceError(
            f"{spec.name}: {key_stats.surplus_rows} staged rows repeat a key"
        )
    return key_stats.row_count


def _build_violations(
    spec: TableSpec, converted: dict[Field, DataType]
) -> list[_Violation]:
    """Build all violation conditions in column order. ``converted`` maps mismatched fields to their staged types."""
    violations = [_Violation(spec.fields[0], "null_key", col(spec.key).isNull())]
    for field in spec.fields:
        if field in converted:
            violations.append(
                _Violation(field, "wrong_type", _is_lossy_cast(field, converted[field]))
            )
        if field.max_length:
            violations.append(
                _Violation(field, "too_long", _length(field) > field.max_length)
            )
    return violations


def _find_type_mismatches(
    staged_df: DataFrame, spec: TableSpec
) -> dict[Field, DataType]:
    missing_columns = [name for name in spec.columns if name not in staged_df.columns]
    if missing_columns:
        raise ConformanceError(
            f"staged {spec.name} has no column {', '.join(missing_columns)}"
        )
    staged_types = {
        field: staged_df.schema[field.name].dataType for field in spec.fields
    }
    return {
        field: staged_type
        for field, staged_type in staged_types.items()
        if staged_type != field.type
    }


def _is_lossy_cast(field: Field, staged_type: DataType) -> Column:
    """Check whether a value fails a round-trip cast.

    Casts to or from strings only need to succeed, because one value can have many string representations.
    """
    staged_value = col(field.name)
    if staged_type == StringType() or field.type == StringType():
        return staged_value.isNotNull() & _cast(field).isNull()
    return ~_cast(field).try_cast(staged_type).eqNullSafe(staged_value)


def _any_violation(violations: list[_Violation]) -> Column:
    return reduce(or_, (violation.applies for violation in violations)).eqNullSafe(True)


def _format_violations(violations: list[_Violation]) -> Column:
    return empty_to_null(
        concat_matching_names(
            {
                f"{field.name}:{problem}": condition
                for field, problem, condition in violations
            }
        )
    )


def _cast(field: Field) -> Column:
    return col(field.name).try_cast(field.type)


def _length(field: Field) -> Column:
    return length(col(field.name).cast("string"))
