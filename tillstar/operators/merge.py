"""Upserts implemented as joins. Both sides have unique, non-null keys, so none of these joins can be skewed.

A matched row takes every source value, including nulls, and keeps its original load timestamp. An inserted row
keeps the source's ``loaded_at``. Target rows missing from the source are retained; nothing is deleted.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, struct, when

from tillstar.functions.dates import timestamp_ntz_literal
from tillstar.functions.text import concat_matching_names
from tillstar.operators.sifting import SharedKeys, mark, shared_keys
from tillstar.schema import LOADED_AT, TableSpec


def with_load_timestamp(
    source: DataFrame, spec: TableSpec, loaded_at: datetime
) -> DataFrame:
    """Add the load timestamp for inserted rows to ``source``, if the table is audited."""
    return (
        source.withColumn(LOADED_AT, timestamp_ntz_literal(loaded_at))
        if spec.audited
        else source
    )


def join_old_and_new(
    target: DataFrame, source: DataFrame, spec: TableSpec
) -> DataFrame:
    """Full outer join target and source into ``old`` and ``new`` structs, each null if its side lacks the key."""
    return _pack_values(target, spec, "old").join(
        _pack_values(source, spec, "new"), spec.key, "full"
    )


def match_source_rows(
    target: DataFrame,
    source: DataFrame,
    spec: TableSpec,
    partition: Column | None = None,
) -> DataFrame:
    """Join like ``join_old_and_new``, but return only the keys present in the source.

    If a ``partition`` expression is given, such as the row's month, keys are compared first and only rows that may
    match are shuffled. This scans both sides several times, so it is intended for materialized tables.
    """
    if partition is None:
        return _pack_values(source, spec, "new").join(
            _pack_values(target, spec, "old"), spec.key, "left"
        )
    joined, new_rows = split_source_by_match(target, source, spec, partition)
    return joined.unionByName(
        _pack_values(new_rows, spec, "new"), allowMissingColumns=True
    )


def split_source_by_match(
    target: DataFrame,
    source: DataFrame,
    spec: TableSpec,
    partition: Column,
    key_overlap: SharedKeys | None = None,
    source_count: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split the source into candidate matches, joined to the target, and the remaining rows, unchanged.

    If ``key_overlap`` is precomputed, ``target`` only needs the partitions that may contain the shared keys.
    If all ``source_count`` rows appear to match, the whole source is joined, which skips the scan for new rows.
    The count only affects the plan: a row that turns out to have no match gets a null ``old``.
    """
    key_marks = mark(spec.key, partition)
    key_overlap = key_overlap or shared_keys(target, source, key_marks)
    target_candidates, _ = key_overlap.sift(target, key_marks)
    all_may_match = source_count is not None and key_overlap.pairs >= source_count
    source_candidates, new_rows = (
        (source, source.limit(0))
        if all_may_match
        else key_overlap.sift(source, key_marks)
    )
    return match_source_rows(target_candidates, source_candidates, spec), new_rows


def merged_columns(spec: TableSpec) -> list[Column]:
    """Return the expressions that merge the ``old`` and ``new`` structs into the table's columns."""
    is_insert = col("old").isNull()
    should_overwrite = col("new").isNotNull() if spec.updatable else is_insert

    def merge_column(column: str, use_new: Column) -> Column:
        return (
            when(use_new, col(f"new.{column}"))
            .otherwise(col(f"old.{column}"))
            .alias(column)
        )

    audit_columns = [merge_column(LOADED_AT, is_insert)] if spec.audited else []
    return [
        col(spec.key),
        *(merge_column(column, should_overwrite) for column in spec.attributes),
        *audit_columns,
    ]


def is_change(spec: TableSpec) -> Column:
    """Return whether merging a joined row inserts a row or updates a value. Assumes ``new`` is not null."""
    is_insert = col("old").isNull()
    return (
        is_insert | greatest(*_column_change_flags(spec).values(), lit(False))
        if spec.updatable
        else is_insert
    )


def upsert(target: DataFrame, source: DataFrame, spec: TableSpec) -> DataFrame:
    """Merge ``source`` into ``target`` and return the full table. ``source`` must have the table's stored columns."""
    return join_old_and_new(target, source, spec).select(*merged_columns(spec))


def preview_changes(target: DataFrame, source: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows a merge would insert or update, listing the columns that would change or become null."""
    changed = _column_change_flags(spec)
    nulled = {
        column: is_changed & col(f"new.{column}").isNull()
        for column, is_changed in changed.items()
    }
    is_matched = col("old").isNotNull()
    return (
        match_source_rows(target.select(*spec.columns), source, spec)
        .filter(is_change(spec))
        .select(
            col(spec.key).cast("string").alias("row_key"),
            when(is_matched, "update").otherwise("insert").alias("change_type"),
            when(is_matched, concat_matching_names(changed)).alias("changed_columns"),
            when(is_matched, concat_matching_names(nulled)).alias("nulled_columns"),
        )
    )


def _pack_values(df: DataFrame, spec: TableSpec, alias: str) -> DataFrame:
    return df.select(
        spec.key,
        struct(*(column for column in df.columns if column != spec.key)).alias(alias),
    )


def _column_change_flags(spec: TableSpec) -> dict[str, Column]:
    return {
        name: ~col(f"new.{name}").eqNullSafe(col(f"old.{name}"))
        for name in spec.attributes
    }
