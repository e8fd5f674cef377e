"""Roll back a bad load using a journal of the rows it changed.

A merge overwrites values, so loading a corrected delivery cannot fully reverse a bad one. The journal is one plain
Parquet table per star table. For each changed key it stores the row ``before`` the load (null for inserts) and the
values ``after`` it. The rollback is itself a merge, so later changes to other rows are preserved.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from tillstar.operators.conform import get_conforming_rows
from tillstar.operators.merge import is_change, match_source_rows
from tillstar.operators.sifting import KeyFilter, mark
from tillstar.schema import STAR_TABLES, Tables, TableSpec
from tillstar.session import map_concurrently
from tillstar.sources import files
from tillstar.sources.parquet import overwrite_table
from tillstar.sources.scratch import discard, materialize_with_metrics
from tillstar.sources.versioned import Manifest, VersionedTable
from tillstar.sources.warehouse import Warehouse

_COMPLETION_MARKER = "_complete"


class UndoError(RuntimeError):
    """Raised when a load cannot be rolled back."""


@dataclass(frozen=True)
class _UndoPlan:
    """Rollback plan for one table ``version``, limited to rows matching the key filter ``near`` if one is set.

    ``outcomes`` holds the target state of each ``row``, or null if it is to be deleted. Rows that need reverting are
    flagged with ``is_due`` and have their current partition in ``part``.
    """

    version: Manifest
    near: KeyFilter | None
    outcomes: DataFrame


def write_journal(
    warehouse: Warehouse,
    staged: Tables,
    journal_dir: str,
    specs: Sequence[TableSpec] = STAR_TABLES,
) -> None:
    """Record the changes that loading the ``staged`` tables will make. A restarted load keeps its original journal."""

    def write_changes(spec: TableSpec) -> None:
        table = warehouse.table(spec)
        partition_spec = table.manifest().split
        matched_df = match_source_rows(
            table.read(),
            get_conforming_rows(staged[spec.name], spec),
            spec,
            partition_spec and partition_spec.column,
        )
        changes_df = matched_df.filter(is_change(spec)).withColumnsRenamed(
            {"old": "before", "new": "after"}
        )
        overwrite_table(changes_df, files.join(journal_dir, spec.name))

    if not files.exists(warehouse.spark, files.join(journal_dir, _COMPLETION_MARKER)):
        map_concurrently(warehouse.spark, write_changes, specs)
        files.write_text(
            warehouse.spark, files.join(journal_dir, _COMPLETION_MARKER), ""
        )


def undo_load(warehouse: Warehouse, journal_dir: str) -> list[str]:
    """Roll back a journaled load, fact table first, and return the names of the restored tables.

    No table is modified if any journaled row has changed since the load. The operation is idempotent: rerunning it
    completes an interrupted rollback and is otherwise a no-op.
    """
    spark = warehouse.spark
    journal_entries = files.list_names(spark, journal_dir)
    if _COMPLETION_MARKER not in journal_entries:
        raise UndoError(f"there is no complete journal in {journal_dir}")

    def plan_table_undo(spec: TableSpec) -> _UndoPlan | None:
        table = warehouse.table(spec)
        journal_df = spark.read.parquet(files.join(journal_dir, spec.name))
        manifest = table.manifest()
        key_filter = (
            _build_journal_filter(table, manifest.split.column, journal_df, spec.key)
            if manifest.split
            else None
        )
        return _plan_undo(table, manifest, journal_df, spec, key_filter)

    specs = [spec for spec in reversed(STAR_TABLES) if spec.name in journal_entries]
    restored_tables = []
    for spec, plan in zip(specs, map_concurrently(spark, plan_table_undo, specs)):
        if plan:
            _apply_undo(warehouse.table(spec), plan, spec.key)
            warehouse.register(spec)
            restored_tables.append(spec.name)
    return restored_tables


def _build_journal_filter(
    table: VersionedTable, partition_col: Column, journal_df: DataFrame, key: str
) -> KeyFilter:
    """Build a key filter matching the journaled rows that are still in the partitions they were loaded into."""
    loaded_df = table.read([]).unionByName(
        journal_df.select(key, "after.*"), allowMissingColumns=True
    )
    return KeyFilter(
        loaded_df,
        mark(key, partition_col),
        *loaded_df.agg(count("*"), count_distinct(partition_col)).first(),
    )


def _plan_undo(
    table: VersionedTable,
    manifest: Manifest,
    journal_df: DataFrame,
    spec: TableSpec,
    key_filter: KeyFilter | None,
) -> _UndoPlan | None:
    """Detect conflicts and compute the restored rows in a single join. Return None if there is nothing to revert."""
    key = spec.key
    before = col("before")
    after = col("after")
    current = col("now")
    partition_col = manifest.split.column if manifest.split else lit(0)
    value_columns = [name for name in table.schema.names if name != key]
    current_df = (
        key_filter.sift(table.read(), mark(key, partition_col))[0]
        if key_filter
        else table.read()
    )

    def extract_attributes(row: Column) -> Column:
        return when(
            row.isNotNull(),
            struct(*(row[name].alias(name) for name in spec.attributes)),
        )

    needs_revert = after.isNotNull() & ~extract_attributes(current).eqNullSafe(
        extract_attributes(before)
    )
    target_row = when(needs_revert, before).otherwise(current)
    outcomes_df, metrics = materialize_with_metrics(
        journal_df.join(
            current_df.select(
                key, struct(*value_columns).alias("now"), partition_col.alias("part")
            ),
            key,
            "full",
        ).select(
            target_row.withField(key, col(key)).alias("row"),
            when(needs_revert, col("part")).alias("part"),
            needs_revert.alias("is_due"),
            (needs_revert & ~extract_attributes(current).eqNullSafe(after)).alias(
                "is_overtaken"
            ),
            current.isNull().alias("is_absent"),
        ),
        "to-undo",
        **{name: count_if(f"is_{name}") for name in ("due", "overtaken", "absent")},
    )
    if key_filter and metrics["absent"]:
        # The missing rows may have moved to another partition since the load, so retry without the filter.
        discard(outcomes_df)
        return _plan_undo(table, manifest, journal_df, spec, None)
    if metrics["overtaken"]:
        raise UndoError(
            f"{metrics['overtaken']} rows of {spec.name} have been written since that load"
        )
    return _UndoPlan(manifest, key_filter, outcomes_df) if metrics["due"] else None


def _apply_undo(table: VersionedTable, plan: _UndoPlan, key: str) -> None:
    retained_df = plan.outcomes.filter(col("row").isNotNull())
    restored_df = retained_df.select("row.*")
    partition_spec = plan.version.split
    if partition_spec:
        target_partitions_df = (
            retained_df.filter("is_due").select("row.*").select(partition_spec.column)
        )
        affected_partitions_df = (
            plan.outcomes.filter("is_due").select("part").union(target_partitions_df)
        )
        partitions = [
            partition for (partition,) in affected_partitions_df.distinct().collect()
        ]
        passthrough_df = (
            plan.near.sift(table.read(partitions), mark(key, partition_spec.column))[1]
            if plan.near
            else None
        )
        table.replace_parts(
            restored_df.filter(partition_spec.column.isin(partitions)),
            partitions,
            based_on=plan.version,
            carried=passthrough_df,
        )
    else:
        table.replace(restored_df, based_on=plan.version)
