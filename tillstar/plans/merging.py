"""Upsert rows into a versioned table. The previous version stays readable until the new one is committed."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
)

from tillstar.operators.merge import (
    is_change,
    merged_columns,
    join_old_and_new,
    split_source_by_match,
)
from tillstar.operators.sifting import KeyFilter, mark, shared_keys
from tillstar.schema import TableSpec
from tillstar.sources.scratch import materialize, scratch_scope
from tillstar.sources.versioned import Manifest, VersionedTable


@dataclass(frozen=True)
class PartitionChange:
    """Merge metrics for one partition. ``changed`` counts updated rows that stayed in the partition."""

    part: int
    inserted: int
    changed: int
    moved_in: int
    moved_out: int


@dataclass(frozen=True)
class MergeResult:
    """The inserted row count and, for a partitioned table, the partitions that the merge rewrote."""

    inserted: int
    parts: tuple[PartitionChange, ...] = ()


def merge_into(
    table: VersionedTable,
    source: DataFrame,
    spec: TableSpec,
    note: dict[str, Any] | None = None,
    source_rows: int | None = None,
) -> MergeResult:
    """Upsert ``source``, which must have the target's columns and unique keys, and commit ``note`` as metadata.

    An unpartitioned table is fully rewritten; otherwise only changed partitions are. If the ``source_rows``
    count is provided and every source key already exists in the target, the extra scan for inserts is skipped.
    """
    manifest = table.manifest()
    if manifest.split:
        return _merge_partitions(table, manifest, source, spec, note, source_rows)
    observation = Observation()
    joined = join_old_and_new(table.read(), source, spec).observe(
        observation, count_if(col("old").isNull()).alias("inserted")
    )
    table.replace(joined.select(*merged_columns(spec)), note=note, based_on=manifest)
    return MergeResult(observation.get["inserted"])


def _merge_partitions(
    table: VersionedTable,
    manifest: Manifest,
    source: DataFrame,
    spec: TableSpec,
    note: dict[str, Any] | None,
    source_rows: int | None,
) -> MergeResult:
    partition_col = manifest.split.column
    with scratch_scope(table.spark):
        # An update can move a row, so its key may be in any partition. Fully read only those with matching keys.
        common_keys = shared_keys(table.read(), source, mark(spec.key, partition_col))
        candidate_partitions = [
            partition
            for partition in map(int, manifest.folders)
            if common_keys.may_lie_in(partition)
        ]
        target = table.read(candidate_partitions).withColumn("part", partition_col)
        staged = source.withColumn("part", partition_col)
        joined, unmatched = split_source_by_match(
            target, staged, spec, partition_col, common_keys, source_rows
        )
        upserts = materialize(
            joined.filter(is_change(spec)).select(
                *merged_columns(spec),
                col("old.part").alias("old_part"),
                col("new.part").alias("new_part"),
            ),
            "changes",
        )
        # Rows known to be new are written directly from the source, so they need not be materialized.
        inserts = unmatched.select(*spec.schema.names, col("part").alias("new_part"))
        changes = upserts.unionByName(inserts, allowMissingColumns=True)
        partition_changes = _changes_by_partition(changes)
        changed_partitions = [change.part for change in partition_changes]
        if changed_partitions or note:
            updates = upserts.filter(col("old_part").isNotNull())
            updated_count = sum(
                change.changed + change.moved_out for change in partition_changes
            )
            updated_key_filter = KeyFilter(
                updates,
                mark(spec.key, col("old_part")),
                updated_count,
                len(changed_partitions),
            )
            candidate_rows, passthrough_rows = updated_key_filter.sift(
                table.read(changed_partitions), mark(spec.key, partition_col)
            )
            unchanged_rows = candidate_rows.join(
                updates.select(spec.key), spec.key, "left_anti"
            )
            passthrough_rows = passthrough_rows.unionByName(
                changes.drop("old_part", "new_part")
            )
            table.replace_parts(
                unchanged_rows, changed_partitions, note, manifest, passthrough_rows
            )
    return MergeResult(
        sum(change.inserted for change in partition_changes), partition_changes
    )


def _changes_by_partition(changes: DataFrame) -> tuple[PartitionChange, ...]:
    old_partition = col("old_part")
    new_partition = col("new_part")
    partition = col("part")
    counts = (
        changes.withColumn(
            "part",
            explode(
                array_distinct(
                    array(coalesce(old_partition, new_partition), new_partition)
                )
            ),
        )
        .groupBy(partition)
        .agg(
            count_if(old_partition.isNull()).alias("inserted"),
            count_if(old_partition == new_partition).alias("changed"),
            count_if(old_partition != partition).alias("moved_in"),
            count_if(new_partition != partition).alias("moved_out"),
        )
    )
    return tuple(PartitionChange(*row) for row in sorted(counts.collect()))
