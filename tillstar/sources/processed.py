"""The processed zone: one plain Parquet directory per star schema table, all from the same delivery.

A delivery is written to a staging directory first, so a failed write leaves the previous delivery intact. The staged
directories are then swapped in, and the replaced ones are kept for a retention policy to expire.

File systems cannot rename four directories atomically, so a marker file records the current delivery ID and is
empty during the swap. Readers reject a zone with an empty marker, so a job that crashes mid-swap can never cause
tables from two different deliveries to be loaded into the warehouse.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillstar.schema import STAR_TABLES, Tables
from tillstar.session import map_concurrently
from tillstar.sources import files
from tillstar.sources.parquet import read_table, overwrite_table

_DELIVERY_MARKER = "_delivery"


class IncompleteZoneError(RuntimeError):
    """Raised when the zone is missing a table or its latest publish has not completed."""


def publish_tables(tables: Tables, zone: str) -> Tables:
    """Replace each table's directory in the zone and return DataFrames over the published files."""
    spark = next(iter(tables.values())).sparkSession
    delivery_id = uuid4().hex
    staging_dir = files.join(zone, f"_staging-{delivery_id}")
    try:
        map_concurrently(
            spark,
            lambda name: overwrite_table(tables[name], files.join(staging_dir, name)),
            tables,
        )
        _promote_staging(spark, zone, staging_dir, delivery_id)
    finally:
        filesystem, hadoop_path = files.resolve_hadoop_path(spark, staging_dir)
        filesystem.delete(hadoop_path, True)
    return {
        name: read_table(spark, files.join(zone, name), df.schema)
        for name, df in tables.items()
    }


def read_delivery_id(spark: SparkSession, zone: str) -> str | None:
    """Return the zone's current delivery ID, or None if another tool populated the zone and left no marker."""
    marker_path = files.join(zone, _DELIVERY_MARKER)
    if not files.exists(spark, marker_path):
        return None
    delivery_id = files.read_text(spark, marker_path)
    if not delivery_id:
        raise IncompleteZoneError(
            f"{zone} holds part of a delivery; run the refresh again"
        )
    return delivery_id


def read_staged(spark: SparkSession, zone: str, table_name: str) -> DataFrame:
    """Read one table from a fully published zone."""
    read_delivery_id(spark, zone)
    table_dir = files.join(zone, table_name)
    if not files.exists(spark, table_dir):
        raise IncompleteZoneError(f"{zone} holds no {table_name}")
    return spark.read.parquet(table_dir)


def read_zone(spark: SparkSession, zone: str) -> Tables:
    """Read all four tables from a fully published zone."""
    names = [spec.name for spec in STAR_TABLES]
    return dict(
        zip(
            names,
            map_concurrently(spark, lambda name: read_staged(spark, zone, name), names),
        )
    )


def _promote_staging(
    spark: SparkSession, zone: str, staging_dir: str, delivery_id: str
) -> None:
    """Move the staged tables into the zone. If a move fails, roll back the completed moves in reverse order."""
    marker_path = files.join(zone, _DELIVERY_MARKER)
    backup_dir = files.join(zone, "_replaced", f"by-{delivery_id}")
    staged_names = files.list_names(spark, staging_dir)
    existing_names = [
        name for name in files.list_names(spark, zone) if name in staged_names
    ]
    previous_delivery_id = (
        files.read_text(spark, marker_path)
        if files.exists(spark, marker_path)
        else uuid4().hex
    )
    moves = [
        (files.join(zone, name), files.join(backup_dir, name))
        for name in existing_names
    ]
    moves += [
        (files.join(staging_dir, name), files.join(zone, name)) for name in staged_names
    ]

    files.write_text(spark, marker_path, "")
    for completed_count, (source, target) in enumerate(moves):
        try:
            files.move(spark, source, target)
        except Exception:
            for original_path, moved_path in reversed(moves[:completed_count]):
                files.move(spark, moved_path, original_path)
            files.write_text(spark, marker_path, previous_delivery_id)
            raise
    files.write_text(spark, marker_path, delivery_id)
