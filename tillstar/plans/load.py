"""Initialize the warehouse, then conform and merge each delivery from the processed zone."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, field
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if

from tillstar.operators.conform import (
    get_conforming_rows,
    find_invalid_values,
    get_rejected_rows,
    require_conforming,
    require_unique_keys,
)
from tillstar.operators.frames import union_with_labels, small_frame
from tillstar.operators.merge import with_load_timestamp
from tillstar.plans.merging import PartitionChange, merge_into
from tillstar.schema import DIMENSIONS, FACT_ORDERS, STAR_TABLES, Tables, TableSpec
from tillstar.session import map_concurrently, run_concurrently
from tillstar.sources import files
from tillstar.sources.parquet import overwrite_table
from tillstar.sources.processed import read_delivery_id, read_staged
from tillstar.sources.versioned import PartitionSpec
from tillstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableLoadResult:
    """Load metrics for one table. ``updated`` counts matched rows even if no value changed.

    ``stored`` is a snapshot of the table after the load and is unaffected by later writes.
    """

    table_name: str
    staged: int
    refused: int
    inserted: int
    updated: int
    quarantine: str
    parts: tuple[PartitionChange, ...]
    stored: DataFrame = field(repr=False, compare=False)

    @property
    def rows_affected(self) -> int:
        return self.inserted + self.updated

    @cached_property
    def final_rows(self) -> int:
        """Row count of ``stored``, computed lazily because it opens every file in the table."""
        return self.stored.count()


@dataclass(frozen=True)
class _ValidatedBatch:
    """Validated ``rows`` ready to merge into one table, with the quarantine path for rejected rows."""

    spec: TableSpec
    load_id: str
    rows: DataFrame
    accepted: int
    refused: int
    quarantine: str


def initialize_warehouse(
    warehouse: Warehouse,
    initial_data: Tables | None = None,
    partition_specs: Mapping[str, PartitionSpec] | None = None,
) -> None:
    """Create any of the four tables that are missing, populating them from ``initial_data`` if provided.

    Existing tables keep their rows, so this is safe to run before every load. Facts are partitioned by month, and
    ``partition_specs`` sets the partitioning of other new tables. Loads rewrite only the partitions that change.
    """

    def create_if_missing(spec: TableSpec) -> None:
        table = warehouse.table(spec)
        if not table.exists():
            df = (
                initial_data[spec.name]
                if initial_data and spec.name in initial_data
                else table.read()
            )
            table.replace(df, (partition_specs or {}).get(spec.name, table.first_split))

    map_concurrently(warehouse.spark, create_if_missing, STAR_TABLES)
    for spec in STAR_TABLES:
        warehouse.register(spec)


def load_warehouse(
    warehouse: Warehouse,
    processed_folder: str,
    loaded_at: datetime,
    specs: Sequence[TableSpec] = STAR_TABLES,
    strict: bool = False,
) -> list[TableLoadResult]:
    """Merge the processed zone into the warehouse, loading the dimensions concurrently and then the facts.

    Each table records its last load ID, so restarting an interrupted load with the same ``loaded_at``
    merges and reports only the unfinished tables. A duplicate key fails the load before any table is
    merged. With ``strict``, a nonconforming row fails it before anything is written.
    """
    spark = warehouse.spark
    delivery_id = read_delivery_id(spark, processed_folder)
    log.info("loading %s with load time %s", processed_folder, loaded_at.isoformat())
    load_marker = {"load": _load_id(loaded_at, delivery_id)}
    pending_specs = [
        spec
        for spec in specs
        if not delivery_id or warehouse.table(spec).manifest().note != load_marker
    ]
    staged = _read_staged(spark, processed_folder, pending_specs, strict)
    batches = map_concurrently(
        spark,
        lambda spec: _validate_staged(
            warehouse, spec, staged[spec.name], loaded_at, delivery_id
        ),
        pending_specs,
    )

    results = []
    for group in (DIMENSIONS, (FACT_ORDERS,)):
        results += map_concurrently(
            spark,
            partial(_merge, warehouse),
            [batch for batch in batches if batch.spec in group],
        )
        for spec in group:
            if spec in specs:
                warehouse.register(spec)
    return results


def load_table(
    warehouse: Warehouse,
    spec: TableSpec,
    staged: DataFrame,
    loaded_at: datetime,
    delivery_id: str | None = None,
) -> TableLoadResult:
    """Quarantine nonconforming staged rows and merge the rest, setting the load timestamp on inserts."""
    return _merge(
        warehouse, _validate_staged(warehouse, spec, staged, loaded_at, delivery_id)
    )


def load_summary(spark: SparkSession, results: Sequence[TableLoadResult]) -> DataFrame:
    """Return one row per merged table with its load counts and position in the load order."""
    metrics = (
        "staged",
        "refused",
        "inserted",
        "updated",
        "rows_affected",
        "final_rows",
    )
    positions = {spec.name: position for position, spec in enumerate(STAR_TABLES, 1)}
    rows = [
        (
            positions[result.table_name],
            result.table_name,
            *(getattr(result, name) for name in metrics),
        )
        for result in results
    ]
    return small_frame(
        spark,
        rows,
        "position int, table_name string, " + ", ".join(f"{c} bigint" for c in metrics),
    )


def load_with_partition_stats(
    warehouse: Warehouse, spec: TableSpec, staged: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Load a partitioned table and return each partition's change counts and row counts before and after."""
    table = warehouse.table(spec)
    partition_spec = table.manifest().split
    before = table.read()
    if partition_spec is None:
        raise ValueError(f"{spec.name} is not kept in parts")
    partition_changes = load_table(warehouse, spec, staged, loaded_at).parts

    metrics = ("inserted", "changed", "moved_in", "moved_out")
    changes = small_frame(
        warehouse.spark,
        map(astuple, partition_changes),
        ", ".join(f"{name} bigint" for name in (partition_spec.name, *metrics)),
    )
    counts = (
        union_with_labels({"before": before, "after": table.read()}, "side")
        .groupBy(partition_spec.column.alias(partition_spec.name))
        .agg(
            *(
                count_if(col("side") == side).alias(f"rows_{side}")
                for side in ("before", "after")
            )
        )
    )
    return (
        counts.join(changes, partition_spec.name, "left")
        .select(
            partition_spec.name,
            "rows_before",
            *metrics,
            "rows_after",
            col("inserted").isNotNull().alias("rewritten"),
        )
        .fillna(0, list(metrics))
    )


def conform_zone(
    spark: SparkSession,
    processed_folder: str,
    output_folder: str,
    specs: Sequence[TableSpec] = STAR_TABLES,
    strict: bool = False,
) -> DataFrame:
    """Route staged rows to ``conformed/`` or ``quarantine/`` and return every invalid value.

    Use this to prepare a delivery for a warehouse that is loaded externally.
    """
    staged = _read_staged(spark, processed_folder, specs, strict)

    def conform_table(spec: TableSpec) -> DataFrame:
        df = staged[spec.name]
        _, rejected = run_concurrently(
            spark,
            lambda: overwrite_table(
                get_conforming_rows(df, spec),
                files.join(output_folder, "conformed", spec.name),
            ),
            lambda: overwrite_table(
                get_rejected_rows(df, spec),
                files.join(output_folder, "quarantine", spec.name),
            ),
        )
        return find_invalid_values(rejected, spec)

    return union_with_labels(
        dict(zip(staged, map_concurrently(spark, conform_table, specs)))
    )


def _read_staged(
    spark: SparkSession, processed_folder: str, specs: Sequence[TableSpec], strict: bool
) -> Tables:
    def read_table(spec: TableSpec) -> tuple[str, DataFrame]:
        df = read_staged(spark, processed_folder, spec.name)
        if strict:
            require_conforming(df, spec)
        return spec.name, df

    return dict(map_concurrently(spark, read_table, specs))


def _validate_staged(
    warehouse: Warehouse,
    spec: TableSpec,
    staged: DataFrame,
    loaded_at: datetime,
    delivery_id: str | None,
) -> _ValidatedBatch:
    load_id = _load_id(loaded_at, delivery_id)
    source = get_conforming_rows(staged, spec)
    quarantine_folder = files.join(
        warehouse.folder, "quarantine", spec.name, f"load={load_id}"
    )
    rejected_count, accepted_count = run_concurrently(
        warehouse.spark,
        lambda: _write_and_count(get_rejected_rows(staged, spec), quarantine_folder),
        lambda: require_unique_keys(source, spec),
    )
    return _ValidatedBatch(
        spec,
        load_id,
        with_load_timestamp(source, spec, loaded_at),
        accepted_count,
        rejected_count,
        quarantine_folder,
    )


def _write_and_count(df: DataFrame, folder: str) -> int:
    observation = Observation()
    overwrite_table(df.observe(observation, count("*").alias("rows")), folder)
    return observation.get["rows"]


def _merge(warehouse: Warehouse, admitted: _ValidatedBatch) -> TableLoadResult:
    spec = admitted.spec
    table = warehouse.table(admitted.spec)
    result = merge_into(
        table,
        admitted.rows,
        spec,
        note={"load": admitted.load_id},
        source_rows=admitted.accepted,
    )
    updated_count = admitted.accepted - result.inserted if spec.updatable else 0
    log.info(
        "%s: %d inserted, %d updated, %d refused",
        spec.name,
        result.inserted,
        updated_count,
        admitted.refused,
    )
    return TableLoadResult(
        table_name=spec.name,
        staged=admitted.accepted + admitted.refused,
        refused=admitted.refused,
        inserted=result.inserted,
        updated=updated_count,
        quarantine=admitted.quarantine,
        parts=result.parts,
        stored=table.read(),
    )


def _load_id(loaded_at: datetime, delivery_id: str | None) -> str:
    return f"{loaded_at:%Y%m%dT%H%M%S}" + (f"-{delivery_id}" if delivery_id else "")
