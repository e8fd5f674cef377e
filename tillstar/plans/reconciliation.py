"""Compare the processed zone with the warehouse to preview a load or reconcile it afterwards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from tillstar.operators.conform import get_conforming_rows, is_rejected
from tillstar.operators.frames import union_with_labels
from tillstar.operators.merge import is_change, match_source_rows, preview_changes
from tillstar.schema import FACT_ORDERS, STAR_TABLES, Tables, TableSpec
from tillstar.sources.versioned import PartitionSpec

_OUTCOMES = ("refused", "missing", "different", "matching")


def preview_load(
    target: Tables, staged: Tables, specs: Sequence[TableSpec] = STAR_TABLES
) -> DataFrame:
    """Dry-run a load of ``staged``, returning one row per table and key that would be inserted or change value."""

    def preview_table(spec: TableSpec) -> DataFrame:
        return preview_changes(
            target[spec.name], get_conforming_rows(staged[spec.name], spec), spec
        )

    return union_with_labels({spec.name: preview_table(spec) for spec in specs})


def reconcile(
    target: Tables, staged: Tables, specs: Sequence[TableSpec] = STAR_TABLES
) -> DataFrame:
    """Count staged rows by outcome, one result row per table, using the data itself rather than load logs.

    A row is ``refused`` if it fails validation, ``missing`` if its key is not in the target, ``different`` if its
    values differ, and otherwise ``matching``. A table is ``reconciled`` if no row is missing or different.
    Insert-only tables are matched on key alone.
    """
    return union_with_labels(
        {
            spec.name: _reconcile_table(target[spec.name], staged[spec.name], spec)
            for spec in specs
        }
    )


def _reconcile_table(
    target: DataFrame, staged: DataFrame, spec: TableSpec
) -> DataFrame:
    outcome = (
        when(col("old").isNull(), "missing")
        .when(is_change(spec), "different")
        .otherwise("matching")
    )
    partition_col = PartitionSpec.by_month().column if spec == FACT_ORDERS else None
    joined = match_source_rows(
        target.select(*spec.columns),
        get_conforming_rows(staged, spec),
        spec,
        partition_col,
    )
    return (
        joined.select(outcome.alias("outcome"))
        .union(staged.filter(is_rejected(staged, spec)).select(lit("refused")))
        .agg(
            count("*").alias("staged"),
            *(count_if(col("outcome") == name).alias(name) for name in _OUTCOMES),
        )
        .withColumn("reconciled", col("missing") + col("different") == 0)
    )
