"""Backfill rows for late-arriving dimensions.

Reports join facts to their dimensions, so revenue from orphaned facts is silently dropped. Missing dates are
derived from the date key. Missing customers and products get placeholder rows (inferred members), which
the regular upsert overwrites once the real rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import BooleanType

from tillstar.functions.dates import day_of_key
from tillstar.operators.frames import union_with_labels
from tillstar.operators.quality import QualityReport, refers_to
from tillstar.operators.star import build_date_dimension
from tillstar.plans.merging import merge_into
from tillstar.schema import (
    DIM_CUSTOMERS,
    DIM_DATE,
    DIM_PRODUCTS,
    FACT_ORDERS,
    LOADED_AT,
    TableSpec,
)
from tillstar.session import map_concurrently
from tillstar.sources.scratch import materialize
from tillstar.sources.warehouse import Warehouse

_REPAIRABLE_DIMENSIONS = (DIM_CUSTOMERS, DIM_PRODUCTS)


def find_missing_members(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return each foreign key missing from the dimension, with its fact count, revenue and earliest load time."""
    return (
        facts.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            count("*").alias("fact_rows"),
            F.sum("line_total").alias("revenue"),
            F.min(LOADED_AT).alias("first_loaded_at"),
        )
        .join(dimension, key, "left_anti")
        .withColumnRenamed(key, "missing_id")
    )


def repair_orphans(warehouse: Warehouse) -> DataFrame:
    """Insert placeholder customers and products, verify referential integrity, and return the missing members."""
    facts = warehouse.table(FACT_ORDERS).read()

    def repair_dimension(spec: TableSpec) -> tuple[str, DataFrame]:
        table = warehouse.table(spec)
        missing_members = materialize(
            find_missing_members(facts, table.read(), spec.key), "missing-members"
        )
        if not missing_members.isEmpty():
            merge_into(table, _build_placeholder_rows(missing_members, spec), spec)
        repaired_tables = {
            FACT_ORDERS.name: facts.dropna(subset=spec.key),
            spec.name: table.read(),
        }
        QualityReport.of(
            repaired_tables, [refers_to(FACT_ORDERS.name, spec.key, spec.name)]
        ).enforce()
        return spec.name, missing_members

    missing_by_table = dict(
        map_concurrently(warehouse.spark, repair_dimension, _REPAIRABLE_DIMENSIONS)
    )
    for spec in _REPAIRABLE_DIMENSIONS:
        warehouse.register(spec)
    return union_with_labels(missing_by_table)


def repair_date_dimension(warehouse: Warehouse) -> DataFrame:
    """Backfill and return the dates that facts reference but the date dimension lacks.

    A key that is not a valid date cannot be repaired and is returned with a null ``date``.
    """
    table = warehouse.table(DIM_DATE)
    key = DIM_DATE.key
    missing_members = find_missing_members(
        warehouse.table(FACT_ORDERS).read(), table.read(), key
    )
    missing_dates = materialize(
        missing_members.withColumnRenamed("missing_id", key), "missing-days"
    )
    date_rows = build_date_dimension(missing_dates).dropna(subset="date")
    if not date_rows.isEmpty():
        merge_into(table, date_rows, DIM_DATE)
        warehouse.register(DIM_DATE)
    return missing_dates.select(
        key,
        day_of_key(col(key)).alias("date"),
        "fact_rows",
        "revenue",
        "first_loaded_at",
    )


def _build_placeholder_rows(missing_members: DataFrame, spec: TableSpec) -> DataFrame:
    default_columns = [
        lit(False if field.type == BooleanType() else None)
        .cast(field.type)
        .alias(field.name)
        for field in spec.fields[1:]
    ]
    return missing_members.select(
        col("missing_id").alias(spec.key),
        *default_columns,
        col("first_loaded_at").alias(LOADED_AT),
    )
