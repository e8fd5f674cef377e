"""Detection of customers and products deleted from the source system.

Merges never delete rows, because historical orders still reference them. Soft deletes are tracked in a separate table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tillstar.functions.dates import timestamp_ntz_literal
from tillstar.operators.frames import union_with_labels
from tillstar.operators.joins import with_calendar
from tillstar.schema import DIM_CUSTOMERS, DIM_PRODUCTS, Tables, TableSpec
from tillstar.sources import files
from tillstar.sources.versioned import VersionedTable
from tillstar.sources.warehouse import Warehouse

_DATASETS = {DIM_CUSTOMERS: "customers", DIM_PRODUCTS: "products"}
_DELETION_KEYS = ["table_name", "row_key"]


def mark_deletions(
    warehouse: Warehouse, extracts: Tables, loaded_at: datetime
) -> DataFrame:
    """Store and return ``table_name``, ``row_key`` and ``missing_since`` for rows missing from the full extracts.

    An ID counts as present if any raw row has it, even one that a load would reject. Rows that were already missing
    keep their original timestamp, and rows that reappear are removed from the deletions table.
    """

    def find_deleted_keys(spec: TableSpec) -> DataFrame:
        source_keys = (
            extracts[_DATASETS[spec]]
            .filter(col(spec.key) != "")
            .select(spec.key)
            .distinct()
        )
        return (
            warehouse.table(spec)
            .read()
            .join(source_keys, spec.key, "left_anti")
            .select(col(spec.key).alias("row_key"))
        )

    deletions_table = VersionedTable(
        warehouse.spark,
        files.join(warehouse.folder, "source_deletions"),
        "table_name string, row_key string, missing_since timestamp_ntz",
    )
    missing_df = union_with_labels(
        {spec.name: find_deleted_keys(spec) for spec in _DATASETS}
    ).join(deletions_table.read(), _DELETION_KEYS, "left")
    deletions_table.replace(
        missing_df.withColumn(
            "missing_since", coalesce("missing_since", timestamp_ntz_literal(loaded_at))
        )
    )
    return deletions_table.read()


def with_sales_metrics(
    deletions: DataFrame, facts: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Add ``order_count``, ``revenue`` and ``last_order_date`` for each deleted customer or product."""
    dated_facts = with_calendar(facts, dim_date, "date", how="left")
    aggregations = [
        count("*").alias("order_count"),
        F.sum("line_total").alias("revenue"),
        F.max("date").alias("last_order_date"),
    ]
    sales = union_with_labels(
        {
            spec.name: dated_facts.groupBy(col(spec.key).alias("row_key")).agg(
                *aggregations
            )
            for spec in _DATASETS
        }
    )
    return deletions.join(sales, _DELETION_KEYS, "left").fillna(0, ["order_count"])
