"""Helpers for loading the input tables, each stored as ``<name>.parquet`` in one directory.

``raw_*`` are the new extracts and ``wh_*`` are the warehouse tables before those extracts are loaded.
``landing_files`` has one row per CSV file in the raw zone, and the two ``*_feed`` tables hold recorded messages.
``product_extracts`` holds dated historical snapshots of the product catalog, and ``erasure_requests`` lists the
accounts whose personal data must be erased.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.star import kept_star
from tillstar.schema import (
    DIM_CUSTOMERS,
    DIM_DATE,
    DIM_PRODUCTS,
    FACT_ORDERS,
    RAW_COLUMNS,
    Tables,
    feed_schema,
    raw_schema,
)
from tillstar.session import run_concurrently
from tillstar.sources import files
from tillstar.sources.drops import write_raw_files
from tillstar.sources.extracts import write_extracts
from tillstar.sources.processed import publish_tables
from tillstar.sources.scratch import new_scratch_path
from tillstar.sources.versioned import PartitionSpec
from tillstar.sources.warehouse import Warehouse

# Exclusive upper bound on the order dates in the warehouse.
YEAR_END = date(2025, 1, 1)

# Load timestamp for the new extracts.
LOAD_TIME = datetime(2025, 10, 1, 2)

WAREHOUSE_TABLES = {
    "wh_customers": DIM_CUSTOMERS,
    "wh_products": DIM_PRODUCTS,
    "wh_dates": DIM_DATE,
    "wh_orders": FACT_ORDERS,
}

SCHEMAS = {
    **{f"raw_{dataset}": raw_schema(dataset) for dataset in RAW_COLUMNS},
    **{name: spec.schema for name, spec in WAREHOUSE_TABLES.items()},
    "landing_files": "file_path string, landed_at timestamp_ntz, body string",
    "product_extracts": f"{raw_schema('products')}, extract_date date",
    "erasure_requests": "request_id bigint, customer_id string, requested_at timestamp_ntz",
    "order_feed": feed_schema("orders"),
    "customer_feed": feed_schema("customers"),
}


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(_path(sf_dir, name))


def tables(spark: SparkSession, sf_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables in the given order."""
    return [table(spark, sf_dir, name) for name in names]


def load_extracts(spark: SparkSession, sf_dir: str) -> Tables:
    """Return the raw tables keyed by dataset."""
    return {dataset: table(spark, sf_dir, f"raw_{dataset}") for dataset in RAW_COLUMNS}


def load_warehouse_star(spark: SparkSession, sf_dir: str) -> Tables:
    """Return the warehouse tables keyed by star schema table name."""
    return {
        spec.name: table(spark, sf_dir, name) for name, spec in WAREHOUSE_TABLES.items()
    }


def create_raw_zone(spark: SparkSession, delivery: Tables) -> str:
    """Write a delivery as CSV to a new raw zone and return its path."""
    raw_dir = new_scratch_path(spark, "raw")
    write_extracts(delivery, raw_dir)
    return raw_dir


def create_landing_zone(spark: SparkSession, sf_dir: str) -> str:
    """Write the files recorded in ``landing_files`` to a new directory and return its path."""
    root = new_scratch_path(spark, "landing")
    write_raw_files(table(spark, sf_dir, "landing_files"), root)
    return root


def create_processed_zone(spark: SparkSession, sf_dir: str) -> str:
    """Publish the star schema built from the extracts to a new processed zone, skipping quality checks."""
    processed_dir = new_scratch_path(spark, "processed")
    with kept_star(load_extracts(spark, sf_dir), sift=True) as star_tables:
        publish_tables(star_tables, processed_dir)
    return processed_dir


def new_warehouse(spark: SparkSession, sf_dir: str) -> Warehouse:
    """Create a warehouse that references the ``wh_*`` tables in place, without copying or modifying them."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    for name, spec in WAREHOUSE_TABLES.items():
        warehouse.table(spec).adopt(_path(sf_dir, name))
    return warehouse


def new_monthly_warehouse(spark: SparkSession, sf_dir: str) -> Warehouse:
    """Create a warehouse with ``new_warehouse`` and partition its fact table by month."""
    warehouse = new_warehouse(spark, sf_dir)
    warehouse.table(FACT_ORDERS).split_up(PartitionSpec.by_month())
    return warehouse


def create_load_inputs(spark: SparkSession, sf_dir: str) -> tuple[Warehouse, str]:
    """Create a load's target (``new_monthly_warehouse``) and source (``create_processed_zone``)."""
    warehouse, processed_dir = run_concurrently(
        spark,
        lambda: new_monthly_warehouse(spark, sf_dir),
        lambda: create_processed_zone(spark, sf_dir),
    )
    return warehouse, processed_dir


def _path(sf_dir: str, name: str) -> str:
    return files.join(str(sf_dir), f"{name}.parquet")
