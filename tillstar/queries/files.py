"""Queries that read, list and write files in the data lake zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillstar.operators import inventory, synthetic
from tillstar.operators.frames import cast_to_schema
from tillstar.operators.star import row_counts
from tillstar.plans.compaction import compact_drops, compaction_summary
from tillstar.plans.exports import export_sample, export_wide_orders
from tillstar.queries.inputs import (
    load_extracts,
    create_landing_zone,
    create_processed_zone,
    create_raw_zone,
    table,
    tables,
    load_warehouse_star,
)
from tillstar.schema import FACT_ORDERS, RAW_COLUMNS
from tillstar.session import map_concurrently
from tillstar.sources import drops
from tillstar.sources.extracts import export_csv, read_csv, read_extracts, write_csv
from tillstar.sources.processed import read_staged, read_zone
from tillstar.sources.scratch import new_scratch_path


def csv_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all raw order files as strings, mapping columns by each file's own header."""
    root = create_landing_zone(spark, sf_dir)
    return drops.read_raw_files(
        drops.list_raw_files(spark, root, "orders"), root, RAW_COLUMNS["orders"]
    )


def zone_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the data file count and size in bytes for each raw zone directory."""
    return inventory.summarise_folders(
        drops.list_data_files(spark, create_landing_zone(spark, sf_dir), drops.RAW_DIR)
    )


def header_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each CSV header layout in the landing files with its dataset's expected columns."""
    return inventory.compare_headers(table(spark, sf_dir, "landing_files"))


def compact_landing_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact all landing files into Parquet and count files, records and keys per dataset and arrival date."""
    landing_files_df = table(spark, sf_dir, "landing_files")
    return compaction_summary(
        compact_drops(
            spark,
            create_landing_zone(spark, sf_dir),
            new_scratch_path(spark, "compacted"),
            landing_files_df,
        )
    )


def csv_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the three raw tables as CSV and read back the products."""
    raw_tables = load_extracts(spark, sf_dir)
    exported_dfs = map_concurrently(
        spark,
        lambda dataset: export_csv(
            raw_tables[dataset], new_scratch_path(spark, dataset)
        ),
        raw_tables,
    )
    return dict(zip(raw_tables, exported_dfs))["products"]


def parquet_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the cleaned star schema to a processed zone, then read back each table and count its rows."""
    return row_counts(read_zone(spark, create_processed_zone(spark, sf_dir)))


def stage_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the staged fact table from the processed zone, as a warehouse load would."""
    return read_staged(spark, create_processed_zone(spark, sf_dir), FACT_ORDERS.name)


def wide_order_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export and return all warehouse orders, denormalized with customer, product and date attributes."""
    return export_wide_orders(
        load_warehouse_star(spark, sf_dir), new_scratch_path(spark, "wide-orders")
    )


def consistent_star_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export a star schema for a 10% sample of warehouse customers and return its fact table."""
    return export_sample(
        load_warehouse_star(spark, sf_dir), new_scratch_path(spark, "sample")
    )[FACT_ORDERS.name]


def generate_raw_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write synthetic extracts sized to match the warehouse and read back the orders."""
    row_counts_df = row_counts(
        {dataset: table(spark, sf_dir, f"wh_{dataset}") for dataset in RAW_COLUMNS}
    )
    synthetic_tables = synthetic.generate_tables(
        spark,
        **{
            dataset: max(row_count, 1) for dataset, row_count in row_counts_df.collect()
        },
    )
    return cast_to_schema(
        read_extracts(spark, create_raw_zone(spark, synthetic_tables))["orders"],
        synthetic_tables["orders"].schema,
    )


def inject_defects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export dated warehouse orders with injected defects and read back distinct rows with a ``copies`` count."""
    columns = RAW_COLUMNS["orders"]
    output_dir = new_scratch_path(spark, "dirty-orders")
    write_csv(
        synthetic.dirty_orders(*tables(spark, sf_dir, "wh_orders", "wh_dates")),
        output_dir,
    )
    return (
        read_csv(spark, output_dir, columns)
        .withColumn("unit_price_at_order", col("unit_price_at_order").cast("double"))
        .groupBy(*columns)
        .agg(count("*").cast("int").alias("copies"))
    )
