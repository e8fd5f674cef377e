"""Compaction of small CSV files in the raw zone into a few Parquet files per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from tillstar.operators.frames import union_with_labels
from tillstar.operators.joins import lookup
from tillstar.schema import RAW_COLUMNS, Tables
from tillstar.session import map_concurrently
from tillstar.sources import files
from tillstar.sources.drops import (
    RAW_DIR,
    extract_dataset_name,
    list_data_files,
    read_raw_files,
)
from tillstar.sources.parquet import overwrite_partitions

LANDED_DATE = "landed_date"


def compact_drops(
    spark: SparkSession,
    root: str,
    output_folder: str,
    arrivals: DataFrame | None = None,
) -> Tables:
    """Write all raw records as strings, with their ``file_path``, to one table per dataset, partitioned by landing date.

    A file's landing date comes from ``arrivals`` (``file_path``, ``landed_at``), or from its modification time if
    ``arrivals`` is omitted. Files missing from ``arrivals`` go to the null partition. A rerun overwrites only the
    partitions it finds files for. Source files are never modified.
    """
    source_files = list_data_files(spark, root, RAW_DIR)
    if arrivals is None:
        arrivals = source_files.withColumnRenamed("modified_at", "landed_at")
    landing_dates = arrivals.select(
        "file_path", col("landed_at").cast("date").alias(LANDED_DATE)
    )

    def compact_dataset(dataset: str) -> DataFrame:
        dataset_files = source_files.filter(
            extract_dataset_name(col("file_path")) == dataset
        )
        records = lookup(
            read_raw_files(dataset_files, root, RAW_COLUMNS[dataset]),
            landing_dates,
            ["file_path"],
            "left",
        )
        return overwrite_partitions(
            records, files.join(output_folder, dataset), LANDED_DATE
        )

    return dict(zip(RAW_COLUMNS, map_concurrently(spark, compact_dataset, RAW_COLUMNS)))


def compaction_summary(compacted_tables: Tables) -> DataFrame:
    """Count files, records, null keys and distinct keys per dataset and landing date, for source reconciliation."""
    keys_by_dataset = {
        dataset: df.select(
            LANDED_DATE, "file_path", col(RAW_COLUMNS[dataset][0]).alias("key")
        )
        for dataset, df in compacted_tables.items()
    }
    return (
        union_with_labels(keys_by_dataset, "dataset")
        .groupBy("dataset", LANDED_DATE)
        .agg(
            count_distinct("file_path").alias("source_files"),
            count("*").alias("record_count"),
            count_if(col("key").isNull()).alias("null_keys"),
            count_distinct("key").alias("distinct_keys"),
        )
    )
