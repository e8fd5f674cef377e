"""Inventory reports for the files in the raw zone."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    struct,
    when,
)

from tillstar.schema import RAW_COLUMNS
from tillstar.sources.drops import (
    extract_dataset_name,
    extract_file_name,
    extract_header_line,
    parse_header_names,
)


def summarise_folders(listing: DataFrame) -> DataFrame:
    """Return the file count, total bytes and largest file for each folder in a listing (``file_path``, ``size``)."""
    path, size = col("file_path"), col("size")
    return listing.groupBy(regexp_replace(path, r"/[^/]*\z", "").alias("folder")).agg(
        count("*").alias("data_files"),
        F.sum(size).alias("total_bytes"),
        F.min(struct(-size, extract_file_name(path).alias("name")))["name"].alias(
            "largest_file"
        ),
        F.max(size).alias("largest_bytes"),
    )


def compare_headers(
    raw_files: DataFrame, schemas: Mapping[str, Sequence[str]] = RAW_COLUMNS
) -> DataFrame:
    """Report schema drift for each dataset and header in ``raw_files`` (``file_path``, ``landed_at``, ``body``)."""
    actual = col("names")
    expected = coalesce(
        *(when(col("dataset") == name, lit(list(schemas[name]))) for name in schemas)
    )
    return (
        raw_files.withColumn("dataset", extract_dataset_name(col("file_path")))
        .filter(col("dataset").isin(*schemas))
        .groupBy("dataset", extract_header_line(col("body")).alias("line"))
        .agg(count("*").alias("files"), F.min("landed_at").alias("landed_at"))
        .withColumn("names", parse_header_names(col("line")))
        .filter(col("line").isNotNull())
        .groupBy("dataset", array_join(actual, ",").alias("header"))
        .agg(
            F.sum("files").alias("file_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.min(actual).alias("names"),
        )
        .withColumns(
            {
                "missing_columns": array_join(array_except(expected, actual), ","),
                "extra_columns": array_join(
                    F.filter(actual, lambda name: ~array_contains(expected, name)), ","
                ),
                "reordered": array_intersect(actual, expected)
                != array_intersect(expected, actual),
            }
        )
        .drop("names")
    )
