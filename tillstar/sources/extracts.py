"""Full extracts in the raw zone: CSV files with a header, one schema per dataset and only string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tillstar.functions.text import named
from tillstar.schema import RAW_COLUMNS, Tables
from tillstar.session import map_concurrently
from tillstar.sources import files
from tillstar.sources.cutting import MIN_SPLIT_BYTES, split_large_csv_files

# RFC 4180: quotes are escaped by doubling, there is no other escape character, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Files with this many orders are small enough to read back without splitting.
_RECORDS_PER_FILE = 250_000


class ExtractError(ValueError):
    """Raised when an extract is missing or ambiguous, lacks required columns, or fails the post-write count check."""


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Overwrite ``output_dir`` with UTF-8 CSV files, each with a header. Nulls and empty strings are empty fields."""
    df.write.options(
        **_CSV_OPTIONS, emptyValue="", lineSep="\n", maxRecordsPerFile=_RECORDS_PER_FILE
    ).csv(output_dir, mode="overwrite")


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    multiline: bool = True,
    smallest_piece: int = MIN_SPLIT_BYTES,
) -> DataFrame:
    """Read a CSV file or directory, returning ``columns`` (matched by header name) followed by any extra columns.

    The read fails if files in a directory have different headers, rather than misaligning their columns. Large
    files are read in parallel. With ``multiline`` enabled, this requires copying them to scratch space.
    """
    paths = split_large_csv_files(spark, path, smallest_piece) if multiline else path
    df = spark.read.options(
        **_CSV_OPTIONS, multiLine=multiline, enforceSchema=False
    ).csv(paths)
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise ExtractError(f"{path} has no column {', '.join(missing_columns)}")
    return df.select(
        *columns, *(named(name) for name in df.columns if name not in columns)
    )


def write_extracts(extracts: Tables, raw_dir: str) -> None:
    """Write each dataset to its own subdirectory of the raw zone."""
    spark = next(iter(extracts.values())).sparkSession
    map_concurrently(
        spark,
        lambda dataset: write_csv(extracts[dataset], files.join(raw_dir, dataset)),
        extracts,
    )


def read_extracts(spark: SparkSession, raw_dir: str, multiline: bool = True) -> Tables:
    """Read customers, products and orders, each from ``<dataset>.csv`` or from a ``<dataset>`` directory."""

    def read_dataset(dataset: str) -> DataFrame:
        candidate_paths = [
            files.join(raw_dir, name) for name in (dataset, f"{dataset}.csv")
        ]
        existing_paths = [path for path in candidate_paths if files.exists(spark, path)]
        if len(existing_paths) != 1:
            raise ExtractError(
                f"expected exactly one of {' and '.join(candidate_paths)}"
            )
        return read_csv(spark, existing_paths[0], RAW_COLUMNS[dataset], multiline)

    return dict(zip(RAW_COLUMNS, map_concurrently(spark, read_dataset, RAW_COLUMNS)))


def export_csv(df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``df`` as CSV, read it back to verify the row count, and return the exported data."""
    observation = Observation()
    write_csv(df.observe(observation, count("*").alias("rows")), output_dir)
    exported_df = read_csv(df.sparkSession, output_dir, df.columns)
    written_count = observation.get["rows"]
    read_count = exported_df.count()
    if read_count != written_count:
        raise ExtractError(
            f"{output_dir} reads back as {read_count} records instead of {written_count}"
        )
    return exported_df
