"""Read and write plain Parquet tables that any tool can consume."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstar.functions.text import quoted
from tillstar.operators.frames import small_frame
from tillstar.sources import files


def overwrite_table(
    df: DataFrame, path: str, split_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a DataFrame over the written files."""
    rebalance_for_write(df, split_by).write.option(
        "partitionOverwriteMode", "static"
    ).parquet(path, mode="overwrite", partitionBy=list(split_by))
    return _read_back(df, path)


def overwrite_partitions(
    df: DataFrame, path: str, partition_col: str, emptied: Iterable[object] = ()
) -> DataFrame:
    """Overwrite the partitions present in ``df``, preserve the others, and return the full table.

    ``emptied`` lists the date or numeric values of partitions to truncate.
    """
    spark = df.sparkSession
    stale_partitions = {f"{partition_col}={value}" for value in emptied}.intersection(
        files.list_names(spark, path)
    )
    for partition in sorted(stale_partitions):
        overwrite_table(df.drop(partition_col).limit(0), files.join(path, partition))
    rebalance_for_write(df, [partition_col]).write.option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path, mode="overwrite", partitionBy=partition_col)
    return _read_back(df, path)


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, path):
        return small_frame(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def rebalance_for_write(df: DataFrame, split_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files while splitting large partitions across tasks."""
    return df.hint("rebalance", *split_by) if split_by else df


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .selectExpr(*map(quoted, df.columns))
    )
