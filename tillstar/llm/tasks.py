"""Helpers for running NumPy code over a DataFrame in size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.operators.frames import as_schema
from tillstar.session import unless_set
from tillstar.shipping import ship_library

Columns = Mapping[str, Any]

# A task needs about 50 times the batch size in memory, so Spark's default of 64 MB only suits large executors.
_BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BATCH_SIZE = "6m"


def sanitize_text(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, the sanitized ``text`` and any extra columns an operator needs."""
    return docs.select(col("doc_id").cast("long"), sanitize_text(), *extra_cols)


def configure_executors(spark: SparkSession) -> None:
    """Ship this library to the executors and set the session's Arrow batch size if it is unset."""
    ship_library(spark)
    if spark.conf.get(_BATCH_SIZE_CONF, None) is None:
        spark.conf.set(_BATCH_SIZE_CONF, _DEFAULT_BATCH_SIZE)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's non-empty batches. It must yield mappings of column names to arrays."""
    configure_executors(df.sparkSession)
    spark_schema = as_schema(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch independently. This is the stateless variant of ``map_partitions``."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which shuffle files are deleted after each action. Use it when results are materialized."""
    return unless_set(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
