"""Helpers for creating, combining and caching DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.functions.text import quoted
from tillstar.session import unless_set


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_labels(
    dfs: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union the DataFrames, prepending ``label_column`` with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def records(entries: Iterable[Mapping[str, Any]]) -> Column:
    """Build an array of structs for ``inline``, one per mapping of field names to columns or literals."""
    return array(
        *(
            struct(*(lit(value).alias(name) for name, value in entry.items()))
            for entry in entries
        )
    )


def summarise(rows: DataFrame, entries: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Aggregate ``rows`` in a single scan, returning one row per mapping of column names to aggregates or literals."""
    return rows.agg(records(entries).alias("entries")).select(inline("entries"))


@contextmanager
def kept(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed from lineage."""
    # Let Spark size the cached partitions, so that a small table is not written as hundreds of tiny files.
    with unless_set(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def as_schema(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select only the columns in ``schema``, in schema order, and cast them to its types."""
    return rows.selectExpr(
        *(
            f"CAST({quoted(field.name)} AS {field.dataType.simpleString()})"
            for field in schema
        )
    )


def small_frame(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a run log. Uses Arrow to avoid a Python worker task."""
    schema = as_schema(schema)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)
