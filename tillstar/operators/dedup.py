"""Skew-tolerant deduplication and top-N selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from tillstar.sources.scratch import materialize

_HASH = "_hash"
_RANK = "_place"
_SPLIT = "_split"


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, ranked from 1. Null keys are grouped together.

    For limits up to 1,000, Spark applies the per-key limit within each task before the shuffle, so a hot key
    shuffles only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)


def keep_first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order_by``. Null keys are grouped together."""
    return top_per_key(rows, keys, order_by, 1, _RANK).drop(_RANK)


def flag_first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    flag_column: str,
) -> DataFrame:
    """Add ``flag_column``, true only for the one row per key that ``keep_first_per_key`` would keep.

    No rows can be dropped before the shuffle, so ranking runs in two stages to limit skew: first within each
    input partition, then across the top rows of those partitions.
    """
    window = Window.partitionBy(*keys, _SPLIT).orderBy(*order_by)
    is_first_in_partition = col(_RANK) == 1
    return (
        rows.withColumn(_SPLIT, spark_partition_id())
        .withColumn(_RANK, F.row_number().over(window))
        .withColumn(_SPLIT, when(~is_first_in_partition, col(_SPLIT)))
        .withColumn(
            flag_column, is_first_in_partition & (F.row_number().over(window) == 1)
        )
        .drop(_SPLIT, _RANK)
    )


def possible_repeats(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, plus occasional false positives from hash collisions.

    Duplicates are rare, so this prefilter lets most rows skip the exact comparison downstream. Detection shuffles
    only 64-bit hashes. The duplicate hashes are materialized so Spark can tell if they are small enough to broadcast.
    """
    hashed_df = rows.withColumn(_HASH, xxhash64(*keys))
    duplicate_hashes_df = (
        hashed_df.groupBy(_HASH).count().filter(col("count") > 1).select(_HASH)
    )
    return hashed_df.join(
        materialize(duplicate_hashes_df, "repeated-keys"), _HASH, "left_semi"
    ).drop(_HASH)
