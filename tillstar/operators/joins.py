"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

_CHUNK = "_chunk"


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has few rows per key.

    Adaptive query execution (AQE) broadcasts the table if it is small at runtime, and otherwise splits skewed
    partitions. Splitting requires both shuffles to be used only by the join, so it does not apply if the table was
    just aggregated by the join key, or if the result is aggregated by it next. Null-safe equality hashes the keys
    differently from any grouping, which guarantees the join its own shuffles.
    """
    if not match_nulls:
        table = table.dropna(subset=list(keys))
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def flag_known(rows: DataFrame, table: DataFrame, key: str, flag: str) -> DataFrame:
    """Add a boolean column ``flag`` for whether each row's ``key`` exists in ``table``. Null keys never match."""
    known_keys = table.select(key).distinct().withColumn(flag, lit(True))
    return lookup(rows, known_keys, [key], "left").withColumn(
        flag, col(flag).isNotNull()
    )


def chunked_join(
    probes: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    size_col: str,
    member_id: Column,
    chunk_rows: int = 1024,
) -> DataFrame:
    """Perform a salted many-to-many join that spreads each large group across multiple tasks.

    Both sides must have the group's member count in ``size_col``. Members are hashed by ``member_id`` into
    chunks of about ``chunk_rows`` rows, and each probe row is replicated to every chunk of its group.
    """
    n_chunks = ceil(col(size_col) / chunk_rows)
    replicated_probes = probes.withColumn(
        _CHUNK, explode(sequence(lit(0), n_chunks - 1))
    )
    salted_members = members.withColumn(
        _CHUNK, pmod(xxhash64(member_id), n_chunks)
    ).drop(size_col)
    # Small inputs can still produce many comparisons, so repartition the probes even if Spark broadcasts the members.
    return (
        replicated_probes.repartition(*keys, _CHUNK)
        .join(salted_members, [*keys, _CHUNK])
        .drop(_CHUNK)
    )


def with_calendar(
    facts: DataFrame, dim_date: DataFrame, *columns: str | Column, how: str = "inner"
) -> DataFrame:
    """Add columns from the date dimension.

    The dimension has one row per day (36,525 per century), so it is safe to broadcast.
    """
    return facts.join(broadcast(dim_date.select("date_key", *columns)), "date_key", how)
