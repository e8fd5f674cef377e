"""Exact edit-distance similarity join that avoids an all-pairs comparison within each block.

If a string is split into ``max_edits + 1`` segments, any string within ``max_edits`` edits must contain one of
them unchanged at nearly the same offset (Li et al., "Pass-Join", 2011). An oversized bucket can therefore be
split by segment without losing any matching pair. If a segment is itself frequent, such as a common surname, it
is removed and the remainder is split the same way until the buckets are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from tillstar.operators.frames import records, union_all
from tillstar.operators.joins import chunked_join, lookup
from tillstar.sources.scratch import materialize_with_metrics

SMALL_BUCKET_SIZE = 32


def find_fuzzy_pairs(
    df: DataFrame,
    blocking_keys: Sequence[str],
    text_column: str,
    max_edits: int,
    max_bucket_size: int = SMALL_BUCKET_SIZE,
) -> DataFrame:
    """Return each matching pair of rows once, as structs ``a`` and ``b`` with their Levenshtein ``distance``.

    Rows match if they agree on ``blocking_keys`` and their ``text_column`` values are 1 to ``max_edits`` edits
    apart. Those values must be non-null and unique within a block.
    """
    entries_df = _initial_buckets(df, blocking_keys, text_column, max_edits)
    match_dfs = []
    # Stop splitting once at most max_edits characters remain: all members of the bucket then match each other.
    is_oversized = (col("members") > max_bucket_size) & (col("width") > max_edits)
    while True:
        counts_df = entries_df.groupBy("bucket").agg(
            count_if(~col("is_probe")).alias("members"),
            count_if("is_probe").alias("probes"),
        )
        candidate_buckets_df = counts_df.filter(
            (col("members") > 0) & (col("probes") > 1)
        ).drop("probes")
        entries_df, metrics = materialize_with_metrics(
            lookup(entries_df, candidate_buckets_df, ["bucket"]),
            "buckets",
            crowded=count_if(is_oversized),
        )
        match_dfs.append(
            _compare_candidates(
                entries_df.filter(~is_oversized), blocking_keys, text_column, max_edits
            )
        )
        if not metrics["crowded"]:
            return union_all(match_dfs).distinct()
        entries_df = _split_buckets(entries_df.filter(is_oversized), max_edits)


def _initial_buckets(
    df: DataFrame, blocking_keys: Sequence[str], text_column: str, max_edits: int
) -> DataFrame:
    """Bucket strings by block and length. Each probes its own bucket and those up to ``max_edits`` shorter."""
    roles = [(False, 0), *((True, length_diff) for length_diff in range(max_edits + 1))]
    width = F.length(text_column) - col("surplus")
    return df.select(
        "*",
        inline(
            records({"is_probe": is_probe, "surplus": diff} for is_probe, diff in roles)
        ),
    ).select(
        struct(*df.columns).alias("row"),
        "is_probe",
        xxhash64(*blocking_keys, width).alias("bucket"),
        col(text_column).alias("rest"),
        width.alias("width"),
    )


def _split_buckets(entries_df: DataFrame, max_edits: int) -> DataFrame:
    """Assign each entry to a sub-bucket per segment. ``width`` is the remaining length of the bucket's members.

    Probes emit each segment at every shift that the edits before and after it could account for.
    """
    num_segments = max_edits + 1
    segment_index = col("piece")
    width = col("width")
    remainder = col("rest")
    length_diff = F.length(remainder) - width
    edits_after = max_edits - segment_index
    shifts = sequence(
        greatest(-segment_index, length_diff - edits_after),
        least(segment_index, length_diff + edits_after),
    )
    offset = floor(segment_index * width / num_segments).cast("int")
    length = floor((segment_index + 1) * width / num_segments).cast("int") - offset
    start = offset + col("shift")
    return (
        entries_df.withColumn("piece", explode(lit(list(range(num_segments)))))
        .withColumn("shift", explode(when(col("is_probe"), shifts).otherwise(lit([0]))))
        .filter((start >= 0) & (start + length <= F.length(remainder)))
        .select(
            "row",
            "is_probe",
            xxhash64(
                "bucket", segment_index, substr(remainder, start + 1, length)
            ).alias("bucket"),
            concat(left(remainder, start), substr(remainder, start + length + 1)).alias(
                "rest"
            ),
            (width - length).alias("width"),
        )
    )


def _compare_candidates(
    entries_df: DataFrame,
    blocking_keys: Sequence[str],
    text_column: str,
    max_edits: int,
) -> DataFrame:
    members_df = entries_df.filter(~col("is_probe")).select(
        "bucket", "members", col("row").alias("a")
    )
    probes_df = entries_df.filter("is_probe").select(
        "bucket", "members", col("row").alias("b")
    )
    a = col("a")[text_column]
    b = col("b")[text_column]
    pairs_df = chunked_join(probes_df, members_df, ["bucket"], "members", a).filter(
        (F.length(a) < F.length(b)) | (a < b)
    )
    for key in blocking_keys:
        pairs_df = pairs_df.filter(col("a")[key].eqNullSafe(col("b")[key]))
    return pairs_df.select(
        "a", "b", levenshtein(a, b, max_edits).alias("distance")
    ).filter(col("distance") > 0)
