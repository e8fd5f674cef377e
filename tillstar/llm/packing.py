"""Pack documents into fixed-capacity training sequences using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so packing is planned globally from the length histogram. The histogram has
at most ``capacity`` entries regardless of corpus size, and no space is wasted at partition boundaries. Spark then
numbers the pieces of each length and joins them to the planned placements for that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    lit,
    octet_length,
    raise_error,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from tillstar.llm.tokens import ID_TYPE
from tillstar.operators.frames import small_frame
from tillstar.operators.ordered import sort_into_slices, scan, sum_before
from tillstar.sources.scratch import discard, materialize

SEQUENCE_LENGTH = 2048

# Each row places the pieces of one length numbered from ``first`` to ``stop`` (exclusive). Each sequence from
# ``first_sequence`` onwards holds ``copies`` of them contiguously, starting at ``first_offset``.
_PLACEMENT_SCHEMA = "length long, first long, stop long, copies long, first_sequence long, first_offset long"


def split_into_pieces(
    encoded_df: DataFrame, capacity: int = SEQUENCE_LENGTH, eos_id: int = 0
) -> DataFrame:
    """Append ``eos_id`` to each row's binary ``ids`` and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and the piece's ``ids``. Only a
    document's first piece can be shorter than ``capacity``. Null or empty ids produce one piece with only ``eos_id``.
    """
    width, piece = ID_TYPE.itemsize, col("piece")
    ids_with_eos = concat(
        coalesce("ids", lit(b"")), lit(np.array([eos_id], ID_TYPE).tobytes())
    )
    last_index = floor(octet_length("ids") / width) - 1
    stop = last_index % capacity + 1 + piece.cast("long") * capacity
    start = greatest(stop - capacity, lit(0))
    return (
        encoded_df.select("doc_id", ids_with_eos.alias("ids"))
        .withColumn(
            "piece", explode(sequence(lit(0), floor(last_index / capacity).cast("int")))
        )
        .select(
            "doc_id",
            piece,
            start.alias("start"),
            (stop - start).alias("length"),
            substring(
                "ids",
                (start * width + 1).cast("int"),
                ((stop - start) * width).cast("int"),
            ).alias("ids"),
        )
    )


def pack(pieces_df: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` within it to each row with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and have no gaps. Existing ``sequence_id`` and ``offset`` columns are replaced, and
    other columns are preserved. Pieces of equal length are placed in ``doc_id``, ``piece`` order; duplicate rows are
    placed separately. The job fails if a length is null or outside the range 1 to ``capacity``.
    """
    length = col("length").cast("long")
    validated = when(length.between(1, capacity), length).otherwise(
        raise_error(f"lengths must be 1 to {capacity}")
    )
    staged_df = materialize(
        pieces_df.drop("sequence_id", "offset").select(
            validated.alias("length"), struct("*").alias("row")
        ),
        "pieces",
    )
    histogram = dict(staged_df.groupBy("length").count().collect())
    sorted_pieces = sort_into_slices(staged_df, ["length"], ["row.doc_id", "row.piece"])
    discard(staged_df)

    # Safe to broadcast: a pattern repeats until one of its lengths runs low, so plan size depends only on capacity.
    plan_df = broadcast(
        small_frame(
            pieces_df.sparkSession,
            _plan_placements(histogram, capacity),
            _PLACEMENT_SCHEMA,
        )
    )
    return (
        scan(sorted_pieces, ["length"], number=sum_before(lit(1)))
        .join(plan_df, "length")
        .filter("number >= first AND number < stop")
        .selectExpr(
            "row.*",
            "first_sequence + (number - first) DIV copies AS sequence_id",
            "first_offset + (number - first) % copies * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per ``sequence_id``.

    ``ids`` is the full sequence. ``pieces`` holds the document boundaries needed to build an attention mask.
    """
    sorted_parts = array_sort(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield (length pattern, bin count) pairs that cover every piece in ``histogram``.

    Each bin takes the longest remaining piece plus the combination that best fills the rest, as in Fleszar and Hindi,
    "New heuristics for one-dimensional bin-packing" (2002). A pattern stays the best fit while enough pieces remain.
    """
    available = dict(sorted(histogram.items(), reverse=True))
    while available:
        longest = next(iter(available))
        pattern = solve_subset_sum(
            {**available, longest: available[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        num_bins = min(
            available[length] // copies for length, copies in pattern.items()
        )
        for length, copies in pattern.items():
            available[length] -= num_bins * copies
            if not available[length]:
                del available[length]
        yield pattern, num_bins


def solve_subset_sum(available: Mapping[int, int], max_sum: int) -> Counter[int]:
    """Return the multiset of lengths with the largest sum not exceeding ``max_sum``.

    ``available`` maps each length to its count, longest first. Bit ``s`` of ``reachable`` is set if a subset of the
    pieces seen so far sums to ``s``. A piece is selected only if the longer ones cannot reach the sum without it,
    which saves short pieces for filling later bins.
    """
    reachable, mask = 1, (2 << max_sum) - 1
    steps = []
    for length, count in available.items():
        for _ in range(min(count, max_sum // length)):
            steps.append((length, reachable))
            reachable |= (reachable << length) & mask
        if reachable >> max_sum:
            break
    remaining = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(steps):
        if not (prev_reachable >> remaining) & 1:
            selected[length] += 1
            remaining -= length
    return selected


def _plan_placements(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    placed_counts, sequence_id = Counter(), 0
    for pattern, num_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            yield length, placed_counts[length], placed_counts[
                length
            ] + num_bins * copies, copies, sequence_id, offset
            placed_counts[length] += num_bins * copies
            offset += length * copies
        sequence_id += num_bins
