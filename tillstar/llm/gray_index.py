"""Hamming distance similarity search over 64-bit fingerprints, using a hierarchical index in Gray code order.

When sorted by Gray rank, adjacent fingerprints share most of their leading bits. Each index node covers a contiguous
range and stores its common bits in the ``ones`` and ``zeros`` masks. If the common bits of two nodes differ in more
than ``radius`` positions, none of their fingerprint pairs can match, and the node pair is pruned. Based on Tang et al.,
"Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).

Fingerprints within the radius match exactly in at least one of ``radius + 1`` bit bands. Each band has its own tree,
sorted by that band first, so traversal can start at the band's depth with each node paired only with itself. Spark
traverses the upper levels until a node pair fits in one task, and that task traverses the remaining levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_and,
    bitwise_not,
    call_function,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    struct,
)

from tillstar.llm.arrays import offsets_to_segment_ids, segment_offsets, segment_sums
from tillstar.llm.tasks import Columns, map_partitions
from tillstar.operators.frames import union_all
from tillstar.operators.joins import lookup
from tillstar.sources.scratch import materialize, materialize_with_metrics

# Composite key of a node pair: the tree's band, and the ``depth``-bit rank prefix of each node.
_NODE_PAIR_KEY = ["band", "depth", "left", "right"]

_BITS_PER_LEVEL = 4
_PAIRS_PER_BATCH = 1 << 16


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, max_task_rows: int
) -> DataFrame:
    """Return edges between ids that form the same connected components as all pairs within ``radius`` bits.

    ``fingerprints`` must have distinct ``fingerprint`` values, each with an ``id``. A task holds at most
    ``max_task_rows`` rows per node pair and emits fewer edges than it has rows, however many pairs match.
    """
    if not 0 <= radius < 64 or max_task_rows < 2:
        raise ValueError(
            "radius must be 0 to 63, and a task must hold at least two rows"
        )
    band_bits = 64 // (radius + 1)
    ranks = array(
        *(
            gray_rank(_rotate_left(col("fingerprint"), band * band_bits))
            for band in range(radius + 1)
        )
    )
    entries = fingerprints.select(
        "id", "fingerprint", posexplode(ranks).alias("band", "rank")
    )
    task_rows = union_all(_walk_upper_levels(entries, band_bits, radius, max_task_rows))
    sorted_rows = (
        task_rows.repartition(*_NODE_PAIR_KEY)
        .sortWithinPartitions(*_NODE_PAIR_KEY, "is_right", "rank")
        .drop("rank")
    )
    return map_partitions(
        sorted_rows, partial(_find_partition_edges, radius), "id long, other long"
    )


def gray_rank(code: Column) -> Column:
    """Return the index of a 64-bit code in the reflected Gray code sequence, as a bit pattern."""
    shifts = array(*(lit(1 << step) for step in range(6)))
    return aggregate(
        shifts,
        code,
        lambda rank, shift: rank.bitwiseXOR(
            call_function("shiftrightunsigned", rank, shift)
        ),
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of indices ``(i, j)`` of fingerprints within ``radius``, with ``starts[i] <= j < stops[i]``.

    ``starts`` and ``stops`` must be non-decreasing. The index is a binary tree built bottom-up.
    """
    levels = [(fingerprints, ~fingerprints)]
    while len(levels[-1][0]) > 1:
        levels.append(
            tuple(
                np.bitwise_and.reduceat(bits, np.arange(0, len(bits), 2))
                for bits in levels[-1]
            )
        )

    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, left, right = stack.pop()
        ones, zeros = levels[level]
        is_valid = (left <= right) & (right < len(ones))
        left, right = left[is_valid], right[is_valid]
        last_left_index = np.minimum((left + 1) << level, len(fingerprints)) - 1
        in_range = ((right << level) < stops[last_left_index]) & (
            ((right + 1) << level) > starts[left << level]
        )
        is_candidate = in_range & (
            np.bitwise_count(ones[left] & zeros[right] | zeros[left] & ones[right])
            <= radius
        )
        left = left[is_candidate]
        right = right[is_candidate]
        if level == 0:
            yield left, right
            continue
        left = (2 * left[:, None] + [0, 0, 1, 1]).ravel()
        right = (2 * right[:, None] + [0, 1, 0, 1]).ravel()
        for offset in range(0, len(left), _PAIRS_PER_BATCH):
            stack.append(
                (
                    level - 1,
                    left[offset : offset + _PAIRS_PER_BATCH],
                    right[offset : offset + _PAIRS_PER_BATCH],
                )
            )


def _walk_upper_levels(
    entries: DataFrame, depth: int, radius: int, max_task_rows: int
) -> Iterator[DataFrame]:
    """For each level, yield the entries of candidate node pairs that fit in a task, and split the oversized pairs."""
    is_oversized = col("size") > max_task_rows
    oversized_pairs = (
        _aggregate_nodes(entries, depth)
        .filter(is_oversized)
        .selectExpr("band", "node AS left", "node AS right")
    )
    pairs, metrics = materialize_with_metrics(
        oversized_pairs, "crowded", too_large=count("*")
    )
    self_paired = entries.withColumns(
        {"left": _node_prefix(depth), "right": _node_prefix(depth)}
    )
    yield _build_task_rows(
        (
            lookup(self_paired, pairs, ["band", "left"], "left_anti")
            if metrics["too_large"]
            else self_paired
        ),
        depth,
    )

    while metrics["too_large"]:
        remaining = lookup(
            entries.withColumn("node", _node_prefix(depth)),
            _explode_node_pairs(pairs),
            ["band", "node"],
            "left_semi",
        )
        entries = materialize(remaining.drop("node"), "crowded-entries")
        step = min(_BITS_PER_LEVEL, 64 - depth)
        depth += step
        candidate_pairs, metrics = materialize_with_metrics(
            _find_candidate_child_pairs(
                pairs, _aggregate_nodes(entries, depth), step, radius
            ),
            "node-pairs",
            too_large=count_if(is_oversized),
        )
        task_nodes = _explode_node_pairs(candidate_pairs.filter(~is_oversized))
        yield _build_task_rows(
            lookup(
                entries.withColumn("node", _node_prefix(depth)),
                task_nodes,
                ["band", "node"],
            ),
            depth,
        )
        pairs = candidate_pairs.filter(is_oversized)


def _aggregate_nodes(entries: DataFrame, depth: int) -> DataFrame:
    return entries.groupBy("band", _node_prefix(depth).alias("node")).agg(
        count("*").alias("size"),
        bit_and("fingerprint").alias("ones"),
        bit_and(bitwise_not("fingerprint")).alias("zeros"),
    )


def _find_candidate_child_pairs(
    pairs: DataFrame, children: DataFrame, step: int, radius: int
) -> DataFrame:
    parent = shiftrightunsigned("node", step)
    child = struct("node", "size", "ones", "zeros")
    return (
        pairs.select("band", "left", "right")
        .join(
            children.select("band", parent.alias("left"), child.alias("a")),
            ["band", "left"],
        )
        .join(
            children.select("band", parent.alias("right"), child.alias("b")),
            ["band", "right"],
        )
        .filter("left != right OR a.node <= b.node")
        .filter(expr("bit_count(a.ones & b.zeros | a.zeros & b.ones)") <= radius)
        .selectExpr(
            "band",
            "a.node AS left",
            "b.node AS right",
            "a.size + if(a.node = b.node, 0, b.size) AS size",
        )
    )


def _explode_node_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "band",
        "left",
        "right",
        explode(array_distinct(array("left", "right"))).alias("node"),
    )


def _build_task_rows(paired_entries: DataFrame, depth: int) -> DataFrame:
    task_columns = {
        "depth": lit(depth),
        "is_right": _node_prefix(depth) == col("right"),
    }
    return paired_entries.withColumns(task_columns).select(
        *_NODE_PAIR_KEY, "is_right", "rank", "id", "fingerprint"
    )


def _node_prefix(depth: int) -> Column:
    return shiftrightunsigned("rank", 64 - depth)


def _rotate_left(code: Column, bits: int) -> Column:
    return shiftleft(code, bits).bitwiseOR(shiftrightunsigned(code, (64 - bits) % 64))


def _find_partition_edges(
    radius: int, blocks: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for table in _rebatch_by_node_pair(blocks):
        ids = table["id"].to_numpy()
        pair_offsets = _pair_offsets(table)
        pair_ids = offsets_to_segment_ids(pair_offsets)
        row_indices = np.arange(len(ids))
        right_starts = pair_offsets[1:] - segment_sums(
            table["is_right"].to_numpy(), pair_offsets
        )
        search_bounds = (
            np.maximum(row_indices + 1, right_starts[pair_ids]),
            pair_offsets[1:][pair_ids],
        )
        parents = row_indices.copy()
        for left, right in find_pairs_within_radius(
            table["fingerprint"].to_numpy().view(np.uint64), *search_bounds, radius
        ):
            _union_components(parents, left, right)
        roots = _find_roots(parents, row_indices)
        yield {
            "id": ids[roots != row_indices],
            "other": ids[roots[roots != row_indices]],
        }


def _rebatch_by_node_pair(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted rows so that no node pair is split across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in blocks:
        table = pa.Table.from_batches([*buffered, batch])
        last_start = _pair_offsets(table)[-2]
        if last_start:
            yield table.slice(0, last_start)
        buffered = table.slice(last_start).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _pair_offsets(table: pa.Table) -> np.ndarray:
    return segment_offsets(*(table[name].to_numpy() for name in _NODE_PAIR_KEY))


def _union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parents[parents[nodes]] != parents[nodes]).any():
        parents[nodes] = parents[parents[nodes]]
    return parents[nodes]
