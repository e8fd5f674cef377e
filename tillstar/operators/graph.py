"""Graph algorithms as iterative joins. Each iteration is materialized to truncate lineage and keep recovery cheap."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrays_zip,
    coalesce,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillstar.functions.money import sum_or_zero
from tillstar.operators.joins import lookup
from tillstar.shipping import ship_library
from tillstar.sources.scratch import discard, materialize, materialize_with_metrics

# Number of PageRank steps run as one Spark plan before the result is materialized and checked for convergence.
_STEPS_PER_PASS = 4

# A packed edge within a tile: each endpoint's index in its block, and the edge's share of the source's outgoing weight.
_LINK = np.dtype([("source", "<i4"), ("target", "<i4"), ("share", "<f8")])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the smallest node it is connected to.

    The smallest node of each component is omitted from the result. This alternates the large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): path lengths roughly halve per iteration,
    the edge count never grows, and the neighbours of a high-degree node are aggregated to a minimum, never collected.
    """
    high = F.col("high")
    low = F.col("low")
    lowest = F.col("lowest")
    links = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    links, metrics = materialize_with_metrics(
        links.filter(high != low).distinct(), "links", moved=count("*")
    )
    while metrics["moved"]:
        large_star = lookup(
            links.select(high, low), _min_neighbours(links, "low"), ["low"], "left"
        ).select(
            high, coalesce(lowest, low).alias("low"), lowest.isNotNull().alias("moved")
        )
        small_star = lookup(
            large_star, _min_neighbours(large_star, "high"), ["high"]
        ).select(
            when(low == lowest, high).otherwise(low).alias("high"),
            lowest.alias("low"),
            (F.col("moved") | (low != lowest)).alias("moved"),
        )
        deduplicated = small_star.groupBy(high, low).agg(F.max("moved").alias("moved"))
        previous_links = links
        links, metrics = materialize_with_metrics(
            deduplicated, "links", moved=count_if("moved")
        )
        discard(previous_links)
    return links.select(high.alias("node"), low.alias("component"))


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    task_links: int = 2_000_000,
) -> DataFrame:
    """Return the PageRank ``score`` of each ``node``.

    ``nodes`` must be distinct, and ``edges`` (``source``, ``target``, ``weight``) must refer only to those nodes.
    Scores sum to 1. Iteration stops once their total absolute change in a step is below ``tolerance``.

    Nodes are hash-partitioned into blocks, and the edges from one block to another form a tile of about ``task_links``
    edges. This spreads the edges of a high-degree node over a whole row or column of tiles. Tiles are cached and never
    reshuffled: each step sends a tile one array of scores and gets one array of sums back, with no per-edge shuffle.
    """
    outgoing = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").cast("double").alias("outgoing"), count("*").alias("degree")
    )
    node_stats, metrics = materialize_with_metrics(
        nodes.select("node")
        .dropna()
        .join(outgoing, "node", "left")
        .fillna(0, ["outgoing"]),
        "nodes",
        nodes=count("*"),
        links=sum_or_zero("degree"),
    )
    if not metrics["nodes"]:
        return node_stats.select("node", lit(0.0).alias("score"))
    n_blocks = math.ceil(
        max(math.sqrt(metrics["links"] / task_links), metrics["nodes"] / task_links)
    )
    blocks = materialize(
        node_stats.groupBy(_block_of("node", n_blocks).alias("block"))
        .agg(collect_list(struct("node", "outgoing")).alias("members"))
        .select("block", "members.node", "members.outgoing"),
        "blocks",
    )
    discard(node_stats)
    ship_library(nodes.sparkSession)
    # Use at least two partitions, since Spark would reshuffle a single partition for every join.
    tiles = (
        _build_tiles(blocks, edges, n_blocks)
        .repartition(n_blocks**2 + 1, "tile")
        .persist()
    )
    try:
        # Populate the cache first: Spark only uses a cached DataFrame's partitioning once it is materialized.
        tiles.count()
        ranks = _iterate_page_rank(
            tiles, blocks, n_blocks, metrics["nodes"], damping, tolerance
        )
    finally:
        tiles.unpersist()
    # Materialize one row per node, so Spark does not mistake a few large block rows for a broadcastable table.
    return materialize(
        blocks.join(ranks, "block").select(inline(arrays_zip("node", "score"))),
        "scores",
    )


def _iterate_page_rank(
    tiles: DataFrame,
    blocks: DataFrame,
    n_blocks: int,
    n_nodes: int,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Run PageRank to convergence and return the scores of each block.

    A dangling node (one with no outgoing edges) distributes its score evenly over all nodes. That contribution is
    the same for every node, so it only scales the fixed point and can be held constant during a pass.
    """
    terms = {
        "total": F.col("score"),
        "stranded": zip_with(
            "score",
            "outgoing",
            lambda score, weight: when(weight == 0, score).otherwise(0.0),
        ),
        "change": zip_with(
            "score", "previous", lambda score, previous: F.abs(score - previous)
        ),
    }
    block_sums = [
        aggregate(term, lit(0.0), lambda acc, x: acc + x).alias(name)
        for name, term in terms.items()
    ]
    ranks = blocks.select(
        "block", array_repeat(lit(1 / n_nodes), size("outgoing")).alias("score")
    )
    dangling_mass, delta, to_discard = 0.0, 1.0, []
    while delta >= tolerance:
        base_score = (1 - damping + damping * dangling_mass) / n_nodes
        updated = _propagate_ranks(tiles, ranks, n_blocks, damping, base_score).join(
            blocks.hint("shuffle_hash"), "block"
        )
        materialized, sums = materialize_with_metrics(
            updated.select("block", "score", *block_sums),
            "ranks",
            **{name: F.sum(name) for name in terms},
        )
        discard(*to_discard)
        ranks = materialized.select(
            "block", _scale_array(F.col("score"), 1 / sums["total"]).alias("score")
        )
        dangling_mass = sums["stranded"] / sums["total"]
        delta = sums["change"]
        to_discard = [materialized]
    return ranks.hint("shuffle_hash")


def _min_neighbours(links: DataFrame, node_col: str) -> DataFrame:
    return links.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _block_of(node_col: str, n_blocks: int) -> Column:
    return pmod(xxhash64(node_col), lit(n_blocks)).cast("int")


def _scale_array(values: Column, factor: float, offset: float = 0.0) -> Column:
    return transform(values, lambda value: offset + factor * value)


def _build_tiles(blocks: DataFrame, edges: DataFrame, n_blocks: int) -> DataFrame:
    """Return each ``tile`` with its packed ``links``, its target ``block`` and that block's node count (``width``).

    Empty tiles are included.
    """

    def pack_tile(
        key: tuple[pa.Scalar, ...], links: pa.Table, endpoints: pa.Table
    ) -> pa.Table:
        tile = key[0].as_py()
        rows = [
            endpoints["block"].to_pylist().index(block)
            for block in divmod(tile, n_blocks)
        ]
        packed = np.empty(len(links), _LINK)
        for col, row in zip(("source", "target"), rows):
            packed[col] = pc.index_in(
                links[col], endpoints["node"][row].values
            ).to_numpy()
        packed["share"] = (
            links["weight"].to_numpy()
            / endpoints["outgoing"][rows[0]].values.to_numpy()[packed["source"]]
        )
        metadata = {
            "tile": tile,
            "block": tile % n_blocks,
            "width": len(endpoints["node"][rows[1]]),
        }
        columns = {
            name: pa.array([value], pa.int32()) for name, value in metadata.items()
        }
        return pa.table({**columns, "links": [packed.tobytes()]})

    node_type = blocks.schema["node"].dataType.elementType
    typed = edges.select(
        *(F.col(col).cast(node_type) for col in ("source", "target")),
        F.col("weight").cast("double"),
    )
    links = typed.withColumn(
        "tile", _block_of("source", n_blocks) * n_blocks + _block_of("target", n_blocks)
    )
    row_tiles = f"sequence(block * {n_blocks}, block * {n_blocks} + {n_blocks - 1})"
    column_tiles = f"sequence(block, {n_blocks**2 - 1}, {n_blocks})"
    endpoints = blocks.withColumn(
        "tile", expr(f"explode(array_union({row_tiles}, {column_tiles}))")
    )
    links, endpoints = (
        df.repartitionById(n_blocks**2, "tile").groupBy("tile")
        for df in (links, endpoints)
    )
    return links.cogroup(endpoints).applyInArrow(
        pack_tile, "tile int, block int, width int, links binary"
    )


def _propagate_ranks(
    tiles: DataFrame, ranks: DataFrame, n_blocks: int, damping: float, base_score: float
) -> DataFrame:
    """Run one pass and return each block's scores, along with the ``previous`` scores from before the last step."""

    def sum_contributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            links = np.frombuffer(tile["links"][0].as_buffer(), _LINK)
            scores = tile["score"][0].values.to_numpy()
            sums = np.bincount(
                links["target"],
                links["share"] * scores[links["source"]],
                tile["width"][0].as_py(),
            )
            # Only the diagonal tile (same source and target block) emits the block's previous scores.
            is_diagonal = (
                tile["tile"][0].as_py() // n_blocks == tile["block"][0].as_py()
            )
            arrays = {
                "received": sums.astype(np.float64),
                "previous": scores if is_diagonal else scores[:0],
            }
            columns = {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in arrays.items()
            }
            yield pa.record_batch({"block": tile["block"], **columns})

    received = expr(
        "aggregate(slice(sums, 2, size(sums)), sums[0], (x, y) -> zip_with(x, y, (a, b) -> a + b))"
    )
    for _ in range(_STEPS_PER_PASS):
        scores = ranks.selectExpr(
            f"explode(sequence(block * {n_blocks}, block * {n_blocks} + {n_blocks - 1})) AS tile",
            "score",
        )
        ranks = (
            tiles.join(scores.hint("shuffle_hash"), "tile")
            .mapInArrow(
                sum_contributions,
                "block int, received array<double>, previous array<double>",
            )
            .groupBy("block")
            .agg(
                collect_list("received").alias("sums"),
                flatten(collect_list("previous")).alias("previous"),
            )
            .select(
                "block",
                "previous",
                _scale_array(received, damping, base_score).alias("score"),
            )
        )
    return ranks
