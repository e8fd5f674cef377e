"""Exact top-k maximum inner product search over integer vectors.

Candidates are scanned by descending norm and pruned with two Cauchy-Schwarz bounds, following Li et al., "FEXIPRO"
(2017). A query terminates early once its norm times the next candidate's norm falls below its k-th score. Until then,
a pair is pruned if its partial inner product over the leading SVD components of the corpus, plus the product of the
two residual norms, falls below that score. Remaining pairs get exact integer scores, so rotation affects only speed.

The norm ordering is global: candidates are processed in waves of increasing size, largest norms first. Within a wave,
each pair of an active query block and a candidate block is searched in one task, using the k-th scores of earlier waves
as thresholds. Finished queries are not shuffled again, and remaining candidates are skipped once no query is active.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log2,
    rand,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from tillstar.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_offsets,
)
from tillstar.llm.tasks import (
    Columns,
    shuffle_cleanup,
    map_partitions,
    configure_executors,
)
from tillstar.operators.frames import small_frame
from tillstar.operators.joins import lookup
from tillstar.session import map_concurrently
from tillstar.sources.scratch import discard, materialize, materialize_with_metrics

# Bounds are relaxed by this fraction of the product of the two norms, which far exceeds any floating-point error.
_ROUNDING_TOLERANCE = 1e-9
_MAX_TILE_SIZE = 256
_NO_SCORE = np.iinfo(np.int64).min

# Norms within about 2% share a bucket, so about 1,000 buckets cover all vectors whose scores fit in 64 bits.
_BUCKETS_PER_DOUBLING = 32
_WAVE_GROWTH = 8

_BLOCK_PAIR_KEY = ["query_block", "candidate_block"]
_MATCH_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each component of ``embedding`` quantized to ``floor(scale * x)``.

    Drops vectors that are null, contain a null or non-finite component, or have a norm so large that their scores
    would overflow 64 bits.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return embeddings.where(squared_norm < 9e18).select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    skip_own_id: bool = True,
    leading_energy: float = 0.8,
    block_values: int = 1 << 19,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for up to ``k`` top candidates per query.

    Both inputs need ``vec_id`` and ``vector``, as returned by ``quantize``. Ties go to the smaller id, and shorter
    vectors are zero-padded. Rows with a null id are ignored, duplicate candidates are listed once per occurrence,
    and queries with the same id share one ranking.

    Partial inner products cover the components that account for ``leading_energy`` of the candidates' squared norm.
    A block holds about ``block_values`` values. In each wave, each side is shuffled once per block of the other, so
    make blocks as large as executor memory allows; a task needs about 100 bytes per value.
    """
    spark = candidates.sparkSession
    configure_executors(spark)
    (queries, query_stats), (candidates, candidate_stats) = map_concurrently(
        spark, _materialize_with_norms, (queries, candidates)
    )
    width = max(query_stats["width"] or 1, candidate_stats["width"] or 1)
    block_rows = max(block_values // width, 1)
    ordering = _NormOrdering(candidates)
    axes, leading = _principal_axes(candidates, width, leading_energy)
    search = partial(
        _search_block, spark.sparkContext.broadcast(axes), leading, k, skip_own_id
    )

    ranked, materialized = _rank_top_k(small_frame(spark, [], _MATCH_SCHEMA), k), [
        queries,
        candidates,
    ]
    queries = queries.withColumn("floor", lit(_NO_SCORE))
    for wave in ordering.waves(block_rows):
        if wave.start:
            active = _filter_active_queries(
                queries,
                ranked.where(col("rank") == k),
                ordering.longest_from(wave.start),
            )
            queries, query_stats = materialize_with_metrics(
                active, "unfinished-queries", count=count("*")
            )
            materialized.append(queries)
        if not query_stats["count"]:
            break
        pairs = _block_pairs(
            queries, query_stats["count"], ordering.rows_at(wave), len(wave), block_rows
        )
        matches = pairs.applyInArrow(
            lambda left, right: search(left, right), _MATCH_SCHEMA
        )
        with shuffle_cleanup(spark):
            ranked = materialize(
                _rank_top_k(matches.unionByName(ranked.drop("rank")), k), "nearest"
            )
        materialized.append(ranked)
    discard(*(df for df in materialized if df is not ranked))
    return ranked


class _NormOrdering:
    """Assigns candidates positions by descending norm, using a histogram of norm buckets instead of a global sort.

    Each candidate gets a random position within its bucket's range. This leaves gaps and collisions, but any large
    range holds about one candidate per position, even if the data is heavily skewed on norm, vector or id.
    """

    def __init__(self, candidates: DataFrame) -> None:
        counts = dict(candidates.groupBy("length_class").count().collect())
        self._candidates = candidates
        self._top = max(counts, default=0)
        buckets = range(self._top, min(counts, default=0) - 1, -1)
        self._offsets = lengths_to_offsets(
            np.array([counts.get(bucket, 0) for bucket in buckets])
        )

    def waves(self, initial_size: int) -> Iterator[range]:
        """Yield geometrically growing ranges that cover all positions."""
        start = 0
        stop = initial_size
        num_positions = int(self._offsets[-1])
        while start < num_positions:
            yield range(start, min(stop, num_positions))
            start, stop = stop, stop * _WAVE_GROWTH

    def longest_from(self, position: int) -> float:
        """Return an upper bound on the norms from ``position`` onward, with a margin of at least 1 for rounding."""
        return 2 ** (self._class_at(position) / _BUCKETS_PER_DOUBLING)

    def rows_at(self, wave: range) -> DataFrame:
        """Return the candidates in ``wave``, with their position within it as ``place``."""
        offsets = lit(self._offsets.astype(np.int64))
        bucket = col("length_class")
        start, stop = (
            offsets[(self._top - bucket + shift).cast("int")] for shift in (0, 1)
        )
        return (
            self._candidates.where(
                bucket.between(self._class_at(wave[-1]), self._class_at(wave[0]))
            )
            .withColumn(
                "place", start + floor(col("draw") * (stop - start)) - wave.start
            )
            .where(col("place").between(0, len(wave) - 1))
        )

    def _class_at(self, position: int) -> int:
        return self._top + 1 - int(np.searchsorted(self._offsets, position, "right"))


class RotatedBlock:
    """Vectors sorted by descending norm, with their leading rotated components and residual norms."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, axes: np.ndarray, leading: int
    ) -> None:
        norms = np.linalg.norm(vectors, axis=1)
        self.order = np.argsort(-norms)
        self.ids, self.vectors, self.lengths = (
            ids[self.order],
            vectors[self.order],
            norms[self.order],
        )
        self.heads = self.vectors @ axes[:, :leading]
        self.residuals = np.linalg.norm(self.vectors @ axes[:, leading:], axis=1)


def top_k_in_block(
    queries: RotatedBlock,
    candidates: RotatedBlock,
    k: int,
    skip_own_id: bool,
    min_scores: np.ndarray | int = _NO_SCORE,
) -> tuple[dict[str, np.ndarray], int]:
    """Return each query's top ``k`` in a block at or above its minimum score, and the count of exactly scored pairs."""
    scores = np.full((len(queries.ids), k), _NO_SCORE)
    ids = np.zeros_like(scores)
    start = num_scored = 0
    while start < len(candidates.ids):
        # Tiles start small, because nothing can be pruned before a query has k scores.
        tile = slice(start, start + min(max(start, 2 * k), _MAX_TILE_SIZE))
        norm_bounds = queries.lengths * candidates.lengths[start]
        thresholds = np.maximum(scores[:, -1], min_scores)
        relaxed_thresholds = thresholds - _ROUNDING_TOLERANCE * norm_bounds
        active = np.flatnonzero(norm_bounds >= relaxed_thresholds)
        if not len(active):
            break
        pair_bounds = queries.heads[active] @ candidates.heads[tile].T
        pair_bounds += np.outer(queries.residuals[active], candidates.residuals[tile])
        rows, columns = np.nonzero(pair_bounds >= relaxed_thresholds[active, None])
        rows, columns = active[rows], columns + start
        products = _inner_products(queries.vectors, rows, candidates.vectors, columns)
        is_match = products >= thresholds[rows]
        if skip_own_id:
            is_match &= queries.ids[rows] != candidates.ids[columns]
        _merge_top_k(
            scores,
            ids,
            rows[is_match],
            products[is_match],
            candidates.ids[columns[is_match]],
        )
        start = tile.stop
        num_scored = num_scored + len(rows)
    filled = scores != _NO_SCORE
    return {
        "query_id": queries.ids[np.nonzero(filled)[0]],
        "vec_id": ids[filled],
        "score": scores[filled],
    }, num_scored


def _materialize_with_norms(vectors: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Materialize vectors with their norm, norm bucket and a random salt; also return the row count and max dimension.

    The salt (``draw``) is only for load balancing. It is materialized so every wave and retry sees the same values.
    """
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    with_norms = (
        vectors.select("vec_id", "vector")
        .withColumn("length", norm)
        .dropna()
        .withColumn("draw", rand(0))
    )
    bucketed = with_norms.withColumn(
        "length_class", ceil(log2(col("length") + 1) * _BUCKETS_PER_DOUBLING)
    )
    return materialize_with_metrics(
        bucketed, "vectors", count=count("*"), width=F.max(size("vector"))
    )


def _filter_active_queries(
    queries: DataFrame, kth_best: DataFrame, max_norm: float
) -> DataFrame:
    """Set ``floor`` to each query's k-th score and keep queries for which a ``max_norm`` candidate could reach it."""
    scored = lookup(
        queries,
        kth_best.select(col("query_id").alias("vec_id"), "score"),
        ["vec_id"],
        "left",
    )
    with_thresholds = scored.withColumn("floor", coalesce("score", "floor")).drop(
        "score"
    )
    return with_thresholds.where(col("length") * max_norm >= col("floor"))


def _block_pairs(
    queries: DataFrame, asked: int, wave: DataFrame, places: int, block_rows: int
) -> PandasCogroupedOps:
    """Cogroup by block pair, assigning each vector to one block and replicating it for each block of the other side."""

    def explode_block_ids(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    def group_by_pair(
        rows: DataFrame, names: list[str], *blocks: Column
    ) -> GroupedData:
        return rows.select(
            *names, *(block.alias(name) for block, name in zip(blocks, _BLOCK_PAIR_KEY))
        ).groupBy(_BLOCK_PAIR_KEY)

    num_query_blocks, num_candidate_blocks = (
        math.ceil(num_rows / block_rows) for num_rows in (asked, places)
    )
    query_block = (col("draw") * num_query_blocks).cast("int")
    candidate_block = (col("place") / block_rows).cast("int")
    query_groups = group_by_pair(
        queries,
        ["vec_id", "vector", "floor"],
        query_block,
        explode_block_ids(num_candidate_blocks),
    )
    return query_groups.cogroup(
        group_by_pair(
            wave,
            ["vec_id", "vector"],
            explode_block_ids(num_query_blocks),
            candidate_block,
        )
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _search_block(
    axes: Broadcast,
    leading: int,
    k: int,
    skip_own_id: bool,
    queries: pa.Table,
    candidates: pa.Table,
) -> pa.Table:
    query_block, candidate_block = (
        RotatedBlock(
            table["vec_id"].to_numpy(),
            _to_matrix(table["vector"], len(axes.value)),
            axes.value,
            leading,
        )
        for table in (queries, candidates)
    )
    return pa.table(
        top_k_in_block(
            query_block,
            candidate_block,
            k,
            skip_own_id,
            queries["floor"].to_numpy()[query_block.order],
        )[0]
    )


def _inner_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    products = np.empty(len(rows), np.int64)
    batch_size = max((1 << 16) // left.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left[rows[batch]], right[columns[batch]]
        )
    return products


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    """Merge new entries into each row's sorted top-k list, in place."""
    k = scores.shape[1]
    affected_rows = np.unique(rows)
    all_rows = np.concatenate([np.repeat(affected_rows, k), rows])
    all_scores = np.concatenate([scores[affected_rows].ravel(), new_scores])
    all_ids = np.concatenate([ids[affected_rows].ravel(), new_ids])
    order = np.lexsort([all_ids, ~all_scores, all_rows])
    row_offsets = segment_offsets(all_rows[order])
    top_indices = order[
        np.arange(len(order)) - row_offsets[offsets_to_segment_ids(row_offsets)] < k
    ].reshape(-1, k)
    scores[affected_rows], ids[affected_rows] = (
        all_scores[top_indices],
        all_ids[top_indices],
    )


def _principal_axes(
    candidates: DataFrame, width: int, energy: float
) -> tuple[np.ndarray, int]:
    """Return the candidates' right singular vectors as columns, and how many capture the given ``energy`` fraction.

    They are computed from the Gram matrix, which is ``width`` by ``width`` regardless of the number of vectors.
    """

    def compute_partial_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        gram = np.zeros((width, width))
        for batch in batches:
            vectors = _to_matrix(batch["vector"], width).astype(np.float64)
            gram += vectors.T @ vectors
        yield {"cell": np.flatnonzero(gram), "value": gram[gram != 0]}

    cells = map_partitions(
        candidates.select("vector"), compute_partial_gram, "cell long, value double"
    )
    totals = cells.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros((width, width))
    gram.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    axes, eigenvalues, _ = np.linalg.svd(gram)
    return (
        axes,
        int(np.searchsorted(np.cumsum(eigenvalues), energy * eigenvalues.sum())) + 1,
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
