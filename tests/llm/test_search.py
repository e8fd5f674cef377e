"""Tests for exact top-k vector search against a brute-force reference."""

import numpy as np
import pytest

from tests.compare import assert_rows
from tests.llm.corpus import run_duckdb_query
from tillstar.llm import queries, search
from tillstar.llm.search import RotatedBlock, top_k_in_block, quantize, top_k

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )


def test_query_matches_reference_sql(spark, large_shop):
    embeddings = queries.table(spark, large_shop, "embeddings").toArrow()
    expected = run_duckdb_query(
        queries.statement("nearest_vectors"), embeddings=embeddings
    )
    assert_rows(queries.nearest_vectors(spark, large_shop), expected)


@pytest.mark.parametrize("block_values", [100, 10**6])
def test_handles_ties_and_edge_case_vectors_at_any_block_size(frame, block_values):
    vectors = [
        *np.random.default_rng(6).integers(-2, 3, (300, 4)).tolist(),
        [],
        [1],
        [0] * 4,
        [2**30 + 1, 2**30, 1, 0],
    ]
    rows = [*enumerate(vectors), (5, vectors[5]), (400, [2**30, 2**30 + 1, 0, 1])]
    query_rows = rows[-40:-2]
    result = top_k(
        frame(query_rows, VECTOR_SCHEMA),
        frame([*rows, (None, [9]), (9, None)], VECTOR_SCHEMA),
        7,
        block_values=block_values,
    )
    assert_rows(result, brute_force_top_k(query_rows, rows, 7))


def test_prunes_most_pairs_when_norms_or_directions_differ():
    rng = np.random.default_rng(7)
    for vectors in (
        rng.normal(size=(5000, 32)) * rng.lognormal(size=(5000, 1)),
        rng.normal(size=(5000, 4)) @ rng.normal(size=(4, 32))
        + 0.2 * rng.normal(size=(5000, 32)),
    ):
        vectors, ids = (100 * vectors).astype(np.int64), np.arange(5000)
        axes = np.linalg.svd(vectors, full_matrices=False)[2].T
        blocks = (
            RotatedBlock(ids[:num_rows], vectors[:num_rows], axes, 8)
            for num_rows in (20, 5000)
        )
        result, num_exact_scores = top_k_in_block(*blocks, k=5, skip_own_id=True)
        rows = list(enumerate(vectors.tolist()))
        expected = [
            (query_id, vec_id, score)
            for query_id, _, vec_id, score in brute_force_top_k(rows[:20], rows, 5)
        ]
        assert_rows(zip(*map(np.ndarray.tolist, result.values())), expected)
        assert num_exact_scores < 0.1 * 20 * 5000


@pytest.fixture
def waves(monkeypatch):
    """Record the query count and candidate block sizes of each search wave."""
    wave_stats = []
    original_block_pairs = search._block_pairs

    def block_pairs_spy(query_df, num_queries, wave, positions, block_rows):
        wave_stats.append(
            (
                num_queries,
                np.bincount([row.place // block_rows for row in wave.collect()]),
            )
        )
        return original_block_pairs(query_df, num_queries, wave, positions, block_rows)

    monkeypatch.setattr(search, "_block_pairs", block_pairs_spy)
    return wave_stats


def test_low_norm_candidates_are_not_shuffled_after_all_queries_finish(frame, waves):
    rng = np.random.default_rng(8)
    vectors = (
        100 * rng.normal(size=(6000, 4)) * rng.lognormal(sigma=1.5, size=(6000, 1))
    )
    rows = list(enumerate(vectors.astype(int).tolist()))
    result = top_k(
        frame(rows[:30], VECTOR_SCHEMA), frame(rows, VECTOR_SCHEMA), 5, block_values=200
    )
    assert_rows(result, brute_force_top_k(rows[:30], rows, 5))
    assert (
        sum(num_queries * sizes.sum() for num_queries, sizes in waves) < 0.1 * 30 * 6000
    )


def test_query_with_negative_top_scores_scans_lowest_norm_candidates(frame, many_tasks):
    rows = [(n, [n // 2 + 1, 0]) for n in range(400)]
    query_rows = [(-1, [-3, 0]), (-2, [3, 0]), (-3, [0, 0])]
    assert_rows(
        top_k(
            frame(query_rows, VECTOR_SCHEMA),
            frame(rows, VECTOR_SCHEMA),
            5,
            block_values=4,
        ),
        brute_force_top_k(query_rows, rows, 5),
    )


def test_heavily_duplicated_candidate_is_distributed_across_blocks(frame, waves):
    rows = [
        *enumerate(np.random.default_rng(9).integers(-9, 10, (2000, 2)).tolist()),
        *[(7, [9, 9])] * 1000,
    ]
    result = top_k(
        frame(rows[:20], VECTOR_SCHEMA), frame(rows, VECTOR_SCHEMA), 3, block_values=200
    )
    assert_rows(result, brute_force_top_k(rows[:20], rows, 3))
    assert max(sizes.max() for _, sizes in waves) < 150


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(frame):
    invalid_vectors = [
        None,
        [None, 1.0],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1e30, 1.0],
    ]
    rows = [
        (vec_id, vector, "x")
        for vec_id, vector in enumerate([[0.5, -0.0001], [1.0, 1.0], *invalid_vectors])
    ]
    vectors = quantize(
        frame(rows, "vec_id long, embedding array<float>, vector string")
    )
    assert_rows(top_k(vectors, vectors), [(0, 1, 1, 511 * 1024), (1, 1, 0, 511 * 1024)])


def test_empty_queries_or_candidates_return_no_rows(frame):
    single_row_df = frame([(1, [1])], VECTOR_SCHEMA)
    empty_df = frame([], VECTOR_SCHEMA)
    assert (
        top_k(single_row_df, empty_df).collect()
        == top_k(empty_df, single_row_df).collect()
        == []
    )
