"""Tests for document splitting, bin planning and sequence packing, using exhaustive search and a round trip."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.compare import assert_rows
from tests.llm.corpus import read_rows
from tests.metrics import rows_moved
from tillstar.llm import queries
from tillstar.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    solve_subset_sum,
    pack,
    plan_bins,
)
from tillstar.llm.tokens import get_tokenizer_path


def count_sequences(pieces, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    end_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= capacity and sorted(end_offsets) == list(
        range(len(end_offsets))
    )
    return len(end_offsets)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_subset_sum_is_optimal(lengths, capacity):
    selected = solve_subset_sum(Counter(sorted(lengths, reverse=True)), capacity)
    sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert selected <= Counter(lengths)
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)


def test_plan_beats_best_fit_decreasing():
    assert list(plan_bins({4: 200, 3: 400}, 10)) == [({4: 1, 3: 2}, 200)]


def test_plan_stays_small_for_billions_of_pieces():
    rng = random.Random(3)
    histogram = {
        length: int(1e9 * rng.uniform(0.5, 1) * math.exp(-length / 150))
        for length in range(1, 513)
    }
    plan = list(plan_bins(histogram, 512))
    assert len(plan) < 3 * 512
    assert sum(num_bins for _, num_bins in plan) == math.ceil(
        sum(length * n for length, n in histogram.items()) / 512
    )


def test_documents_round_trip_through_assembled_sequences(frame, many_tasks):
    rng = random.Random(4)
    tokens_by_doc = {
        doc_id: [rng.randrange(1, 2**32) for _ in range(length)]
        for doc_id, length in enumerate([*range(35), 2000])
    }
    rows = [
        (doc_id, np.array(tokens, "<u4").tobytes())
        for doc_id, tokens in tokens_by_doc.items()
    ] + [(None, None)]
    packed = pack(
        split_into_pieces(frame(rows, "doc_id long, ids binary"), capacity=16),
        capacity=16,
    )
    pieces = packed.collect()
    assert count_sequences(pieces, 16) == math.ceil(
        sum(piece.length for piece in pieces) / 16
    )
    assert all(piece.length == 16 for piece in pieces if piece.piece)

    pieces_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(packed).collect():
        sequence_tokens = np.frombuffer(sequence.ids, "<u4").tolist()
        for piece in sequence.pieces:
            pieces_by_doc[piece.doc_id][piece.piece] = sequence_tokens[
                piece.offset : piece.offset + piece.length
            ]
    reassembled = {
        doc_id: [token for _, part in sorted(parts.items()) for token in part]
        for doc_id, parts in pieces_by_doc.items()
    }
    assert reassembled == {
        None: [0],
        **{doc_id: [*tokens, 0] for doc_id, tokens in tokens_by_doc.items()},
    }


def test_assigns_distinct_positions_to_duplicates_and_preserves_extra_columns(frame):
    schema = "doc_id long, piece int, length long, offset string, row string, number string, _slice string"
    packed = pack(frame([(1, 0, 2, "old", "a", "b", "c")] * 3, schema), capacity=4)
    assert_rows(
        packed,
        [(1, 0, 2, "a", "b", "c", *position) for position in [(0, 0), (0, 2), (1, 0)]],
    )


def test_skewed_piece_length_is_distributed_across_tasks(spark, many_tasks):
    pieces = spark.range(30_000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, 64, 1 + id % 61) AS length"
    )
    with rows_moved(spark) as metrics:
        max_end_offset = (
            pack(pieces, capacity=64).agg(F.max(col("offset") + col("length"))).first()
        )
    assert tuple(max_end_offset) == (64,) and metrics["most_in_a_task"] < 10_000


def test_empty_input_returns_no_rows_and_oversized_piece_raises(frame):
    schema = "doc_id long, piece int, length long"
    assert pack(frame([], schema)).collect() == []
    with pytest.raises(Exception, match="lengths must be 1 to 4"):
        pack(frame([(1, 0, 5)], schema), capacity=4)


def test_query_packs_all_documents_with_near_optimal_sequence_count(spark, medium_shop):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.PACKING_TOKENIZER)))
    expected = []
    for row in read_rows(medium_shop, "documents"):
        token_ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        starts = [0, *range((len(token_ids) - 1) % 2048 + 1, len(token_ids), 2048)]
        for piece, (start, part) in enumerate(
            zip(starts, np.split(token_ids, starts[1:]))
        ):
            expected.append((row["doc_id"], piece, start, len(part), zlib.crc32(part)))
    pieces = queries.packed_documents(spark, medium_shop).collect()
    assert_rows([piece[:5] for piece in pieces], expected)
    assert (
        count_sequences(pieces, 2048)
        <= math.ceil(sum(piece.length for piece in pieces) / 2048) + 1
    )
