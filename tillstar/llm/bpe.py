"""Vectorized byte-level BPE encoding and decoding.

A standard encoder processes one word at a time, repeatedly searching for its best merge. Here the distinct words of
a whole corpus block share one linked list of tokens. An inverted index maps each mergeable pair to its positions,
so each merge is applied once, in rank order, across all words, and only the two neighbours of a merged position
are reindexed. No shuffle is required.
"""

from __future__ import annotations

import heapq
from base64 import b64decode
from collections.abc import Iterator, Mapping
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tillstar.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    segment_offsets,
    spans_to_indices,
)
from tillstar.llm.tasks import Columns, map_batches
from tillstar.llm.tokens import ID_TYPE, encode_by_chunks

# Pre-tokenization pattern that splits text into words. Merges never cross word boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)
_NONE = -1


class Vocabulary:
    """BPE tokens in training rank order: every single byte, and each longer token after its parts.

    A token's id is its rank, and two adjacent tokens can merge if their concatenated bytes form a token.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        by_rank = {rank: token for token, rank in ranks.items()}
        self.size = max(by_rank) + 1
        self.tokens = pa.array(map(by_rank.get, range(self.size)), pa.binary())
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split_at]] * self.size + ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self._pairs, self._merged = np.array(
            [*sorted(merges.items()), (self.size**2, _NONE)]
        ).T.copy()

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Read a ``.tiktoken`` file, which has a base64-encoded token and its rank on each line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls({b64decode(token): int(rank) for token, rank in entries})

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair of ids, or -1 if the pair cannot merge."""
        pairs = left.astype(np.int64) * self.size + right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NONE)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and packed token ``ids`` for each row, matching tiktoken without special tokens.

    Null or empty text produces no token ids. Duplicate rows and null document ids are preserved.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return encode_by_chunks(
        docs, lambda chunks: _encode_chunks(broadcast_vocabulary.value, chunks)
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, packed token ``ids`` and their ``decoded`` bytes for each row.

    The output is binary because a truncated sequence may end mid-character. Null ``ids`` decode to empty bytes.
    An out-of-vocabulary id fails the job.
    """
    broadcast_tokens = encoded_df.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        packed, offsets = to_bytes_and_offsets(batch["ids"])
        tokens = broadcast_tokens.value.take(packed.view(ID_TYPE))
        if tokens.null_count or (offsets % ID_TYPE.itemsize).any():
            raise ValueError("these are not packed ids of this vocabulary")
        content, token_offsets = to_bytes_and_offsets(tokens)
        decoded = to_binary_array(content, token_offsets[offsets // ID_TYPE.itemsize])
        return {"doc_id": batch["doc_id"], "ids": batch["ids"], "decoded": decoded}

    return map_batches(
        encoded_df.select("doc_id", "ids"),
        decode_batch,
        "doc_id long, ids binary, decoded binary",
    )


def apply_merges(vocabulary: Vocabulary, words: pa.Array) -> pa.Array:
    """Encode each word's bytes as packed token ids. Words already in the vocabulary skip merging."""
    content, offsets = to_bytes_and_offsets(words)
    ids = vocabulary.byte_ids[content]
    whole_word_ids = pc.index_in(words, vocabulary.tokens).fill_null(_NONE).to_numpy()
    starts = offsets[:-1][whole_word_ids != _NONE]
    lengths = np.diff(offsets)[whole_word_ids != _NONE]
    whole_word_positions = spans_to_indices(starts, lengths)
    ids[whole_word_positions] = _NONE
    ids[starts] = whole_word_ids[whole_word_ids != _NONE]

    next_pos = np.arange(1, len(ids) + 1, dtype=np.int32)
    prev_pos = next_pos - 2
    next_pos[offsets[1:] - 1] = next_pos[whole_word_positions] = prev_pos[
        offsets[:-1]
    ] = _NONE
    index = _PairIndex(len(ids))

    def index_pairs_at(positions: np.ndarray) -> None:
        index.enter(
            positions, vocabulary.merged(ids[positions], ids[next_pos[positions]])
        )

    index_pairs_at(np.flatnonzero(next_pos != _NONE))
    for rank, positions in index.in_rank_order():
        left = _drop_overlapping_pairs(positions, next_pos)
        right = next_pos[left]
        ids[left], ids[right] = rank, _NONE
        index.forget(np.concatenate([left, right]))
        next_pos[left] = next_pos[right]
        with_successor = left[next_pos[left] != _NONE]
        prev_pos[next_pos[with_successor]] = with_successor
        predecessors = prev_pos[left]
        index_pairs_at(
            np.concatenate([with_successor, predecessors[predecessors != _NONE]])
        )

    has_token = ids != _NONE
    return to_binary_array(
        ids[has_token].astype(ID_TYPE), lengths_to_offsets(has_token)[offsets]
    )


class _PairIndex:
    """Inverted index from each mergeable pair, keyed by merge rank, to the positions of its left token.

    Uses lazy deletion: an entry whose position no longer holds that pair is skipped when its rank is popped.
    """

    def __init__(self, size: int) -> None:
        self._rank_at = np.full(size, _NONE, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._waiting: list[int] = []

    def enter(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self._rank_at[positions] = ranks
        entries = np.sort((ranks << 32 | positions)[ranks != _NONE])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        offsets = segment_offsets(ranks)
        for rank, (start, stop) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist())
        ):
            if rank not in self._positions:
                heapq.heappush(self._waiting, rank)
            self._positions.setdefault(rank, []).append(positions[start:stop])

    def forget(self, positions: np.ndarray) -> None:
        self._rank_at[positions] = _NONE

    def in_rank_order(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each rank that still has valid entries, with its positions in ascending order."""
        while self._waiting:
            rank = heapq.heappop(self._waiting)
            positions = np.concatenate(self._positions.pop(rank))
            positions = np.sort(positions[self._rank_at[positions] == rank])
            if len(positions):
                yield rank, positions[segment_offsets(positions)[:-1]]


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in an overlapping run such as ``aaaaa``, matching left-to-right merging."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    run_start = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return positions[(indices - run_start) % 2 == 0]


def _encode_chunks(vocabulary: Vocabulary, chunks: pa.Array) -> pa.Array:
    matches = chain.from_iterable(
        map(
            _SPLIT_REGEX.findall,
            chunks.cast(pa.string()).to_numpy(zero_copy_only=False),
        )
    )
    words = pa.array(matches, pa.string()).cast(pa.binary())
    first_word_indices = np.searchsorted(
        to_bytes_and_offsets(words)[1], to_bytes_and_offsets(chunks)[1]
    )
    distinct = words.dictionary_encode()
    ids, offsets = to_bytes_and_offsets(
        apply_merges(vocabulary, distinct.dictionary).take(distinct.indices)
    )
    return to_binary_array(ids, offsets[first_word_indices])
