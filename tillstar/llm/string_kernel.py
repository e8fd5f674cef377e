"""A gap-weighted subsequence kernel on words (Lodhi et al., 2002), approximated with Nystroem landmarks.

Word similarity is measured by shared subsequences of three to five characters, including the start and end markers.
A subsequence may skip one character at each step and is penalized for each gap, so a word with inserted letters is
still similar to the original. The kernel of two sentences is the sum over all pairs of their words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.arrays import (
    to_bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    spans_to_indices,
)

SHORTEST, LONGEST = 3, 5
GAP_DECAY = 0.6

# All subsequence patterns, as character offsets relative to the first character.
_SUBSEQUENCE_OFFSETS = [
    tuple(np.cumsum([0, *steps]).tolist())
    for length in range(SHORTEST, LONGEST + 1)
    for steps in product((1, 2), repeat=length - 1)
]

_DEAD, _ROOT = 0, 1
_WORDS_PER_BATCH = 4096


class Landmarks:
    """Landmark words with their subsequences indexed in a trie. Only those subsequences contribute to kernel values."""

    def __init__(self, words: Sequence[str]) -> None:
        self.words = pa.array(words, pa.string())
        chars, offsets = _encode_words(self.words)
        self._alphabet = np.zeros(256, np.int32)
        self._alphabet[np.unique(chars)] = np.arange(1, len(np.unique(chars)) + 1)
        self._width = int(self._alphabet.max()) + 1

        edges: dict[int, int] = {}
        for word in np.split(self._alphabet[chars], offsets[1:-1]):
            for pattern in _SUBSEQUENCE_OFFSETS:
                for subsequence in zip(*(word[offset:].tolist() for offset in pattern)):
                    state = _ROOT
                    for symbol in subsequence:
                        state = edges.setdefault(
                            state * self._width + symbol, len(edges) + 2
                        )
        self._states = len(edges) + 2
        self._next = np.full(self._states * self._width, _DEAD, np.int32)
        self._next[list(edges)] = list(edges.values())

        landmark_ids, states, values = self._features(self.words)
        order = np.argsort(states, kind="stable")
        self._holders = landmark_ids[order]
        self._values = values[order]
        self._holder_offsets = lengths_to_offsets(
            np.bincount(states, minlength=self._states)
        )

    def kernel(self, sentences: pa.ListArray) -> np.ndarray:
        """Compute the kernel matrix between sentences (lists of words) and landmarks."""
        matrix = np.zeros((len(sentences), len(self.words)), np.float32)
        for start in range(0, len(sentences), 64):
            batch = sentences[start : start + 64]
            word_ids, states, values = self._features(batch.flatten())
            counts = np.diff(self._holder_offsets)[states]
            postings = spans_to_indices(self._holder_offsets[states], counts)
            sentence_ids = offsets_to_segment_ids(
                lengths_to_offsets(batch.value_lengths().to_numpy())
            )[word_ids]
            cells = (
                np.repeat(sentence_ids * len(self.words), counts)
                + self._holders[postings]
            )
            sums = np.bincount(
                cells,
                np.repeat(values, counts) * self._values[postings],
                len(batch) * len(self.words),
            )
            matrix[start : start + 64] = sums.reshape(len(batch), -1)
        return matrix

    def whitening(self) -> np.ndarray:
        """Return the matrix that maps kernel values to features whose inner products approximate the kernel."""
        singletons = pa.ListArray.from_arrays(
            np.arange(len(self.words) + 1), self.words
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(singletons).astype(np.float64)
        )
        is_significant = eigenvalues > 1e-5 * eigenvalues.max()
        return (
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
        ).astype(np.float32)

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark coefficients into equivalent per-subsequence weights."""
        return segment_sums(
            self._values * coefficients[self._holders], self._holder_offsets
        ).astype(np.float32)

    def weigh(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Score each word with the subsequence ``weights`` from ``fold``. Cost is independent of the landmark count."""
        scores = np.zeros(len(words))
        for start in range(0, len(words), _WORDS_PER_BATCH):
            chars, offsets = _encode_words(words[start : start + _WORDS_PER_BATCH])
            position_scores = sum(
                weights.take(states) * np.float32(decay)
                for states, decay in self._walk(chars)
            )
            scores[start : start + _WORDS_PER_BATCH] = segment_sums(
                position_scores, offsets
            ) / _norms(np.diff(offsets))
        return scores

    def _features(self, words: pa.Array) -> list[np.ndarray]:
        """Return the word index, trie state and feature value of each occurrence of a landmark subsequence."""
        chars, offsets = _encode_words(words)
        char_to_word = offsets_to_segment_ids(offsets)
        norms = _norms(np.diff(offsets))
        features = []
        for states, decay in self._walk(chars):
            word_ids = char_to_word[states != _DEAD]
            features.append(
                (word_ids, states[states != _DEAD], decay / norms[word_ids])
            )
        return [np.concatenate(column) for column in zip(*features)]

    def _walk(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """For each subsequence pattern, yield the trie state reached from every position and the pattern's gap decay.

        End markers have no outgoing edges and start markers occur only at the root, so no match spans two words.
        """
        symbols = np.append(self._alphabet[chars], np.zeros(2 * LONGEST, np.int32))
        stack = [(self._next.take(_ROOT * self._width + symbols[: len(chars)]), 1, 0)]
        while stack:
            states, length, offset = stack.pop()
            if length >= SHORTEST:
                yield states, GAP_DECAY ** (offset + 1 - length)
            if length < LONGEST:
                rows = states.astype(np.intp) * self._width
                for next_offset in (offset + 1, offset + 2):
                    stack.append(
                        (
                            self._next.take(rows + symbols[next_offset:][: len(chars)]),
                            length + 1,
                            next_offset,
                        )
                    )


def _encode_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Add boundary markers and return one byte per character, plus word offsets. Scripts beyond Latin-1 collide."""
    marked = pc.binary_join_element_wise("^", words.cast(pa.string()), "$", "")
    code_points = np.frombuffer(
        to_bytes_and_offsets(marked)[0].tobytes().decode().encode("utf-32-le"),
        np.uint32,
    )
    chars = np.where(code_points < 128, code_points, 128 + code_points % 128).astype(
        np.uint8
    )
    return chars, lengths_to_offsets(pc.utf8_length(marked).to_numpy())


def _norms(lengths: np.ndarray) -> np.ndarray:
    """Return each word's kernel norm, assuming no repeated subsequences. Normalizing avoids favoring long words."""
    squared_norms = sum(
        np.maximum(lengths - pattern[-1], 0)
        * GAP_DECAY ** (2 * (pattern[-1] + 1 - len(pattern)))
        for pattern in _SUBSEQUENCE_OFFSETS
    )
    return np.sqrt(np.maximum(squared_norms, 1))
