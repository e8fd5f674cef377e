"""Tokenization for batches of texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.arrays import lengths_to_offsets


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words. The words of text ``i`` are ``distinct[index[offsets[i]:offsets[i + 1]]]``.

    This lets per-word values be computed once per batch instead of once per occurrence.
    """

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Tokenize and dictionary-encode ``texts``, which must not contain nulls."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
            token_lists.offsets.to_numpy()
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)
