"""Tokenize whole texts, encoding each distinct chunk only once per task.

Token ids are packed into one binary value per text, as little-endian unsigned 32-bit integers. This matches the
training file layout and can be read with ``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillstar.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
)
from tillstar.llm.tasks import Columns, map_partitions, texts

ID_TYPE = np.dtype("<u4")

# Maps a column of UTF-8 encoded chunks to a column of their packed token ids.
ChunkEncoder = Callable[[pa.Array], pa.Array]

_CHUNK_CACHE_BYTES = 32 << 20
_CHUNKS_PER_LINE = 256


def get_tokenizer_path(name: str) -> Path:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def tokenize(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Return each row's ``doc_id`` and packed ``ids``, using a byte-level BPE file from the ``tokenizers`` library.

    No special tokens are added, and special token strings in the input are encoded as ordinary text. An empty text
    has no ids. The file only needs to exist on the driver.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    _require_plain_byte_level(json.loads(definition))
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)
    return encode_by_chunks(
        docs, lambda chunks: _encode_with_library(broadcast_definition.value, chunks)
    )


def encode_by_chunks(docs: DataFrame, encode: ChunkEncoder) -> DataFrame:
    """Return each row's ``doc_id`` and packed ``ids``. Tokens must never span a ``find_chunk_starts`` boundary.

    Each task caches the first chunks it sees, which include the frequent ones, up to a fixed size limit.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        cached_chunks = cached_ids = pa.array([], pa.binary())
        for batch in batches:
            content, offsets = to_bytes_and_offsets(batch["text"])
            is_boundary = find_chunk_starts(content)
            is_boundary[offsets] = True
            boundaries = np.flatnonzero(is_boundary)
            chunks = pa.concat_arrays(
                [cached_chunks, to_binary_array(content, boundaries)]
            ).dictionary_encode()
            chunk_ids = pa.concat_arrays(
                [cached_ids, encode(chunks.dictionary[len(cached_chunks) :])]
            )
            ids, id_offsets = to_bytes_and_offsets(
                chunk_ids.take(chunks.indices[len(cached_chunks) :])
            )
            yield {
                "doc_id": batch["doc_id"],
                "ids": to_binary_array(
                    ids, id_offsets[np.searchsorted(boundaries, offsets)]
                ),
            }
            if chunks.dictionary.nbytes + chunk_ids.nbytes <= _CHUNK_CACHE_BYTES:
                cached_chunks = chunks.dictionary
                cached_ids = chunk_ids

    return map_partitions(texts(docs), encode_partition, "doc_id long, ids binary")


def find_chunk_starts(content: np.ndarray) -> np.ndarray:
    """Return a mask over the UTF-8 byte positions, plus the end, marking where a whitespace run definitely starts.

    The byte-level BPE pre-tokenizer regex always starts a new match at these positions and has no lookbehind, so
    the chunks between them can be encoded independently.
    """
    starts = np.append(
        (content == 0x20) | ((content >= 0x09) & (content <= 0x0D)), False
    )
    starts[1:] &= content > 0x20
    # Non-ASCII whitespace is two bytes with lead byte C2, or three bytes with lead byte E1 to E3.
    starts[2:] &= content[:-1] != 0xC2
    starts[3:] &= (content[:-2] < 0xE1) | (content[:-2] > 0xE3)
    return starts


def _encode_with_library(definition: str, chunks: pa.Array) -> pa.Array:
    """Encode chunks by concatenating them into lines, then splitting the token ids by byte offset.

    With one tokenizer call per chunk, the call overhead would exceed the cost of encoding.
    """
    tokenizer, token_lengths = _load_tokenizer(definition)
    content, offsets = to_bytes_and_offsets(chunks)
    is_line_start = ~find_chunk_starts(content)[offsets]
    is_line_start[::_CHUNKS_PER_LINE] = True
    lines = (
        to_binary_array(content, offsets[is_line_start]).cast(pa.string()).to_pylist()
    )
    encoded = (tokenizer.encode(line, add_special_tokens=False).ids for line in lines)
    ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
    return to_binary_array(
        ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)
    )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> tuple[Tokenizer, np.ndarray]:
    """Return the tokenizer and the byte length of each token, indexed by id."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return tokenizer, token_lengths


def _require_plain_byte_level(definition: dict) -> None:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    if (
        definition.get("normalizer")
        or definition.get("truncation")
        or definition.get("padding")
        or not all(token["special"] for token in definition.get("added_tokens", []))
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(
            "the tokenizer must be byte-level BPE that neither changes, pads nor cuts a text"
        )
