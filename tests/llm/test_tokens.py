"""Test both encoders against their reference libraries, tiktoken and Hugging Face tokenizers."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.compare import assert_rows
from tests.llm.corpus import read_rows
from tillstar.llm import bpe, queries
from tillstar.llm.tokens import find_chunk_starts, tokenize, get_tokenizer_path

EDGE_CASE_CHARACTERS = "ab'sl1. \t\n\r\x1c\x85\xa0\xe0\u1680\u2003\u2028\u3000あ😀"


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(get_tokenizer_path(queries.MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "expected", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture
def texts(odd_texts):
    rng = random.Random(1)
    return odd_texts + [
        "".join(rng.choices(EDGE_CASE_CHARACTERS, k=200)) for _ in range(40)
    ]


def pack_token_ids(token_ids):
    return np.array(token_ids, "<u4").tobytes()


@settings(max_examples=300, deadline=None, database=None)
@given(st.text(EDGE_CASE_CHARACTERS, max_size=12))
def test_chunking_preserves_split_pattern_matches(text):
    text_bytes = np.frombuffer(text.encode(), np.uint8)
    chunks = [
        chunk.tobytes().decode()
        for chunk in np.split(text_bytes, np.flatnonzero(find_chunk_starts(text_bytes)))
    ]
    assert [
        word for chunk in chunks for word in regex.findall(bpe.SPLIT_PATTERN, chunk)
    ] == regex.findall(bpe.SPLIT_PATTERN, text)


def test_apply_merges_matches_per_word_tiktoken_encoding(vocabulary, library):
    rng = random.Random(2)
    alpha_tokens = [
        token.decode() for token in vocabulary.tokens.to_pylist() if token.isalpha()
    ]
    words = [
        "".join(rng.choices(alpha_tokens, k=rng.randint(1, 4))) for _ in range(20_000)
    ]
    words += [
        unit * repeats
        for unit in ("a", "ab", "aab", ".", "-", " ", "0", "я", "😀")
        for repeats in range(1, 70)
    ]
    actual = bpe.apply_merges(vocabulary, pa.array(words).cast(pa.binary())).to_pylist()
    assert actual == [pack_token_ids(library.encode_ordinary(word)) for word in words]


def test_encoding_matches_tiktoken_and_decoding_is_lossless(
    documents, small_blocks, texts, vocabulary, library
):
    doc_ids = [None, 7, 7, *range(10, 7 + len(texts))]
    actual = bpe.decode(
        bpe.encode(documents(texts, doc_ids), vocabulary), vocabulary
    ).collect()
    expected = [
        (
            doc_id,
            pack_token_ids(library.encode_ordinary(text or "")),
            (text or "").encode(),
        )
        for doc_id, text in zip(doc_ids, texts)
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_round_trip_query_returns_digests_for_every_document(
    spark, small_shop, library
):
    expected = []
    for row in read_rows(small_shop, "documents"):
        token_ids = library.encode_ordinary(row["text"])
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (pack_token_ids(token_ids), row["text"].encode())
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert_rows(queries.bpe_round_trip(spark, small_shop), expected)


def test_decode_returns_empty_bytes_for_null_and_raises_on_unknown_ids(
    frame, vocabulary
):
    assert (
        bpe.decode(frame([(1, None)], "doc_id long, ids binary"), vocabulary)
        .first()
        .decoded
        == b""
    )
    with pytest.raises(PythonException):
        bpe.decode(
            frame([(1, pack_token_ids([10**6]))], "doc_id long, ids binary"), vocabulary
        ).collect()


def test_chunked_tokenization_matches_whole_text_tokenization(
    documents, small_blocks, texts
):
    path = get_tokenizer_path(queries.PACKING_TOKENIZER)
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    expected = [
        pack_token_ids(tokenizer.encode(text or "", add_special_tokens=False).ids)
        for text in texts
    ]
    assert_rows(tokenize(documents(texts), path), enumerate(expected))


def test_rejects_tokenizer_incompatible_with_chunking(documents):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize(documents(["a"]), get_tokenizer_path("word_bpe_49k.json"))


def test_empty_input_returns_no_rows(documents, vocabulary):
    assert bpe.decode(bpe.encode(documents([]), vocabulary), vocabulary).collect() == []
