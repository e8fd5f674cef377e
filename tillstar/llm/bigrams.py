"""A sharded index of a corpus's words, bigrams and trigrams that maps each trigram back to its occurrences.

Data is partitioned in three ways. A *block* is a batch of documents. A *part* is a hash-range partition of the
vocabulary and assigns ids to its words. A *shard* holds bigrams partitioned by their first word, the *context*; very
frequent contexts are salted across several shards. A trigram is co-located with its trailing bigram. A block emits
each distinct word or trigram once, however often it occurs there, and nothing is collected or broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from tillstar.llm.arrays import (
    factorize,
    invert_permutation,
    lengths_to_offsets,
    segment_sums,
    splitmix64_hash,
    sum_by_index,
)
from tillstar.llm.packets import (
    Inbox,
    Packet,
    PacketStore,
    deliver,
    flat_map_packets,
    gaps,
    scatter,
    map_blocks_to_packets,
)
from tillstar.llm.words import EncodedWords

# A word id is the word's part, followed by this many bits for its frequency rank within the part.
_RANK_BITS = 32

# The boundary is both the last token of a document and the first context of the next. No real word is empty.
_BOUNDARY_TOKEN = b""


@dataclass(frozen=True)
class BigramIndex:
    """The materialized index packets, and the number of ``tokens`` and distinct ``words`` in the training data.

    * ``parts`` has ``vocabulary``: the training count of each word in a part, ordered by rank.
    * ``blocks`` has ``documents`` and ``occurrences``; see ``DocumentBlock``.
    * ``shards`` has ``bigrams`` and ``askers``; see ``Shard``. For each part and shard it also has a ``menu``, with
      the delta-encoded ranks of the shard's contexts and second words, and ``tables``, with the number of training
      bigrams for each of those. ``trigrams``, ``histories`` and ``history-tables`` are the trigram equivalents;
      see ``Trigrams``.
    """

    parts: PacketStore
    blocks: PacketStore
    shards: PacketStore
    tokens: int
    words: int


def build_index(docs: DataFrame, shard_tokens: int) -> BigramIndex:
    """Index rows of ``doc_id``, ``text`` and ``learned``, with about ``shard_tokens`` tokens per shard.

    A document's tokens are its ASCII-lowercased words followed by one boundary token. All rows are indexed, but only
    training rows (``learned``) are counted. Words are identified by a 64-bit hash.
    """
    tokenized = PacketStore(
        map_blocks_to_packets(docs, _tokenize_block),
        "words",
        figures=2,
        short_lived="words",
    )
    part_count, shard_count = (
        max(math.ceil(total / shard_tokens), 1) for total in tokenized.figures
    )
    id_requests = flat_map_packets(
        tokenized.take("words"), partial(_request_word_ids, part_count)
    )
    id_assignments = deliver([id_requests], partial(_assign_word_ids, shard_tokens))
    parts = PacketStore(id_assignments, "vocabulary", figures=2, short_lived="numbers")
    tokenized.discard(only_short_lived=True)

    ngram_packets = deliver(
        [tokenized.take("stream"), parts.take("numbers")],
        partial(_emit_ngram_counts, shard_count),
    )
    blocks = PacketStore(ngram_packets, "occurrences", short_lived="counts")
    tokenized.discard()
    parts.discard(only_short_lived=True)
    shards = PacketStore(deliver([blocks.take("counts")], _merge_counts), "bigrams")
    blocks.discard(only_short_lived=True)
    return BigramIndex(parts, blocks, shards, *map(int, parts.figures))


@dataclass(frozen=True)
class Shard:
    """A shard's bigrams: bigram ``i`` is ``(contexts[context[i]], words[word[i]])``, with training count ``counts[i]``."""

    contexts: np.ndarray
    words: np.ndarray
    context: np.ndarray
    word: np.ndarray
    counts: np.ndarray

    @classmethod
    def read(cls, inbox: Inbox) -> Shard:
        """Deserialize a shard from its ``bigrams`` packet."""
        *deltas, word, counts = inbox.joined("bigrams")
        return cls(*map(np.cumsum, deltas), word, counts)

    def packet(self, number: int) -> Packet:
        """Serialize to a ``bigrams`` packet addressed to this shard."""
        deltas = map(gaps, (self.contexts, self.words, self.context))
        return Packet.of("bigrams", number, number, *deltas, self.word, self.counts)

    def report_menu(self, number: int) -> Iterator[Packet]:
        """Send each part the ranks of its words in this shard, so the joined responses align with the shard's arrays."""
        for part, slices in self._runs_by_part():
            ranks = (
                word_ids[span] % (1 << _RANK_BITS)
                for word_ids, span in zip((self.contexts, self.words), slices)
            )
            yield Packet.of("menu", part, number, *map(gaps, ranks))

    def report_tables(
        self, number: int, table_counts: np.ndarray, *extra_values: np.ndarray
    ) -> Iterator[Packet]:
        """Send each part the sums of ``table_counts`` by context and by second word, and of ``extra_values`` by context."""
        sums = sum_by_index(
            self.context, table_counts, len(self.contexts)
        ), sum_by_index(self.word, table_counts, len(self.words))
        extra_sums = [
            np.bincount(self.context, values).astype(values.dtype)
            for values in extra_values
        ]
        for part, (context_slice, word_slice) in self._runs_by_part():
            by_context = (values[context_slice] for values in extra_sums)
            yield Packet.of(
                "tables",
                part,
                number,
                sums[0][context_slice],
                sums[1][word_slice],
                *by_context,
            )

    def _runs_by_part(self) -> Iterator[tuple[int, list[slice]]]:
        parts = self.contexts >> _RANK_BITS, self.words >> _RANK_BITS
        for part in np.union1d(*parts):
            yield part, [
                slice(*np.searchsorted(part_ids, [part, part + 1]))
                for part_ids in parts
            ]


@dataclass(frozen=True)
class Trigrams:
    """A shard's trigrams: trigram ``i`` ends in the shard's ``bigram[i]``, and its first two words are ``history[i]``.

    Each history is a restaurant in the Chinese restaurant process (CRP). The ``shared`` histories also have
    continuations in other shards, and are aggregated in their ``parts``.
    """

    bigram: np.ndarray
    shared: np.ndarray
    parts: np.ndarray
    history: np.ndarray
    counts: np.ndarray

    @classmethod
    def read(cls, inbox: Inbox) -> Trigrams:
        """Deserialize the trigrams from their ``trigrams`` packet."""
        *deltas, history, counts = inbox.joined("trigrams")
        return cls(*map(np.cumsum, deltas), history, counts)

    def packet(self, number: int) -> Packet:
        """Serialize to a ``trigrams`` packet addressed to the owning shard."""
        deltas = map(gaps, (self.bigram, self.shared, self.parts))
        return Packet.of("trigrams", number, number, *deltas, self.history, self.counts)

    def report_tables(self, number: int, table_counts: np.ndarray) -> Iterator[Packet]:
        """Send each part the CRP customer and table counts of its shared histories."""
        sums = [
            sum_by_index(self.history, values, 0)[self.shared]
            for values in (self.counts, table_counts)
        ]
        return scatter(
            "history-tables",
            self.parts,
            number,
            lambda span: (values[span] for values in sums),
        )


def send_trigram_responses(
    number: int, inbox: Inbox, values: np.ndarray
) -> Iterator[Packet]:
    """Send each block in a shard's ``askers`` packet the ``values`` of the trigrams that occur in it."""
    blocks, *requests = inbox.joined("askers")
    for block, index_deltas in zip(blocks, requests):
        yield Packet.of("answers", block, number, values[np.cumsum(index_deltas)])


@dataclass(frozen=True)
class DocumentBlock:
    """The documents of a block. ``log_counts`` is the sum of log10(1 + training count) over a document's tokens."""

    ids: np.ndarray
    id_is_null: np.ndarray
    learned: np.ndarray
    n_tokens: np.ndarray
    n_known: np.ndarray
    log_counts: np.ndarray

    def sum_answers(self, inbox: Inbox) -> np.ndarray:
        """Sum the values returned by the shards over each document's tokens."""
        (values,), (indices,) = inbox.joined("answers"), inbox.joined("occurrences")
        return segment_sums(values[indices], lengths_to_offsets(self.n_tokens))


def _tokenize_block(number: int, block: pa.RecordBatch) -> Iterator[Packet]:
    words = EncodedWords.of(pc.ascii_lower(block["text"]))
    distinct_tokens = [
        *words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False),
        _BOUNDARY_TOKEN,
    ]
    hashes, indices = factorize(
        np.fromiter(map(xxh64_intdigest, distinct_tokens), np.uint64)
    )
    stream = indices[np.insert(words.index, words.offsets[1:], len(words.distinct))]
    is_train_doc = block["learned"].to_numpy(zero_copy_only=False)
    n_tokens = words.counts + 1
    is_train_token = np.repeat(is_train_doc, n_tokens)
    counts = (
        np.bincount(stream[mask], minlength=len(hashes))
        for mask in (is_train_token, ~is_train_token)
    )
    doc_id_arrays = block["doc_id"].fill_null(0).to_numpy(), block[
        "doc_id"
    ].is_null().to_numpy(zero_copy_only=False)
    yield Packet.of(
        "words",
        number,
        number,
        gaps(hashes),
        *counts,
        figures=(len(hashes), len(stream)),
    )
    yield Packet.of(
        "stream", number, number, stream, *doc_id_arrays, is_train_doc, n_tokens
    )


def _request_word_ids(parts: int, words: Packet) -> Iterator[Packet]:
    hash_deltas, train_counts, held_out_counts = words.arrays()
    hashes = np.cumsum(hash_deltas)
    part = ((hashes >> 32) * np.uint64(parts)) >> 32
    return scatter(
        "words",
        part,
        words.sender,
        lambda span: (gaps(hashes[span]), train_counts[span], held_out_counts[span]),
    )


def _assign_word_ids(shard_tokens: int, part: int, inbox: Inbox) -> Iterator[Packet]:
    requests = inbox.by_sender("words")
    hash_deltas, train_counts, held_out_counts = zip(*requests.values())
    distinct, word = factorize(
        np.concatenate([np.cumsum(deltas) for deltas in hash_deltas])
    )
    counts = sum_by_index(word, np.concatenate(train_counts), len(distinct))
    occurrences = counts + sum_by_index(
        word, np.concatenate(held_out_counts), len(distinct)
    )
    by_frequency = np.argsort(-occurrences, kind="stable")
    word_ids = invert_permutation(by_frequency) + np.int64(part << _RANK_BITS)
    # Salt skewed contexts so that none contributes more than a quarter of a shard's tokens.
    salt_buckets = 1 + 4 * occurrences // shard_tokens
    for block, indices in zip(
        requests, np.split(word, lengths_to_offsets(list(map(len, train_counts)))[1:])
    ):
        yield Packet.of(
            "numbers",
            block,
            part,
            word_ids[indices],
            counts[indices],
            salt_buckets[indices],
        )
    yield Packet.of(
        "vocabulary",
        part,
        part,
        counts[by_frequency],
        figures=(counts.sum(), np.count_nonzero(counts)),
    )


def _emit_ngram_counts(shards: int, block: int, inbox: Inbox) -> Iterator[Packet]:
    stream, *doc_id_arrays, is_train_doc, n_tokens = inbox.joined("stream")
    word_ids, word_counts, salt_buckets = inbox.joined("numbers")
    offsets = lengths_to_offsets(n_tokens)
    unigram_sums = (
        segment_sums(values[stream], offsets)
        for values in (word_counts > 0, np.log10(word_counts + 1))
    )
    yield Packet.of(
        "documents", block, block, *doc_id_arrays, is_train_doc, n_tokens, *unigram_sums
    )

    by_id = np.argsort(word_ids)
    word_ids, salt_buckets, stream = (
        word_ids[by_id],
        salt_buckets[by_id],
        invert_permutation(by_id)[stream],
    )
    bigram_keys, indices = np.unique(
        np.roll(stream, 1).astype(np.int64) * len(word_ids) + stream,
        return_inverse=True,
    )
    context, word = np.divmod(bigram_keys, len(word_ids))
    hashes = (splitmix64_hash(word_ids) >> 2).astype(np.int64)
    shard = ((hashes[context] + hashes[word] % salt_buckets[context]) % shards).astype(
        np.min_scalar_type(shards)
    )
    order = np.argsort(shard, kind="stable")
    first_tokens = np.roll(stream, 2)
    first_tokens[offsets[:-1]] = stream[-1]
    trigram_keys, indices = np.unique(
        invert_permutation(order)[indices].astype(np.int64) * len(word_ids)
        + first_tokens,
        return_inverse=True,
    )
    counts = np.bincount(
        indices[np.repeat(is_train_doc, n_tokens)], minlength=len(trigram_keys)
    )
    bigram = order[trigram_keys // len(word_ids)]
    first = word_ids[trigram_keys % len(word_ids)]
    second = word_ids[context[bigram]]
    third = word_ids[word[bigram]]
    is_salted = salt_buckets[context[bigram]] > 1
    yield Packet.of("occurrences", block, block, indices)
    yield from scatter(
        "counts",
        shard[bigram],
        block,
        lambda span: (
            gaps(second[span]),
            third[span],
            first[span],
            is_salted[span],
            counts[span],
        ),
    )


def _merge_counts(number: int, inbox: Inbox) -> Iterator[Packet]:
    requests = inbox.by_sender("counts")
    blocks = np.array(list(requests))
    ends = lengths_to_offsets([len(arrays[0]) for arrays in requests.values()])[1:-1]
    columns = list(zip(*requests.values()))
    requests.clear()
    contexts, context = factorize(
        np.concatenate([np.cumsum(deltas) for deltas in columns.pop(0)])
    )
    (words, word), (first_words, first) = (
        factorize(np.concatenate(columns.pop(0))) for _ in range(2)
    )
    is_salted = np.bincount(context, np.concatenate(columns.pop(0))) > 0
    counts = np.concatenate(columns.pop(0))
    bigram_keys, indices = np.unique(
        context.astype(np.int64) * len(words) + word, return_inverse=True
    )
    shard = Shard(
        contexts,
        words,
        *np.divmod(bigram_keys, len(words)),
        sum_by_index(indices, counts, len(bigram_keys)),
    )
    trigram_keys, indices = np.unique(
        indices * len(first_words) + first, return_inverse=True
    )
    yield shard.packet(number)
    yield Packet.of(
        "askers", number, number, blocks, *map(gaps, np.split(indices, ends))
    )
    yield from shard.report_menu(number)

    bigram, first = np.divmod(trigram_keys, len(first_words))
    histories, history = np.unique(
        first * len(contexts) + shard.context[bigram], return_inverse=True
    )
    shared = np.flatnonzero(is_salted[histories % len(contexts)])
    first, second = (
        first_words[histories[shared] // len(contexts)],
        contexts[histories[shared] % len(contexts)],
    )
    trigrams = Trigrams(
        bigram,
        shared,
        first >> _RANK_BITS,
        history,
        sum_by_index(indices, counts, len(trigram_keys)),
    )
    yield trigrams.packet(number)
    yield from scatter(
        "histories",
        trigrams.parts,
        number,
        lambda span: (gaps(first[span]), second[span]),
    )
    yield from trigrams.report_tables(number, np.minimum(trigrams.counts, 1))
    continuation_counts = sum_by_index(bigram, trigrams.counts > 0, 0)
    yield from shard.report_tables(
        number,
        np.minimum(continuation_counts, 1),
        continuation_counts,
        continuation_counts.astype(np.float32),
    )
