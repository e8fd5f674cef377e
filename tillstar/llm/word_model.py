"""A sharded, interpolated modified Kneser-Ney language model over the full vocabulary of a corpus.

N-grams are partitioned by their second-to-last word. This co-locates each n-gram with its suffixes down to the bigram
and with all other n-grams that share their contexts, so shards only need to exchange unigram counts. Only a fixed
number of aggregates is collected or broadcast, never words or n-grams.

Out-of-vocabulary (OOV) words share the probability mass that the lowest order reserves for a single word. It is split
across word shapes, such as "lowercase, medium length, ends in a comma", following their distribution in the vocabulary.
An OOV word is therefore less likely than any known word, and all-caps words or symbols are penalized further.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillstar.llm.arrays import (
    factorize,
    offsets_to_segment_ids,
    splitmix64_hash,
    sum_by_index,
)
from tillstar.llm.kneser_ney import discounts
from tillstar.llm.packets import (
    Inbox,
    Packet,
    PacketStore,
    deliver,
    gaps,
    shuffle_and_reduce,
    scatter,
    map_blocks_to_packets,
)
from tillstar.llm.tasks import Columns, shuffle_cleanup, texts
from tillstar.llm.words import EncodedWords
from tillstar.operators.frames import union_all
from tillstar.sources.scratch import discard, materialize

# Word shape features: case, length and non-letter characters (all ignoring outer punctuation), plus the word's ending.
_SHAPE_DIMS = (4, 4, 2, 3)
_LENGTH_BINS = (4, 7, 12)
_OUTER_PUNCTUATION = ".,;:!?\"'()"

# A word's symbol is its 64-bit hash with its shape ID in the low bits. The two special symbols use reserved shape IDs.
_SHAPE_BITS = 7
_REPEAT_SYMBOL = math.prod(_SHAPE_DIMS)
_BOUNDARY_SYMBOL = _REPEAT_SYMBOL + 1

# N-grams are several times larger than their text, so they are joined in sequential waves, each freed before the next.
_WAVES = 4
_COPIES_PER_TASK = 8


class SmoothingParams(NamedTuple):
    """Smoothing parameters shared by all shards. ``discounts`` has one row per order, for counts 0, 1, 2 and 3+.

    ``total`` is the sum of the unigram counts, and ``floor`` is each word's share of the discounted unigram mass.
    """

    discounts: np.ndarray
    total: float
    floor: float
    shape_shares: np.ndarray

    def unigram(self, symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the unigram probability of each symbol, given its count."""
        in_vocab_probs = (counts - self.discounts[0, np.minimum(counts, 3)]) / max(
            self.total, 1
        ) + self.floor
        return np.where(
            counts > 0,
            in_vocab_probs,
            self.floor * self.shape_shares[_shape_of(symbols)],
        )


@dataclass(frozen=True)
class WordModel:
    """A trained model. Each shard has highest-order ``counts`` in ``grams`` and a unigram ``lexicon`` in ``words``."""

    order: int
    shards: int
    vocabulary_size: int
    smoothing: SmoothingParams
    grams: PacketStore
    words: PacketStore

    def discard(self) -> None:
        """Release the model's storage. It cannot be used for scoring afterwards."""
        self.grams.discard()
        self.words.discard()


def train(docs: DataFrame, order: int, shard_size: int = 100_000) -> WordModel:
    """Train a model on ``docs``, with roughly one shard per ``shard_size`` tokens."""
    if order < 2:
        raise ValueError("an n-gram must have at least two symbols")
    corpus = texts(docs)
    (num_tokens,) = corpus.agg(F.sum(regexp_count("text", lit(r"\S+")) + 1)).first()
    layout = _ShardLayout(
        order, shards=math.ceil((num_tokens or 1) / shard_size), lanes=1
    )
    occurrences = map_blocks_to_packets(
        corpus, partial(layout.send_occurrences, mark_echoes=False)
    )
    ngrams = PacketStore(
        deliver([occurrences], layout.count_shard), "counts", figures=4 * (order - 1)
    )
    words = PacketStore(
        deliver([ngrams.take("ends")], _count_words),
        "vocabulary",
        figures=5 + _BOUNDARY_SYMBOL + 1,
    )

    total = words.figures[0]
    counts_of_counts = words.figures[1:5]
    shape_counts = np.array(words.figures[5:])
    discount_table = np.array(
        [
            (0, *discounts(*row))
            for row in np.reshape(counts_of_counts + ngrams.figures, (order, 4))
        ]
    )
    total_discount = discount_table[0, 1:] @ (
        *counts_of_counts[:2],
        shape_counts.sum() - sum(counts_of_counts[:2]),
    )
    vocab_size = int(shape_counts[:_BOUNDARY_SYMBOL].sum())
    # The unigram distribution has two extra entries: the end-of-text symbol and one shared by all OOV words.
    floor = (total_discount / total if total else 1) / (vocab_size + 2)
    shape_shares = np.append(
        (shape_counts[:_BOUNDARY_SYMBOL] + 1) / (vocab_size + _BOUNDARY_SYMBOL), 1.0
    )
    return WordModel(
        order,
        layout.shards,
        vocab_size,
        SmoothingParams(discount_table, total, floor, shape_shares),
        ngrams,
        words,
    )


def compute_perplexities(docs: DataFrame, model: WordModel, tasks: int) -> DataFrame:
    """Return a materialized table of ``n_tokens``, ``log10_probability`` and ``perplexity`` per ``doc_id``.

    The end of a text counts as a token. From its third consecutive occurrence, a word is replaced by the repeat
    symbol, which is scored like an OOV word with an unseen shape.

    Each shard gets enough replicas (``lanes``) to reach ``tasks`` tasks across all waves. Each batch of documents is
    routed to one replica, which spreads even the most frequent n-gram across tasks and limits skew as the corpus grows.
    """
    num_waves = min(max(tasks, 1), _WAVES)
    layout = _ShardLayout(
        model.order,
        model.shards,
        lanes=max(math.ceil(tasks / num_waves / model.shards), 1),
    )
    replicas = layout.copy_to_lanes(
        union_all([model.grams.take("counts"), model.words.take("lexicon")])
    )
    join_fn = partial(layout.join_shard, model.smoothing)

    def score_wave(wave: int) -> DataFrame:
        wave_docs = texts(docs).filter(pmod(xxhash64("doc_id"), lit(num_waves)) == wave)
        occurrences = map_blocks_to_packets(
            wave_docs, partial(layout.send_occurrences, mark_echoes=True)
        )
        partial_sums = shuffle_and_reduce(
            [replicas, occurrences],
            join_fn,
            "doc_id long, n_tokens long, weight double",
        )
        # Sum as decimals so the result does not depend on the order in which the partial sums arrive.
        log10_probability = F.sum(col("weight").cast("decimal(28, 12)")).cast("double")
        aggregates = F.sum("n_tokens").alias("n_tokens"), log10_probability.alias(
            "log10_probability"
        )
        return materialize(partial_sums.groupBy("doc_id").agg(*aggregates), "wave")

    with shuffle_cleanup(docs.sparkSession):
        wave_scores = [score_wave(wave) for wave in range(num_waves)]
    perplexity = F.pow(10.0, -col("log10_probability") / col("n_tokens"))
    result = materialize(
        union_all(wave_scores).withColumn("perplexity", perplexity), "scores"
    )
    discard(*wave_scores)
    return result


def encode_word_shapes(words: pa.Array) -> np.ndarray:
    """Return the shape ID of each word."""

    def to_mask(condition: pa.Array) -> np.ndarray:
        return condition.to_numpy(zero_copy_only=False)

    trimmed = pc.utf8_trim(words, _OUTER_PUNCTUATION)
    last_char = pc.utf8_slice_codeunits(words, -1)
    case = np.select(
        [
            to_mask(check(trimmed))
            for check in (pc.utf8_is_lower, pc.utf8_is_title, pc.utf8_is_upper)
        ],
        [1, 2, 3],
    )
    length_bin = np.digitize(pc.utf8_length(trimmed).to_numpy(), _LENGTH_BINS)
    ending = np.select(
        [
            to_mask(pc.is_in(last_char, pa.array(list(chars))))
            for chars in (",;:", ".!?")
        ],
        [1, 2],
    )
    return np.ravel_multi_index(
        (case, length_bin, to_mask(pc.utf8_is_alpha(trimmed)), ending), _SHAPE_DIMS
    )


@dataclass(frozen=True)
class _ShardLayout:
    order: int
    shards: int
    lanes: int

    def send_occurrences(
        self, sender: int, batch: pa.RecordBatch, mark_echoes: bool
    ) -> Iterator[Packet]:
        """Route a batch's n-grams to their shards, encoded as indices into a symbol list, with their source rows."""
        symbols, ngrams, row_ids = _extract_ngrams(
            batch["text"], self.order, mark_echoes
        )
        shard_ids = self._shard_of(symbols)[ngrams[-2]]
        sort_order = np.argsort(shard_ids, kind="stable")
        encoded_ids = gaps(batch["doc_id"].fill_null(0).to_numpy()), batch[
            "doc_id"
        ].is_null().to_numpy(zero_copy_only=False)

        def build_payload(segment: slice) -> tuple[np.ndarray, ...]:
            used_symbol_ids, indices = factorize(ngrams[:, sort_order[segment]].ravel())
            return (
                symbols[used_symbol_ids],
                indices,
                gaps(row_ids[sort_order[segment]]),
                *encoded_ids,
            )

        replica = int(splitmix64_hash(np.array([sender]))[0]) % self.lanes
        return scatter(
            "text",
            shard_ids[sort_order].astype(np.int64) + replica * self.shards,
            sender,
            build_payload,
        )

    def count_shard(self, shard: int, inbox: Inbox) -> Iterator[Packet]:
        """Count this shard's n-grams and send each word's shard the local number of distinct bigrams ending in it."""
        received = [
            symbols[indices].reshape(self.order, -1)
            for symbols, indices, *_ in inbox.by_sender("text").values()
        ]
        symbols, indices = factorize(np.hstack(received).ravel())
        ngrams = indices.reshape(self.order, -1)
        levels = _build_levels(ngrams, np.ones(ngrams.shape[1]))
        counts_of_counts = [
            count for level in levels for count in _counts_of_counts(level.counts)
        ]
        distinct_ngrams = ngrams[:, levels[-1].examples].ravel()
        yield Packet.of(
            "counts",
            shard,
            shard,
            symbols,
            distinct_ngrams,
            levels[-1].counts,
            figures=counts_of_counts,
        )

        last_words, counts = np.unique(
            symbols[ngrams[-1, levels[0].examples]], return_counts=True
        )
        yield from scatter(
            "ends",
            self._shard_of(last_words),
            shard,
            lambda segment: (last_words[segment], counts[segment]),
        )

    def copy_to_lanes(self, packets: DataFrame) -> DataFrame:
        """Replicate the packets in two stages, so the few tasks that read the model do not write every copy."""
        if self.lanes == 1:
            return packets
        stride = max(math.isqrt(self.lanes), _COPIES_PER_TASK)
        first_replica = col("first")
        replica_ids = sequence(
            first_replica, least(first_replica + stride, lit(self.lanes)) - 1
        )
        return (
            packets.withColumn(
                "first", explode(sequence(lit(0), lit(self.lanes - 1), lit(stride)))
            )
            .repartition("to", "sender", "first")
            .withColumn("lane", explode(replica_ids))
            .withColumn("to", col("lane") * self.shards + col("to"))
            .select(*packets.columns)
        )

    def join_shard(
        self, smoothing: SmoothingParams, _: int, packets: Iterator[Packet]
    ) -> Iterator[Columns]:
        """Score streamed document packets against the model shard, which arrives first and is held in memory."""
        shard = _Shard(Inbox([]), smoothing)
        for is_text, group in groupby(packets, lambda packet: packet.kind == "text"):
            if not is_text:
                shard = _Shard(Inbox(group), smoothing)
                continue
            for symbols, indices, row_deltas, id_deltas, id_is_null in (
                packet.arrays() for packet in group
            ):
                row_ids, row_codes = factorize(np.cumsum(row_deltas))
                yield {
                    "doc_id": pa.array(
                        np.cumsum(id_deltas)[row_ids], mask=id_is_null[row_ids]
                    ),
                    "n_tokens": np.bincount(row_codes),
                    "weight": np.bincount(
                        row_codes, shard.weigh(symbols, indices.reshape(self.order, -1))
                    ),
                }

    def _shard_of(self, symbols: np.ndarray) -> np.ndarray:
        """Range-partition symbols by hash, so sorted symbols are also sorted by shard."""
        return (((symbols >> 32) * np.uint64(self.shards)) >> 32).astype(
            np.min_scalar_type(self.shards)
        )


class _NgramLevel(NamedTuple):
    """Sorted context and n-gram keys of one order. ``examples`` indexes a highest-order n-gram ending in each one."""

    contexts: np.ndarray
    keys: np.ndarray
    examples: np.ndarray
    counts: np.ndarray


class _Shard:
    """Probability lookup tables for one shard. The last entry of each table is the default for missing keys."""

    def __init__(self, inbox: Inbox, smoothing: SmoothingParams) -> None:
        empty_symbols = np.zeros(0, np.uint64)
        empty_ints = np.zeros(0, np.int64)
        self._symbols, indices, counts = inbox.joined("counts") or (
            empty_symbols,
            empty_ints,
            empty_ints,
        )
        words, word_counts = inbox.joined("lexicon") or (empty_symbols, empty_ints)
        self._words, first_indices = np.unique(words, return_index=True)
        self._word_counts = np.append(word_counts[first_indices], 0)
        self._smoothing = smoothing
        self._tables = []
        levels = _build_levels(indices.reshape(len(smoothing.discounts), -1), counts)
        for level, level_discounts in zip(levels, smoothing.discounts[1:]):
            context = level.keys >> 32
            discount = level_discounts[np.minimum(level.counts, 3)]
            totals = np.bincount(context, level.counts)
            discounted = (level.counts - discount) / totals[context]
            backoff = np.bincount(context, discount) / totals
            self._tables.append(
                (level, np.append(discounted, 0.0), np.append(backoff, 1.0))
            )

    def weigh(self, symbols: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        """Return ``log10(P(word | context) / P(word) * P(previous word))`` for each n-gram.

        A shard may not know ``P(word)``, but in that case it cancels out of the ratio. A text's weights sum to its log
        probability, because the same boundary symbol starts and ends the text.
        """
        unigram_probs = self._smoothing.unigram(
            symbols, self._word_counts[_find_sorted(self._words, symbols)]
        )
        *history, word = _find_sorted(self._symbols, symbols)[ngrams]
        probability = unigram_probs[ngrams[-1]]
        context = np.zeros(len(word), np.int64)
        for (level, discounted, backoff), context_word in zip(
            self._tables, reversed(history)
        ):
            context = _find_sorted(level.contexts, _pack_key(context, context_word))
            probability = (
                discounted[_find_sorted(level.keys, _pack_key(context, word))]
                + backoff[context] * probability
            )
        return np.log10(
            probability / unigram_probs[ngrams[-1]] * unigram_probs[ngrams[-2]]
        )


def _extract_ngrams(
    batch: pa.Array, order: int, mark_echoes: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's symbols, a column of ``order`` symbol indices per token, and each token's text index."""
    words = EncodedWords.of(batch)
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = (
        np.fromiter(map(xxh64_intdigest, word_bytes), np.uint64)
        >> _SHAPE_BITS
        << _SHAPE_BITS
    )
    symbols = np.append(
        hashes | encode_word_shapes(words.distinct).astype(np.uint64),
        np.array([_REPEAT_SYMBOL, _BOUNDARY_SYMBOL], np.uint64),
    )
    repeat_id = len(hashes)
    boundary_id = len(hashes) + 1

    tokens = np.insert(words.index, words.offsets[1:], boundary_id)
    if mark_echoes:
        current = tokens[2:]
        current[
            (current == tokens[1:-1])
            & (current == tokens[:-2])
            & (current != boundary_id)
        ] = repeat_id
    ngrams = [np.roll(tokens, 1), tokens]
    while len(ngrams) < order:
        ngrams.insert(
            0,
            np.where(
                ngrams[0] == boundary_id, boundary_id, np.roll(tokens, len(ngrams))
            ),
        )
    return (
        symbols,
        np.array(ngrams),
        offsets_to_segment_ids(words.offsets + np.arange(len(words.offsets))),
    )


def _build_levels(ngrams: np.ndarray, counts: np.ndarray) -> list[_NgramLevel]:
    """Build one level per order, from bigrams up. Lower orders use continuation counts (distinct preceding symbols)."""
    *history, word = ngrams
    context = np.zeros(len(word), np.int64)
    levels = []
    index_maps = []
    for context_word in reversed(history):
        contexts, context = np.unique(
            _pack_key(context, context_word), return_inverse=True
        )
        keys, examples, inverse = np.unique(
            _pack_key(context, word), return_index=True, return_inverse=True
        )
        levels.append((contexts, keys, examples))
        index_maps.append((inverse, examples))
    continuations = [
        np.bincount(inverse[next_examples])
        for (inverse, _), (_, next_examples) in pairwise(index_maps)
    ]
    return [
        _NgramLevel(*level, level_counts)
        for level, level_counts in zip(
            levels, [*continuations, sum_by_index(inverse, counts, len(keys))]
        )
    ]


def _count_words(shard: int, inbox: Inbox) -> Iterator[Packet]:
    """Aggregate a shard's unigram counts and emit them to itself and to shards with bigrams ending in those words."""
    last_words, partial_counts = inbox.joined("ends")
    words, word_ids = factorize(last_words)
    counts = sum_by_index(word_ids, partial_counts, len(words))
    stats = (
        counts.sum(),
        *_counts_of_counts(counts),
        *np.bincount(_shape_of(words), minlength=_BOUNDARY_SYMBOL + 1),
    )
    yield Packet.of("lexicon", shard, shard, words, counts, figures=stats)
    for sender, (sender_words, _) in inbox.by_sender("ends").items():
        if sender != shard:
            yield Packet.of(
                "lexicon",
                sender,
                shard,
                sender_words,
                counts[np.searchsorted(words, sender_words)],
            )


def _counts_of_counts(counts: np.ndarray) -> list[int]:
    return [np.count_nonzero(counts == frequency) for frequency in range(1, 5)]


def _shape_of(symbols: np.ndarray) -> np.ndarray:
    return (symbols % (1 << _SHAPE_BITS)).astype(np.intp)


def _pack_key(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Pack two shard-local indices into one composite key, which is negative if either index is."""
    return context << 32 | word


def _find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_values``, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.searchsorted(sorted_values, targets)
    return np.where(sorted_values.take(indices, mode="clip") == targets, indices, -1)
