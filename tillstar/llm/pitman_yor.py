"""Score documents with a hierarchical Pitman-Yor language model trained on the corpus itself (Teh, 2006).

In Chinese restaurant process terms, each two-word history is a restaurant whose customers are the tokens that follow
it. Each of its tables adds a customer to its parent, the restaurant for the history's last word. Those restaurants
share one parent, the root, which backs off to a uniform distribution over the vocabulary plus one unknown word.

Each Gibbs sweep has two distributed steps. First, the shards resample the table counts of every trigram and then every
bigram, given each restaurant's new-table rate (``draw_eagerness``) and each word's probability under the parent. Then
the vocabulary partitions aggregate the table counts and resample the root and the variables shared between shards.

Only three sums per sweep are collected to the driver. A token's probability is its mean predictive probability over
the sweeps after burn-in.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillstar.llm.arrays import factorize, lengths_to_offsets, sum_by_index
from tillstar.llm.bigrams import (
    BigramIndex,
    DocumentBlock,
    Shard,
    Trigrams,
    send_trigram_responses,
    build_index,
)
from tillstar.llm.packets import Inbox, Packet, PacketStore, deliver, shuffle_and_reduce
from tillstar.llm.seating import PitmanYorProcess
from tillstar.llm.tasks import Columns, shuffle_cleanup, texts
from tillstar.sources.scratch import materialize

_SCORE_SCHEMA = (
    "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, "
    "unigram_score double, score double, perplexity double"
)

# Predict in waves of shards, so that only part of the index and samples is duplicated on disk at any time.
_NUM_WAVES = 3


@dataclass(frozen=True)
class Sampler:
    """Gibbs sampler settings: context and root processes, and chain length. Starts from one table per n-gram type."""

    contexts: PitmanYorProcess = PitmanYorProcess(discount=0.75, strength=1.0)
    root: PitmanYorProcess = PitmanYorProcess(discount=0.7, strength=100.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.burn_in < 0 or self.samples < 1:
            raise ValueError("the chain must give at least one sample")

    def random(
        self, sweep: int, step: int, partition_id: int = 0
    ) -> np.random.Generator:
        """Return a deterministically seeded generator, so that task retries draw the same values."""
        return np.random.default_rng([self.seed, sweep, step, partition_id])


def score_documents(
    docs: DataFrame,
    train_filter: Column,
    sampler: Sampler = Sampler(),
    shard_tokens: int = 2_000_000,
) -> DataFrame:
    """Score every row with a model trained on the rows where ``train_filter`` is true.

    Tokens are the words, with A to Z lowercased, followed by an EOS token. Null or empty text has only the EOS token.

    * ``doc_id`` and ``learned``: the id and training flag, which is false where ``train_filter`` is null.
    * ``n_tokens``, ``n_known`` and ``train_tokens``: the row's total and in-vocabulary tokens, and all training tokens.
    * ``score`` and ``perplexity``: the log10 probability of the text and its per-token perplexity.
    * ``unigram_score``: the baseline log10 probability under a unigram model with add-one smoothing.

    Duplicate rows are kept in both training and output. With no training data, every token maps to the unknown word,
    which has probability 1. Because it is estimated by sampling, ``score`` varies slightly with the partitioning.
    """
    index = build_index(
        texts(docs, coalesce(train_filter, lit(False)).alias("learned")), shard_tokens
    )
    roots, sample_stores = _run_chain(index, sampler)

    sample_dfs = [
        store.take(kind, f"history-{kind}") for kind, store in sample_stores.items()
    ]
    predict = partial(_predict, sampler, index.words, roots)
    inputs = [index.shards.take("bigrams", "trigrams", "askers"), *sample_dfs]
    predictions = [
        PacketStore(
            deliver(
                [packets.filter(col("to") % _NUM_WAVES == wave) for packets in inputs],
                predict,
            ),
            "predictions",
        )
        for wave in range(_NUM_WAVES)
    ]
    for store in (index.parts, index.shards, *sample_stores.values()):
        store.discard()

    block_inputs = [
        index.blocks.take("documents", "occurrences"),
        *(store.take("answers") for store in predictions),
    ]
    with shuffle_cleanup(docs.sparkSession):
        scores_df = materialize(
            shuffle_and_reduce(
                block_inputs,
                partial(_aggregate_document_scores, index.tokens, index.words),
                _SCORE_SCHEMA,
            ),
            "scores",
        )
    for store in (index.blocks, *predictions):
        store.discard()
    return scores_df


class _RootStats(NamedTuple):
    """Root totals. A word's probability is its gamma variate plus its share of ``unseated``, over the total mass."""

    customers: float
    tables: float
    seated: float
    unseated: float


def _run_chain(
    index: BigramIndex, sampler: Sampler
) -> tuple[dict[int, _RootStats], dict[str, PacketStore]]:
    """Run the Gibbs chain and return the post-burn-in root statistics by sweep and packet stores by kind."""
    roots, sample_stores = {}, {}
    seating_store = index.shards
    root_tables = index.words
    last_sweep = sampler.burn_in + sampler.samples
    for sweep in range(last_sweep + 1):
        rng = sampler.random(sweep, step=0)
        new_table_weight = sampler.root.draw_eagerness(root_tables, rng) / (
            index.words + 1
        )
        keys_df = index.shards.take("menu", "histories")
        tables_df = seating_store.take("tables", "history-tables")
        root_inputs = [index.parts.take("vocabulary"), keys_df, tables_df]
        root_store = PacketStore(
            deliver(
                root_inputs, partial(_resample_root, sampler, sweep, new_table_weight)
            ),
            "root",
            figures=3,
        )
        root_tables = root_store.figures[1]
        root = _RootStats(
            *root_store.figures,
            rng.gamma(sampler.root.strength + sampler.root.discount * root_tables),
        )
        sweep_stores = {
            f"seating-{sweep}": seating_store,
            f"totals-{sweep}": root_store,
        }
        if sweep < last_sweep:
            resample = partial(
                _resample_contexts, sampler, sweep + 1, index.words, root
            )
            shard_inputs = index.shards.take("bigrams", "trigrams"), root_store.take(
                "draws", "history-draws"
            )
            seating_store = PacketStore(
                deliver(
                    [*shard_inputs, seating_store.take(f"seating-{sweep}")], resample
                ),
                "seating",
            )
        if sweep > sampler.burn_in:
            roots[sweep] = root
            sample_stores |= sweep_stores
        else:
            for store in set(sweep_stores.values()) - {index.shards}:
                store.discard()
    return roots, sample_stores


def _resample_root(
    sampler: Sampler, sweep: int, appeal: float, part: int, inbox: Inbox
) -> Iterator[Packet]:
    (counts,) = inbox.joined("vocabulary")
    shard_keys = {
        shard: [np.cumsum(deltas) for deltas in arrays]
        for shard, arrays in inbox.by_sender("menu").items()
    }
    context_tables = np.zeros_like(counts)
    customers = np.zeros_like(counts)
    context_customers = np.zeros_like(counts)
    mass = np.zeros(len(counts))
    for shard, (
        tables_by_context,
        tables_by_word,
        shard_customers,
        shard_mass,
    ) in inbox.by_sender("tables").items():
        contexts, words = shard_keys[shard]
        context_tables[contexts] += tables_by_context
        customers[words] += tables_by_word
        context_customers[contexts] += shard_customers
        mass[contexts] += shard_mass

    rng = sampler.random(sweep, 1, part)
    tables = sampler.root.draw_tables(customers, np.full(len(customers), appeal), rng)
    word_mass = rng.gamma(customers - sampler.root.discount * tables).astype(np.float32)
    table_rates = sampler.contexts.draw_eagerness(context_tables, rng).astype(
        np.float32
    )
    backoff_mass = rng.gamma(
        sampler.contexts.strength + sampler.contexts.discount * context_tables
    ).astype(np.float32)
    mass = (mass + backoff_mass).astype(np.float32)
    yield from _sum_histories(sampler, sweep, part, inbox)
    for shard, (contexts, words) in shard_keys.items():
        if sweep < sampler.burn_in + sampler.samples:
            yield Packet.of(
                "draws",
                shard,
                part,
                table_rates[contexts],
                word_mass[words],
                backoff_mass[contexts],
                mass[contexts],
            )
        if sweep > sampler.burn_in:
            totals = (
                context_customers[contexts],
                context_tables[contexts],
                customers[words],
                tables[words],
            )
            yield Packet.of(f"totals-{sweep}", shard, part, *totals)
    yield Packet.of(
        "sums",
        part,
        part,
        figures=(customers.sum(), tables.sum(), word_mass.sum(dtype=np.float64)),
    )


def _sum_histories(
    sampler: Sampler, sweep: int, part: int, inbox: Inbox
) -> Iterator[Packet]:
    shard_keys = inbox.by_sender("histories")
    if not shard_keys:
        return
    first_deltas, second_words = zip(*shard_keys.values())
    first, second = (
        factorize(np.concatenate(ids))[1]
        for ids in (list(map(np.cumsum, first_deltas)), second_words)
    )
    history_ids = factorize(first.astype(np.int64) << 32 | second)[1]
    customers, tables = (
        sum_by_index(history_ids, counts, 0)
        for counts in inbox.joined("history-tables")
    )
    table_rates = sampler.contexts.draw_eagerness(
        tables, sampler.random(sweep, 4, part)
    ).astype(np.float32)
    for shard, indices in zip(
        shard_keys,
        np.split(history_ids, lengths_to_offsets(list(map(len, second_words)))[1:]),
    ):
        if sweep < sampler.burn_in + sampler.samples:
            yield Packet.of("history-draws", shard, part, table_rates[indices])
        if sweep > sampler.burn_in:
            yield Packet.of(
                f"history-totals-{sweep}",
                shard,
                part,
                customers[indices],
                tables[indices],
            )


def _resample_contexts(
    sampler: Sampler,
    sweep: int,
    words: int,
    root: _RootStats,
    number: int,
    inbox: Inbox,
) -> Iterator[Packet]:
    shard = Shard.read(inbox)
    trigrams = Trigrams.read(inbox)
    process = sampler.contexts
    rng = sampler.random(sweep, 2, number)

    def draw_bigram_mass(
        seed_sweep: int, trigram_tables: np.ndarray, bigram_tables: np.ndarray
    ) -> np.ndarray:
        """Draw a gamma variate per bigram. The next sweep redraws the same values, so they need not be stored."""
        shape = (
            sum_by_index(trigrams.bigram, trigram_tables, 0)
            - process.discount * bigram_tables
        )
        return sampler.random(seed_sweep, 3, number).gamma(shape).astype(np.float32)

    previous = inbox.joined(f"seating-{sweep - 1}")
    trigram_tables = previous[0] if previous else np.minimum(trigrams.counts, 1)
    bigram_mass = (
        draw_bigram_mass(sweep - 1, *previous)
        if previous
        else sum_by_index(trigrams.bigram, trigram_tables, 0)
    )
    table_rates, word_mass, backoff_mass, mass = inbox.joined("draws")
    root_probs = (
        (word_mass.astype(np.float64) + root.unseated / (words + 1))
        / (root.seated + root.unseated)
    )[shard.word]
    parent_probs = (bigram_mass + backoff_mass[shard.context] * root_probs) / mass[
        shard.context
    ]
    history_table_rates = process.draw_eagerness(
        sum_by_index(trigrams.history, trigram_tables, 0), rng
    )
    for shared_rates in inbox.joined("history-draws"):
        history_table_rates[trigrams.shared] = shared_rates
    new_table_weights = (
        history_table_rates[trigrams.history] * parent_probs[trigrams.bigram]
    )
    trigram_tables = process.draw_tables(trigrams.counts, new_table_weights, rng)
    customers = sum_by_index(trigrams.bigram, trigram_tables, 0)
    bigram_tables = process.draw_tables(
        customers, table_rates[shard.context] * root_probs, rng
    )
    yield from trigrams.report_tables(number, trigram_tables)
    yield from shard.report_tables(
        number,
        bigram_tables,
        customers,
        draw_bigram_mass(sweep, trigram_tables, bigram_tables),
    )
    yield Packet.of(f"seating-{sweep}", number, number, trigram_tables, bigram_tables)


def _predict(
    sampler: Sampler,
    words: int,
    roots: Mapping[int, _RootStats],
    number: int,
    inbox: Inbox,
) -> Iterator[Packet]:
    shard = Shard.read(inbox)
    trigrams = Trigrams.read(inbox)
    prob_sums = np.zeros(len(trigrams.counts))
    for sweep, root in roots.items():
        trigram_tables, bigram_tables = inbox.joined(f"seating-{sweep}")
        context_customers, context_tables, *root_counts = inbox.joined(
            f"totals-{sweep}"
        )
        root_probs = sampler.root.predict(
            *root_counts, root.customers, root.tables, 1 / (words + 1)
        )
        totals = context_customers[shard.context], context_tables[shard.context]
        customers = sum_by_index(trigrams.bigram, trigram_tables, 0)
        parent_probs = sampler.contexts.predict(
            customers, bigram_tables, *totals, root_probs[shard.word]
        )
        history_totals = [
            sum_by_index(trigrams.history, counts, 0)
            for counts in (trigrams.counts, trigram_tables)
        ]
        for local_totals, shared_totals in zip(
            history_totals, inbox.joined(f"history-totals-{sweep}")
        ):
            local_totals[trigrams.shared] = shared_totals
        totals = (counts[trigrams.history] for counts in history_totals)
        prob_sums += sampler.contexts.predict(
            trigrams.counts, trigram_tables, *totals, parent_probs[trigrams.bigram]
        )
    return send_trigram_responses(
        number, inbox, np.log10(prob_sums / len(roots)).astype(np.float32)
    )


def _aggregate_document_scores(
    tokens: int, words: int, _: int, packets: Iterator[Packet]
) -> Iterator[Columns]:
    inbox = Inbox(packets)
    documents = DocumentBlock(*inbox.joined("documents"))
    score = documents.sum_answers(inbox)
    yield {
        "doc_id": pa.array(documents.ids, mask=documents.id_is_null),
        "learned": documents.learned,
        "n_tokens": documents.n_tokens,
        "n_known": documents.n_known,
        "train_tokens": np.full(len(score), tokens),
        "unigram_score": documents.log_counts
        - documents.n_tokens * math.log10(tokens + words + 1),
        "score": score,
        "perplexity": 10 ** -(score / documents.n_tokens),
    }
