"""Tests for the Pitman-Yor sampler against exact enumeration, and for invariants of the distributed model."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_rows
from tests.llm.corpus import run_duckdb_query
from tillstar.llm import pitman_yor, queries
from tillstar.llm.bigrams import Shard, build_index
from tillstar.llm.packets import Inbox, Packet, deliver
from tillstar.llm.pitman_yor import Sampler, score_documents
from tillstar.llm.seating import PitmanYorProcess

SHORT_CHAIN = Sampler(burn_in=1, samples=2)


def exact_table_count_distribution(process, dishes, parent_probs):
    """Return the distribution of table counts per dish by enumerating all Chinese restaurant process seatings."""
    seatings = Counter({(): 1.0})
    for dish in dishes:
        seatings, prev_seatings = Counter(), seatings
        for tables, weight in prev_seatings.items():
            seatings[(*tables, (dish, 1))] += (
                weight
                * (process.strength + process.discount * len(tables))
                * parent_probs[dish]
            )
            for index, (table_dish, size) in enumerate(tables):
                if table_dish == dish:
                    seatings[
                        (*tables[:index], (dish, size + 1), *tables[index + 1 :])
                    ] += weight * (size - process.discount)
    count_weights = Counter()
    for tables, weight in seatings.items():
        count_weights[
            tuple(
                sum(table_dish == dish for table_dish, _ in tables)
                for dish in range(len(parent_probs))
            )
        ] += weight
    return {
        tables: weight / count_weights.total()
        for tables, weight in count_weights.items()
    }


def test_gibbs_sweeps_converge_to_exact_posterior():
    process = PitmanYorProcess(0.6, 1.5)
    rng = np.random.default_rng(13)
    num_chains = 40_000
    parent_probs = [0.7, 0.2]
    customer_counts = np.tile([5, 3], num_chains)
    table_counts = np.ones((num_chains, 2), np.int64)
    for _ in range(15):
        new_table_weights = (
            process.draw_eagerness(table_counts.sum(axis=1), rng)[:, None]
            * parent_probs
        )
        table_counts = process.draw_tables(
            customer_counts, new_table_weights.ravel(), rng
        ).reshape(num_chains, 2)
    observed = Counter(map(tuple, table_counts.tolist()))
    for outcome, probability in exact_table_count_distribution(
        process, [0] * 5 + [1] * 3, parent_probs
    ).items():
        assert observed[outcome] / num_chains == pytest.approx(probability, abs=0.008)


@pytest.mark.parametrize("appeal", [0.01, 3.0, 50.0, 2000.0])
def test_approximate_sampling_matches_exact_sampling_at_size_threshold(appeal):
    process = PitmanYorProcess(0.75, 1.0)
    rng = np.random.default_rng(14)
    exact, approximate = (
        process.draw_tables(np.full(4000, size), np.full(4000, appeal), rng)
        for size in (512, 513)
    )
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.03, abs=1.5)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.25, abs=0.1)


def test_arrays_round_trip_through_packets():
    arrays = [
        np.array([-1, 2**62]),
        np.zeros(3, np.int32),
        np.zeros(0),
        np.array([True]),
        np.float32([0.1, np.inf]),
    ]
    for original, restored in zip(
        arrays, Packet.of("any", 0, 0, *arrays).arrays(), strict=True
    ):
        assert (
            restored.dtype == original.dtype and restored.tolist() == original.tolist()
        )


def extract_trigrams(text):
    return zip(pairwise(["", "", *text.split()]), [*text.split(), ""])


def reference_gibbs_scores(train_texts, eval_texts, sampler, sweeps=400):
    """Score texts with the textbook single-machine Gibbs sampler, which reseats one customer at a time."""
    rng, tables = random.Random(0), {}
    customers = [trigram for text in train_texts for trigram in extract_trigrams(text)]
    uniform_prob = 1 / (len({word for _, word in customers}) + 1)

    def compute_weights(context, word):
        """Return weights for the word's existing tables and a new one, plus the denominator. The root context is ()."""
        process = sampler.root if not context else sampler.contexts
        tables_by_word = tables.setdefault(context, {})
        parent_prob = (
            uniform_prob if not context else compute_probability(context[1:], word)
        )
        new_table_weight = (
            process.strength + process.discount * sum(map(len, tables_by_word.values()))
        ) * parent_prob
        existing_weights = [
            size - process.discount for size in tables_by_word.setdefault(word, [])
        ]
        return [*existing_weights, new_table_weight], process.strength + sum(
            map(sum, tables_by_word.values())
        )

    def compute_probability(context, word):
        weights, denominator = compute_weights(context, word)
        return sum(weights) / denominator

    def add_customer(context, word):
        weights = compute_weights(context, word)[0]
        sizes = tables[context][word]
        (index,) = rng.choices(range(len(weights)), weights)
        if index < len(sizes):
            sizes[index] += 1
            return
        sizes.append(1)
        if context:
            add_customer(context[1:], word)

    def remove_customer(context, word):
        sizes = tables[context][word]
        (index,) = rng.choices(range(len(sizes)), sizes)
        sizes[index] -= 1
        if not sizes[index]:
            del sizes[index]
            if context:
                remove_customer(context[1:], word)

    mean_probs = dict.fromkeys(
        (trigram for text in eval_texts for trigram in extract_trigrams(text)), 0.0
    )
    for customer in customers:
        add_customer(*customer)
    for _ in range(sweeps):
        for customer in customers:
            remove_customer(*customer)
            add_customer(*customer)
        mean_probs = {
            trigram: total + compute_probability(*trigram) / sweeps
            for trigram, total in mean_probs.items()
        }
    return [
        sum(np.log10(mean_probs[trigram]) for trigram in extract_trigrams(text))
        for text in eval_texts
    ]


def test_sharded_sampler_matches_reference_gibbs_sampler(documents, small_blocks):
    rng = random.Random(15)
    train_texts = [
        " ".join(f"a {rng.choice('bcdefgh')}" for _ in range(rng.randrange(9)))
        for _ in range(25)
    ]
    train_texts += ["x y z"] * 10
    eval_texts = ["x y z", "z y x", "a b a c a d", "never seen", "", *train_texts[:5]]
    sampler = Sampler(burn_in=1, samples=4)
    scored = score_documents(
        documents(eval_texts + train_texts),
        col("doc_id") >= len(eval_texts),
        sampler,
        shard_tokens=40,
    )
    rows = sorted(scored.filter("NOT learned").collect())
    for row, expected in zip(
        rows, reference_gibbs_scores(train_texts, eval_texts, sampler), strict=True
    ):
        assert row.score == pytest.approx(expected, abs=0.06 * row.n_tokens)
    assert rows[0].perplexity < 2 < 20 < rows[1].perplexity


def test_prediction_uses_two_preceding_words(documents):
    eval_texts = ["a x b", "a x d"]
    scored = score_documents(
        documents(eval_texts + ["a x b", "c x d"] * 30),
        col("doc_id") >= len(eval_texts),
        SHORT_CHAIN,
    )
    seen, unseen = sorted(scored.filter("NOT learned").collect())
    assert seen.score > unseen.score + 1


def test_shard_samples_are_shuffled_in_separate_waves(documents, monkeypatch):
    waves = []

    def deliver_spy(packets, step):
        target_shards = {
            shard
            for (shard,) in packets[0].filter("kind = 'askers'").select("to").collect()
        }
        waves.extend([target_shards] if target_shards else [])
        return deliver(packets, step)

    monkeypatch.setattr(pitman_yor, "deliver", deliver_spy)
    docs = documents([f"a{n} b{n}" for n in range(120)])
    assert (
        score_documents(
            docs, lit(True), Sampler(burn_in=0, samples=1), shard_tokens=40
        ).count()
        == 120
    )
    sizes = [len(wave) for wave in waves]
    assert sum(sizes) == len(set().union(*waves)) > 2 * max(sizes)


def test_skewed_context_is_distributed_across_shards(spark):
    docs = spark.range(0, 4000, 1, 2).selectExpr(
        "id AS doc_id", "concat('the ', id) AS text", "true AS learned"
    )
    packets = build_index(docs, shard_tokens=1000).shards.take("bigrams").collect()
    sizes = [len(Shard.read(Inbox([Packet(*packet)])).counts) for packet in packets]
    assert sum(sizes) == 8001 and max(sizes) < 0.2 * sum(sizes)


def test_edge_case_text_counts_match_reference_sql(documents, odd_texts):
    docs = documents(odd_texts)
    expected = run_duckdb_query(
        queries.statement("unigram_scores"), documents=docs.toArrow()
    )
    held_out = col("doc_id").isin([row[0] for row in expected if row[1]])
    null_id_docs = documents(["one", "one"], ids=[None, None])
    rows = score_documents(
        docs.unionByName(null_id_docs), ~held_out, SHORT_CHAIN, shard_tokens=3000
    ).collect()
    assert_rows(
        [(row[0], not row[1], *row[2:6]) for row in rows if row.doc_id is not None],
        expected,
    )
    assert [row[:4] for row in rows if row.doc_id is None] == [(None, False, 2, 2)] * 2
    assert all(-np.inf < row.score < 0 for row in rows)


def test_query_matches_reference_sql_and_beats_unigram_model_on_held_out_text(
    spark, medium_shop
):
    docs = queries.table(spark, medium_shop, "documents").toArrow()
    rows = queries.language_model_scores(spark, medium_shop).collect()
    assert_rows(
        [row[:6] for row in rows],
        run_duckdb_query(queries.statement("unigram_scores"), documents=docs),
    )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9


@pytest.mark.parametrize("texts", [[], ["a b"]])
def test_handles_empty_training_set(documents, texts):
    scored = score_documents(
        documents(texts), lit(False), Sampler(burn_in=0, samples=1)
    )
    assert_rows(scored, [(0, False, 3, 0, 0, 0.0, 0.0, 1.0)] * len(texts))
