"""Test SimHash fingerprints against a reference implementation and clusters against all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from tests import brute_force
from tests.compare import assert_rows
from tests.llm.corpus import read_rows
from tillstar.llm import queries, simhash
from tillstar.llm.gray_index import (
    find_pairs_within_radius,
    gray_rank,
    find_spanning_edges,
)

FINGERPRINT_SCHEMA = "doc_id long, fingerprint long"


def to_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [
        format(xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42), "064b")
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def groups(fingerprints, radius=3):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return {
        **{doc_id: doc_id for doc_id in fingerprints},
        **brute_force.components(edges),
    }


def generate_similar_fingerprints(rng, count):
    """Generate fingerprints keyed by document ID, most within a small Hamming distance of another."""
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.97
            else rng.getrandbits(64)
        )
    return dict(enumerate(rng.sample(fingerprints, count)))


def test_fingerprints_match_reference_on_edge_case_texts(documents, odd_texts):
    texts = [*odd_texts, "x y z " * 30_000]
    assert_rows(
        simhash.compute_fingerprints(documents(texts)),
        enumerate(to_int64(reference_simhash(text)) for text in texts),
    )


def test_gray_rank_sorts_in_gray_code_order(spark):
    codes = [row.id for row in spark.range(256).orderBy(gray_rank(col("id"))).collect()]
    assert codes == [rank ^ rank >> 1 for rank in range(256)]


@pytest.mark.parametrize("count", [2, 3, 500])
def test_tree_search_finds_all_pairs_within_radius(count):
    fingerprints = sorted(
        set(generate_similar_fingerprints(random.Random(8), count).values())
    )
    indices = np.arange(len(fingerprints))
    batches = find_pairs_within_radius(
        np.array(fingerprints, np.uint64),
        indices + 1,
        np.full_like(indices, len(fingerprints)),
        3,
    )
    expected = [
        (a, b)
        for a, b in combinations(indices, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    assert sorted(pair for batch in batches for pair in zip(*batch)) == expected


@pytest.mark.parametrize(
    ("radius", "task_rows"), [(3, 1000), (3, 60), (0, 1000), (5, 1000)]
)
def test_clusters_match_brute_force_with_and_without_node_splits(
    frame, small_blocks, radius, task_rows
):
    fingerprints = generate_similar_fingerprints(random.Random(9), 400)
    fingerprints_df = frame(
        [(doc_id, to_int64(value)) for doc_id, value in fingerprints.items()],
        FINGERPRINT_SCHEMA,
    ).coalesce(2)
    clusters_df = simhash.cluster_fingerprints(fingerprints_df, radius, task_rows)
    assert_rows(
        clusters_df.select("doc_id", "component_id"),
        groups(fingerprints, radius).items(),
    )


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    assert (
        find_spanning_edges(
            spark.range(4096).withColumn("fingerprint", col("id")), 3, 10**6
        ).count()
        < 4 * 4096
    )


def test_near_duplicate_query_matches_brute_force(spark, medium_shop):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_rows(medium_shop, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in groups(fingerprints).items()
    ]
    assert_rows(queries.near_duplicate_groups(spark, medium_shop), expected)


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(documents):
    docs_df = documents(
        ["a b c", "A B  C", "A B  C", None, " ", "other", "no id"],
        ids=[5, 3, 3, 8, 9, 7, None],
    )
    assert_rows(
        simhash.drop_near_duplicates(docs_df),
        docs_df.filter("doc_id IN (3, 7, 8)").distinct(),
    )
    components_df = simhash.near_duplicates(docs_df).select("component_id")
    assert_rows(components_df, [(3,), (3,), (3,), (8,), (8,), (7,), (None,)])


def test_empty_input_returns_no_rows(documents):
    assert simhash.drop_near_duplicates(documents([])).collect() == []
