"""Near-duplicate detection with SimHash: documents that share most shingles get similar 64-bit fingerprints."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, row_number, struct, xxhash64
from xxhash import xxh64_intdigest

from tillstar.llm.gray_index import find_spanning_edges
from tillstar.llm.tasks import Columns, map_batches, texts
from tillstar.operators.graph import connected_components
from tillstar.operators.joins import lookup
from tillstar.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Matches the seed of Spark's built-in xxhash64, so that shingle hashes can be verified in SQL.
_SEED = 42
_HASHES_PER_BATCH = (1 << 16) - 1


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and SimHash ``fingerprint``, packed into a long.

    Shingles are ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces; a shorter text is a
    single shingle. A bit is set if it is set in the XXH64 of more than half of the shingles, counting duplicates.
    A text with no words has fingerprint 0.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        contents = batch["text"].cast(pa.binary()).to_pylist()
        bits = np.array(
            [_majority_bits(content, shingle_words) for content in contents]
        )
        return {
            "doc_id": batch["doc_id"],
            "fingerprint": np.packbits(bits).view(np.int64),
        }

    return map_batches(texts(docs), fingerprint_batch, "doc_id long, fingerprint long")


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    rows_per_task: int = 1_000_000,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the row's connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``; the search is exact. They are
    deduplicated first, so exact duplicates add no search cost. All input rows are returned, including duplicates. A row
    with a null id adds no edges, and only gets a component if a row with a non-null id has the same fingerprint.
    """
    fingerprints = materialize(
        fingerprints.select("doc_id", "fingerprint"), "fingerprints"
    )
    distinct = materialize(
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("id")),
        "distinct",
    )
    components = connected_components(
        find_spanning_edges(distinct, max_distance, rows_per_task)
    )
    labelled = lookup(
        distinct, components.withColumnRenamed("node", "id"), ["id"], "left"
    ).select("fingerprint", coalesce("component", "id").alias("component_id"))
    return lookup(fingerprints, labelled, ["fingerprint"], "left")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Run ``compute_fingerprints`` and then ``cluster_fingerprints``. All texts with no words form one cluster."""
    return cluster_fingerprints(compute_fingerprints(docs, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicates`` cluster, preserving all columns.

    Rows with the same id are deduplicated, with a hash of the text as the tiebreaker. Rows with a null id are dropped.
    """
    clusters = near_duplicates(docs, shingle_words, max_distance)
    min_ids = (
        clusters.filter("doc_id = component_id")
        .select(col("doc_id").alias("id"))
        .distinct()
    )
    rows = docs.select(
        col("doc_id").cast("long").alias("id"), struct("*").alias("row")
    ).filter("id IS NOT NULL")
    # The window and the join share one shuffle, and Spark already prunes duplicate ids on the map side.
    row_num = row_number().over(Window.partitionBy("id").orderBy(xxhash64("row.text")))
    return (
        rows.withColumn("copy", row_num)
        .filter("copy = 1")
        .join(min_ids, "id", "left_semi")
        .select("row.*")
    )


def _majority_bits(content: bytes, shingle_words: int) -> np.ndarray:
    # On bytes, lower() and split() only handle ASCII letters and ASCII whitespace.
    words = content.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    net_votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _HASHES_PER_BATCH), np.uint64)):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        net_votes += 2 * bit_counts.astype(np.int64) - len(batch)
    return net_votes > 0
