"""Queries that run each operator on a directory of Parquet tables, with the signature (spark, data_dir).

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url, html)
and ``embeddings`` (vec_id, embedding). Queries return digests in place of large operator outputs.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, floor, lower, lpad, octet_length, sha2

from tillstar.llm import (
    bpe,
    extraction,
    packing,
    pitman_yor,
    quality_classifier,
    search,
    simhash,
    tokens,
    toxicity,
)
from tillstar.sources import files

PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from Parquet."""
    return spark.read.parquet(files.join(str(data_dir), f"{name}.parquet"))


def statement(name: str) -> str:
    """Load the DuckDB SQL that reproduces a query's output, or its model-independent columns, from the table views."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extraction.extract_main_text(table(spark, data_dir, "pages"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2048-token sequences and return the position of each piece."""
    return packing_layout(table(spark, data_dir, "documents"))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with their CRC-32 checksum."""
    pieces_df = packing.split_into_pieces(
        tokens.tokenize(docs, tokens.get_tokenizer_path(PACKING_TOKENIZER))
    )
    return packing.pack(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.from_file(tokens.get_tokenizer_path(MULTILINGUAL_RANKS))
    return bpe.decode(
        bpe.encode(table(spark, data_dir, "documents"), vocabulary), vocabulary
    ).select(
        "doc_id",
        floor(octet_length("ids") / tokens.ID_TYPE.itemsize).alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a quarter of the labels for evaluation."""
    docs = table(spark, data_dir, "documents")
    is_held_out = _is_held_out(folds=4)
    model = toxicity.train(docs, table(spark, data_dir, "labels").filter(~is_held_out))
    scored_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score(spark).alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def quality_classifier_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on trusted documents, and whether it is kept."""
    return quality_classifier.classify(
        table(spark, data_dir, "documents"), trusted_documents(spark, data_dir)
    )


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of each document labelled as high quality."""
    return table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on the corpus with one seventh held out."""
    scores_df = pitman_yor.score_documents(
        table(spark, data_dir, "documents"), ~_is_held_out(folds=7)
    )
    return scores_df.withColumn("learned", ~col("learned")).withColumnsRenamed(
        {"learned": "held_out", "unigram_score": "base_score"}
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbors by inner product for every hundredth embedding, excluding self-matches."""
    vectors = search.quantize(table(spark, data_dir, "embeddings"))
    return search.top_k(vectors.filter(col("vec_id") % 100 == 0), vectors)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate group."""
    groups_df = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def _is_held_out(folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % folds == 2
