"""Classify document quality by perplexity under a word-level language model trained on trusted text.

The model uses interpolated modified Kneser-Ney smoothing over the full training vocabulary; see ``word_model``. An
out-of-vocabulary word is less probable than any known word, so gibberish and lists of rare words have high perplexity.
Low perplexity does not indicate low quality: the training documents and their duplicates score lowest of all.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, xxhash64

from tillstar.llm.bands import QuantileBand, judge
from tillstar.llm.sampling import sample_evenly
from tillstar.llm.tasks import shuffle_cleanup
from tillstar.llm.word_model import compute_perplexities, train
from tillstar.operators.joins import flag_known
from tillstar.sources.scratch import discard, materialize, materialize_with_metrics

# Hold out one fold of the sample from training, so that trusted text remains for computing the quantiles.
_HOLDOUT_FOLDS = 4

# Large enough that the n-grams a task joins far outweigh the overhead of its copy of a shard.
_DOCUMENTS_PER_TASK = 5000


def classify(
    docs: DataFrame,
    trusted_df: DataFrame,
    *,
    band: QuantileBand = QuantileBand(lower_quantile=None, margin=2.0, allowance=8.0),
    order: int = 3,
    max_trusted_documents: int = 10_000,
) -> DataFrame:
    """Return ``perplexity``, ``max_perplexity`` and ``kept`` per ``doc_id``, given rows with ``text`` and ``lang``.

    ``trusted_df`` holds the ``doc_id`` of known high-quality documents. The model is trained on at most
    ``max_trusted_documents`` of them, balanced by language, and the quantiles are computed over the rest. Null or
    empty text is a single EOS token. If no trusted document remains for the quantiles, all documents are kept. Rows
    that share an id, including a null id, are classified together.
    """
    languages_df = docs.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        F.min("lang").alias("lang")
    )
    flagged_df = flag_known(languages_df, trusted_df, "doc_id", "is_trusted")
    metadata_df, metrics = materialize_with_metrics(
        flagged_df, "languages", documents=count("*")
    )
    sample_df = materialize(
        sample_evenly(
            docs, metadata_df.filter("is_trusted"), "lang", max_trusted_documents
        ),
        "trusted",
    )
    train_df = sample_df.filter(pmod(xxhash64("text"), lit(_HOLDOUT_FOLDS)) != 0)
    model = train(train_df, order)

    attributes_df = flag_known(
        metadata_df, train_df, "doc_id", "is_learned"
    ).withColumnRenamed("doc_id", "id")
    perplexities_df = compute_perplexities(
        docs, model, tasks=math.ceil(metrics["documents"] / _DOCUMENTS_PER_TASK)
    )
    with shuffle_cleanup(docs.sparkSession):
        scored_df = materialize(
            perplexities_df.join(attributes_df, expr("doc_id <=> id")), "perplexities"
        )
    discard(metadata_df, sample_df, perplexities_df)
    model.discard()
    return judge(scored_df, col("is_trusted") & ~col("is_learned"), band).select(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        "max_perplexity",
        col("in_band").alias("kept"),
    )
