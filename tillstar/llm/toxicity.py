"""Document toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

Labels are per document, but most sentences in a toxic document are harmless, so sentence labels are derived first.
Every sentence in a clean document is clean. A sentence in a toxic document is toxic if it is the only sentence or
contains a word whose spelling occurs almost exclusively in toxic documents. There is no built-in word list. The SVM is
trained on these sentences, then retrained after one round of hard negative mining.

A document is scored on the span of sentences with the most evidence, so surrounding clean text does not dilute a
toxic passage.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    avg,
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from tillstar.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, segment_sums
from tillstar.llm.linear import fit_logistic, fit_support_vector_machine, sigmoid
from tillstar.llm.sampling import sample_evenly
from tillstar.llm.sentences import Sentences
from tillstar.llm.string_kernel import Landmarks
from tillstar.llm.tasks import Columns, map_batches, configure_executors, sanitize_text
from tillstar.operators.joins import lookup
from tillstar.sources.scratch import discard, materialize, materialize_with_metrics

# Minimum score to classify a document as toxic. Below 0.5 because a false negative costs more than a false positive.
THRESHOLD = 0.3

# Assumed odds ratio of appearing in a toxic document, for an insult versus an ordinary word.
_INSULT_ODDS = 100
_STEM_LENGTH = 5
_SENTENCES_PER_SPAN = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Training data limits and the SVM's penalty for margin violations (``cost``).

    At most ``documents`` labelled documents are sampled, roughly balanced by label. At most ``sentences`` sentences
    are collected from them, and the task that fits the SVM holds a ``sentences`` by ``landmarks`` matrix.
    """

    documents: int = 8000
    sentences: int = 16_000
    landmarks: int = 768
    cost: float = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM, stored as one weight per landmark subsequence, with its probability calibration (``scale``)."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float
    scale: tuple[np.ndarray, float] = (np.zeros(2), 0.0)

    def weigh(self, words: pa.Array) -> np.ndarray:
        """Return each normalized word's contribution to a sentence's margin."""
        return self.landmarks.weigh(words, self.weights)

    def describe(self, texts: pa.Array) -> np.ndarray:
        """Return two log1p features per text: the highest soft count of toxic sentences in a span, and span length."""
        sentences = Sentences.of(texts)
        margins = sentences.sums(self.weigh(sentences.words.distinct)) + self.bias
        prefix_sums = np.append(0, np.cumsum(np.clip((margins + 0.5) / 1.5, 0, 1)))
        text_ids = offsets_to_segment_ids(sentences.offsets)
        span_ends = np.minimum(
            np.arange(len(text_ids)) + _SENTENCES_PER_SPAN,
            sentences.offsets[1:][text_ids],
        )
        evidence = np.zeros(len(texts))
        np.maximum.at(evidence, text_ids, prefix_sums[span_ends] - prefix_sums[:-1])
        return np.log1p(
            np.column_stack(
                [evidence, np.minimum(np.diff(sentences.offsets), _SENTENCES_PER_SPAN)]
            )
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        coefficients, intercept = self.scale
        return sigmoid(self.describe(texts) @ coefficients + intercept)

    def score(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return the toxicity probability for a text column. Null or empty texts carry no evidence of toxicity."""
        configure_executors(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(broadcast_model.value.probabilities(texts))

        return toxicity(sanitize_text(text_col))


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents that appear in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Null labels are ignored, and conflicting labels resolve to toxic. If either class has no words, the model is
    constant: every text scores the fraction of toxic labels, or 0 if there are none.
    """
    doc_labels, label_metrics = materialize_with_metrics(
        labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .dropna(),
        "labelled",
        share=avg(col("toxic").cast("double")),
    )
    sample = materialize(
        sample_evenly(docs, doc_labels, "toxic", config.documents), "examples"
    )
    sentences, class_counts = materialize_with_metrics(
        map_batches(
            sample,
            _split_sentences,
            "doc_id long, toxic boolean, is_whole boolean, words array<string>",
        ),
        "sentences",
        toxic=count_if("toxic"),
        clean=count_if(~col("toxic")),
    )
    toxic_rate = min(max(label_metrics["share"] or 0.0, 1e-12), 1 - 1e-12)
    if all(class_counts.values()):
        model = _calibrate(_fit_svm(sentences, config), sample, toxic_rate)
    else:
        placeholder = Landmarks(["x"])
        model = ToxicityModel(
            placeholder,
            placeholder.fold(np.zeros(1)),
            0.0,
            (np.zeros(2), _log_odds(toxic_rate)),
        )
    discard(doc_labels, sample, sentences)
    return model


def _split_sentences(block: pa.RecordBatch) -> Columns:
    sentences = Sentences.of(block["text"])
    text_ids = offsets_to_segment_ids(sentences.offsets)
    return {
        "doc_id": block["doc_id"].take(text_ids),
        "toxic": block["toxic"].take(text_ids),
        "is_whole": np.diff(sentences.offsets)[text_ids] == 1,
        "words": sentences.as_lists(),
    }


def _fit_svm(sentences: DataFrame, config: TrainingConfig) -> ToxicityModel:
    """Fit the SVM on 25% toxic sentences, 50% clean ones and 25% hard negatives (the highest-scoring clean ones).

    Half of the landmarks are insults. The rest are harmless words, including those most similar to insults.
    """
    quarter_size = max(config.sentences // 4, 1)
    half_landmarks = max(config.landmarks // 2, 2)
    insults = _find_insults(sentences, limit=config.sentences)
    # Insults specific to a rare language or group only stand out after excluding documents with the common ones.
    matched_ids = (
        _with_insult_counts(sentences, insults)
        .filter("weight > 0")
        .select("doc_id")
        .distinct()
    )
    rare_insults = _find_insults(
        sentences.join(broadcast(matched_ids), "doc_id", "left_anti"),
        limit=config.sentences,
    )
    insults = pa.concat_arrays([insults, rare_insults])

    candidates = _with_insult_counts(sentences, insults)
    toxic = _collect_sentences(
        candidates.filter("weight > 0 OR is_whole") if len(insults) else candidates,
        quarter_size,
    )
    toxic = _augment_with_obfuscations(toxic, set(insults.to_pylist()))
    clean = _collect_sentences(sentences.filter("NOT toxic"), 2 * quarter_size)
    landmarks = (insults if len(insults) else toxic.flatten().unique())[
        :half_landmarks
    ].to_pylist()
    landmarks += clean.flatten().unique()[: half_landmarks // 2].to_pylist()
    initial_model = _solve_on_executor(
        sentences.sparkSession, toxic, clean, landmarks, config.cost
    )

    hard_negatives = _collect_sentences(
        _with_weights(sentences.filter("NOT toxic"), initial_model.weigh),
        quarter_size,
        desc("weight"),
    )
    words = hard_negatives.flatten().unique()
    landmarks += words.take(
        np.argsort(-initial_model.weigh(words), kind="stable")[: half_landmarks // 2]
    ).to_pylist()
    return _solve_on_executor(
        sentences.sparkSession,
        toxic,
        pa.concat_arrays([clean, hard_negatives]),
        landmarks,
        config.cost,
    )


def _find_insults(sentences: DataFrame, limit: int) -> pa.Array:
    """Return the words that indicate a toxic document, strongest evidence first.

    A single rare word is not significant, so evidence is summed over all words that share a stem (a character
    n-gram). It must come from multiple documents and exceed a multiple-testing threshold based on the vocabulary
    size. The word's own evidence must also be positive.
    """
    word = col("word")
    toxic = col("toxic")
    clean = col("clean")
    doc_words = (
        sentences.select("doc_id", toxic, explode("words").alias("word"))
        .filter(word != "")
        .distinct()
    )
    word_counts, metrics = materialize_with_metrics(
        doc_words.groupBy(word).agg(
            count_if(toxic).alias("toxic"),
            count_if(~toxic).alias("clean"),
            F.min(when(toxic, col("doc_id"))).alias("witness"),
        ),
        "word-counts",
        words=count("*"),
        share=(F.sum(toxic) + 1) / (F.sum(toxic + clean) + 2),
    )
    # Evidence is the log-likelihood ratio of a word's counts: insult versus ordinary word.
    log_normalizer = math.log1p((_INSULT_ODDS - 1) * (metrics["share"] or 0))
    evidence = toxic * math.log(_INSULT_ODDS) - (toxic + clean) * log_normalizer
    starts = sequence(lit(1), greatest(F.length(word) + 3 - _STEM_LENGTH, lit(1)))
    stems = transform(
        starts,
        lambda pos: substring(concat(lit("^"), word, lit("$")), pos, _STEM_LENGTH),
    )
    word_stems = word_counts.withColumn("evidence", evidence).withColumn(
        "stem", explode(array_distinct(stems))
    )
    in_multiple_docs = greatest(F.max(toxic) > 1, F.min("witness") < F.max("witness"))
    is_significant = in_multiple_docs & (
        F.sum("evidence") > math.log1p(metrics["words"])
    )
    significant_stems = (
        word_stems.groupBy("stem")
        .agg(is_significant.alias("is_telling"))
        .filter("is_telling")
    )
    insults = (
        lookup(word_stems.filter("evidence > 0"), significant_stems, ["stem"])
        .groupBy(word)
        .agg(F.max("evidence").alias("evidence"))
        .orderBy(desc("evidence"), word)
        .limit(limit)
        .toArrow()
    )
    discard(word_counts)
    return insults["word"].combine_chunks()


def _with_insult_counts(sentences: DataFrame, insults: pa.Array) -> DataFrame:
    return _with_weights(
        sentences.filter("toxic"),
        lambda words: pc.is_in(words, insults).cast(pa.int8()).to_numpy(),
    )


def _with_weights(
    sentences: DataFrame, weight_fn: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the sentences with a ``weight`` column: the sum of ``weight_fn`` over each sentence's words."""

    def sum_word_weights(block: pa.RecordBatch) -> Columns:
        words = block["words"].flatten().dictionary_encode()
        offsets = lengths_to_offsets(block["words"].value_lengths().to_numpy())
        weight = segment_sums(
            weight_fn(words.dictionary)[words.indices.to_numpy()], offsets
        )
        return {
            "doc_id": block["doc_id"],
            "is_whole": block["is_whole"],
            "words": block["words"],
            "weight": weight,
        }

    return map_batches(
        sentences,
        sum_word_weights,
        "doc_id long, is_whole boolean, words array<string>, weight double",
    )


def _collect_sentences(
    sentences: DataFrame, limit: int, *order_by: Column
) -> pa.ListArray:
    rows = (
        sentences.orderBy(*order_by, xxhash64("words"))
        .limit(limit)
        .select("words")
        .collect()
    )
    return pa.array([row["words"] for row in rows], pa.list_(pa.string()))


def _augment_with_obfuscations(
    sentences: pa.ListArray, insults: set[str]
) -> pa.ListArray:
    """Append a copy of every fourth sentence with a letter inserted into each insult, to mimic filter evasion."""
    rng = np.random.default_rng(0)

    def obfuscate(word: str) -> str:
        pos = rng.integers(1, max(len(word), 2))
        return (
            word[:pos]
            + rng.choice([word[pos - 1], chr(rng.integers(ord("a"), ord("z") + 1))])
            + word[pos:]
        )

    variants = [
        [obfuscate(word) if word in insults else word for word in words]
        for words in sentences.to_pylist()[::4]
    ]
    return pa.concat_arrays([sentences, pa.array(variants, sentences.type)])


def _solve_on_executor(
    spark: SparkSession,
    toxic: pa.ListArray,
    clean: pa.ListArray,
    landmark_words: list[str],
    cost: float,
) -> ToxicityModel:
    """Solve the SVM on an executor, because the kernel matrices are much larger than the sentences or the model."""

    def fit_and_serialize(_: pa.RecordBatch) -> Columns:
        return {"model": [pickle.dumps(_solve_svm(toxic, clean, landmark_words, cost))]}

    (row,) = map_batches(
        spark.range(1, numPartitions=1), fit_and_serialize, "model binary"
    ).collect()
    return pickle.loads(row["model"])


def _solve_svm(
    toxic: pa.ListArray, clean: pa.ListArray, landmark_words: list[str], cost: float
) -> ToxicityModel:
    landmarks = Landmarks(sorted(set(landmark_words) - {""}) or ["x"])
    whitening = landmarks.whitening()
    features = landmarks.kernel(pa.concat_arrays([toxic, clean])) @ whitening
    weights, bias = fit_support_vector_machine(
        features, np.arange(len(features)) < len(toxic), cost
    )
    return ToxicityModel(landmarks, landmarks.fold(whitening @ weights), bias)


def _calibrate(
    model: ToxicityModel, sample: DataFrame, toxic_rate: float
) -> ToxicityModel:
    """Fit a logistic calibration on the sample, then correct its intercept to the overall ``toxic_rate``.

    Texts labelled toxic that show no evidence of toxicity say nothing about the decision boundary. They would only
    flatten the calibration curve, so they are excluded unless there are no other toxic texts.
    """

    def extract_features(block: pa.RecordBatch) -> Columns:
        evidence, length = model.describe(block["text"]).T
        return {
            "doc_id": block["doc_id"],
            "toxic": block["toxic"],
            "evidence": evidence,
            "length": length,
        }

    features = map_batches(
        sample,
        extract_features,
        "doc_id long, toxic boolean, evidence double, length double",
    )
    _, toxic, evidence, length = (
        column.to_numpy() for column in features.toArrow().sort_by("doc_id").columns
    )
    is_usable = ~toxic | (evidence > 0) | ~evidence[toxic].any()
    coefficients, intercept = fit_logistic(
        np.column_stack([evidence, length])[is_usable], toxic[is_usable], cost=10.0
    )
    return replace(
        model,
        scale=(
            coefficients,
            intercept + _log_odds(toxic_rate) - _log_odds(toxic.mean()),
        ),
    )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
