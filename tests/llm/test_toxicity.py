"""Test the string kernel against a reference and the classifier on held-out text. The insults are synthetic."""

import random
import tracemalloc
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import generate_text, read_rows
from tillstar.llm import queries, toxicity
from tillstar.llm.linear import fit_support_vector_machine
from tillstar.llm.sentences import Sentences
from tillstar.llm.string_kernel import GAP_DECAY, Landmarks
from tillstar.operators.frames import small_frame

INSULTS = ["blockhead", "dunderwit", "nincompoop"]
LABEL_SCHEMA = "doc_id long, toxic int"


def kernel(left, right):
    def extract_features(word):
        padded, weights, sum_squares = f"^{word}$", Counter(), 0
        for indices in (
            indices
            for length in (3, 4, 5)
            for indices in combinations(range(len(padded)), length)
        ):
            if all(current - previous <= 2 for previous, current in pairwise(indices)):
                weight = GAP_DECAY ** (indices[-1] - indices[0] + 1 - len(indices))
                weights["".join(padded[index] for index in indices)] += weight
                sum_squares += weight**2
        return {
            subsequence: value / sum_squares**0.5
            for subsequence, value in weights.items()
        }

    return sum(
        value * extract_features(right).get(subsequence, 0)
        for subsequence, value in extract_features(left).items()
    )


def generate_toxic_text(rng, insults):
    return " ".join(f"{generate_text(rng, 15)} Ka {insult} lo." for insult in insults)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(16)
    texts = [
        (
            generate_toxic_text(rng, rng.choices(INSULTS, k=2))
            if i < 60
            else generate_text(rng, 40)
        )
        for i in range(300)
    ]
    labels = [(i, int(i < 60)) for i in range(300)] + [
        (0, 0),
        (299, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = small_frame(spark, enumerate(texts), "doc_id long, text string")
    return toxicity.train(
        docs_df,
        small_frame(spark, labels, LABEL_SCHEMA),
        toxicity.TrainingConfig(landmarks=128),
    )


def test_kernel_values_weights_and_features_match_reference():
    words = ["banana", "bandana", "a", "naïve"]
    sentences = [["ananas", "naïf"], [], ["", "a"], ["bxanxana", "qqq"]]
    landmarks = Landmarks(words)
    coefficients = np.array([1.0, -2.0, 0.5, 3.0])
    expected = np.array(
        [
            [sum(kernel(word, landmark) for word in sentence) for landmark in words]
            for sentence in sentences
        ]
    )
    assert landmarks.kernel(pa.array(sentences)) == pytest.approx(expected, abs=1e-6)
    assert landmarks.weigh(
        pa.array(sentences[0]), landmarks.fold(coefficients)
    ).sum() == pytest.approx(expected[0] @ coefficients, abs=1e-5)
    features = (
        landmarks.kernel(pa.array([[word] for word in words])) @ landmarks.whitening()
    )
    assert features @ features.T == pytest.approx(
        np.array([[kernel(a, b) for a in words] for b in words]), abs=1e-5
    )


def test_svm_finds_maximum_margin():
    points = np.array([[2.0, 5], [4, -9], [-2, 5], [-6, 0]])
    weights, bias = fit_support_vector_machine(points, points[:, 0] > 0, cost=1000)
    assert [*weights, bias] == pytest.approx([0.5, 0, 0], abs=0.01)


def test_sentences_are_normalized_word_sets_within_document_boundaries():
    sentences = Sentences.of(
        pa.array(["No, no! $tup1d S.t.u-pid", "", "x " + "wo rd " * 8])
    )
    assert sentences.offsets.tolist() == [0, 2, 2, 4]
    assert list(map(sorted, sentences.as_lists().to_pylist())) == [
        ["no"],
        ["stupid"],
        ["rd", "wo", "x"],
        ["rd"],
    ]


@pytest.mark.parametrize(
    "insults",
    [
        ["Blockhead,", "NINCOMPOOP"],
        ["b.l.o.c.k.h.e.a.d", "dunder-wit"],
        ["b l o c k h e a d", "n1nc0mp00p"],
        ["blocxkhead", "dunnderwit"],
    ],
)
def test_detects_obfuscated_insults_even_at_end_of_long_text(model, insults):
    rng = random.Random(17)
    texts = [
        generate_toxic_text(rng, insults),
        f"{generate_text(rng, 20_000)} {generate_toxic_text(rng, insults * 2)}",
    ]
    assert model.probabilities(pa.array(texts)).min() > toxicity.THRESHOLD


def test_edge_case_and_duplicate_texts_score_below_threshold(
    spark, documents, odd_texts, model
):
    scores = [
        score for (score,) in documents(odd_texts).select(model.score(spark)).collect()
    ]
    assert len(scores) == len(odd_texts) and all(
        0 <= score < toxicity.THRESHOLD for score in scores
    )
    assert documents([None]).select(model.score(spark)).count() == 1
    assert model.probabilities(pa.array([""])) == scores[:1]


@pytest.mark.parametrize(
    ("labels", "share"), [([], 0), ([(1, 1)], 1), ([(0, 1), (1, 0)], 0.5)]
)
def test_falls_back_to_class_prior_when_a_class_has_no_words(
    documents, frame, labels, share
):
    classifier = toxicity.train(
        documents([None, "some words"]), frame(labels, LABEL_SCHEMA)
    )
    assert classifier.probabilities(pa.array(["", "any text"])) == pytest.approx(
        [share] * 2, abs=1e-9
    )


def test_trains_on_two_labelled_sentences(documents, frame):
    classifier = toxicity.train(
        documents(["you blockhead", "you darling"]),
        frame([(0, 1), (1, 0)], LABEL_SCHEMA),
    )
    toxic_score, non_toxic_score = classifier.probabilities(
        pa.array(["blockhead", "darling"])
    )
    assert toxic_score > non_toxic_score


def test_toxicity_query_is_accurate_on_held_out_labels(spark, medium_shop):
    scores = {
        row.doc_id: row for row in queries.toxicity_scores(spark, medium_shop).collect()
    }
    confusion_matrix = Counter(
        (label["toxic"], scores[label["doc_id"]].predicted)
        for label in read_rows(medium_shop, "labels")
        if scores[label["doc_id"]].held_out
    )
    assert len(scores) == len(read_rows(medium_shop, "documents"))
    assert (
        confusion_matrix[1, 1] >= 6 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]
    )


def test_training_does_not_materialize_kernel_matrix_on_driver(spark):
    rng = random.Random(17)
    config = toxicity.TrainingConfig(sentences=8000)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(900)]
    texts = [
        " ".join(f"{' '.join(rng.sample(words, 3))}." for _ in range(40))
        for _ in range(300)
    ]
    texts = [
        f"{text} Ka {rng.choice(INSULTS)} lo." if i < 60 else text
        for i, text in enumerate(texts)
    ]
    docs_df = small_frame(spark, enumerate(texts), "doc_id long, text string")
    labels_df = small_frame(spark, [(i, int(i < 60)) for i in range(300)], LABEL_SCHEMA)
    tracemalloc.start()
    try:
        classifier = toxicity.train(docs_df, labels_df, config)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * config.sentences * len(classifier.landmarks.words)
    toxic_score, non_toxic_score = classifier.probabilities(
        pa.array([texts[0], texts[-1]])
    )
    assert non_toxic_score < toxicity.THRESHOLD < toxic_score
