"""Tests for the two quality filters that use Kneser-Ney models. The low-quality texts are synthetic."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows
from tests.llm.corpus import read_rows
from tillstar.llm import quality_classifier, queries
from tillstar.llm.bands import QuantileBand, judge


def test_rejects_lowercase_gibberish_and_keyword_spam(spark, frame, medium_shop):
    rng = random.Random(13)
    sample_docs = read_rows(medium_shop, "documents")
    good_doc_ids = {
        label["doc_id"]
        for label in read_rows(medium_shop, "labels")
        if label["quality"] == 1
    }
    word_counts = Counter(
        word
        for row in sample_docs
        if row["doc_id"] in good_doc_ids
        for word in row["text"].split()
    )
    rare_words = [
        word
        for word, _ in word_counts.most_common()[5000:]
        if word.isalpha() and word.islower()
    ]
    # The gibberish and spam are synthetic test data.
    junk_texts = [
        " ".join(
            "".join(rng.choices("asdfghjkl", k=rng.randint(4, 9))) for _ in range(200)
        ),
        " ".join(
            rng.choices(
                "cheap pills casino bonus loans online winner discount".split(), k=200
            )
        ),
        "cheap pills casino bonus " * 50,
        " ".join(rng.sample(rare_words, 20) * 10),
    ]
    langs = sorted({row["lang"] for row in sample_docs})
    rows = [
        (-n, text, lang) for n, (text, lang) in enumerate(product(junk_texts, langs), 1)
    ]
    docs = queries.table(spark, medium_shop, "documents").select(
        "doc_id", "text", "lang"
    )
    docs = docs.union(frame(rows, "doc_id long, text string, lang string"))
    predictions = quality_classifier.classify(
        docs, queries.trusted_documents(spark, medium_shop)
    )
    assert_rows(
        predictions.filter("doc_id < 0").select("doc_id", "kept"),
        [(row[0], False) for row in rows],
    )


def test_uses_per_language_bands_with_global_fallback_for_rare_languages(frame):
    good_rows = [
        (lang, 10, float(scale * n), True)
        for lang, scale in (("a", 1), (None, 100))
        for n in range(11, 31)
    ]
    eval_rows = [
        (lang, 10, perplexity, False)
        for lang in ("a", None, "rare")
        for perplexity in (5.0, 20.0, 2000.0, 1e4)
    ]
    scored = frame(
        good_rows + eval_rows,
        "lang string, n_tokens long, perplexity double, good boolean",
    )
    in_band = (
        judge(scored, scored["good"], QuantileBand(margin=2.0))
        .filter("in_band AND NOT good")
        .select("lang", "perplexity")
    )
    assert_rows(
        in_band, [("a", 20.0), (None, 2000.0), ("rare", 20.0), ("rare", 2000.0)]
    )
