"""Fixtures for building small corpora as DataFrames."""

import random

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import CLASHING_COLUMNS, EDGE_CASE_TEXTS, generate_text


@pytest.fixture
def documents(frame):
    """``documents(texts)`` builds a two-partition DataFrame with IDs from 0 and extra columns with clashing names."""

    def build_documents(texts, ids=None, langs=None):
        rows = zip(ids or range(len(texts)), texts, langs or [None] * len(texts))
        docs = frame(rows, "doc_id long, text string, lang string").coalesce(2)
        return docs.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))

    return build_documents


@pytest.fixture(scope="session")
def odd_texts():
    """Return the edge-case texts plus a 50,000-word text."""
    return [*EDGE_CASE_TEXTS, generate_text(random.Random(0), 50_000)]


@pytest.fixture
def small_blocks(configure):
    """Reduce the Arrow batch size so that even small tables span several batches."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
