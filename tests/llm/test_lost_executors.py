"""Tests that results are unchanged when executors repeatedly lose their shuffle output."""

import random
from contextlib import contextmanager
from threading import Event, Thread

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows
from tests.llm.corpus import generate_text
from tillstar.llm.pitman_yor import Sampler, score_documents
from tillstar.llm.queries import packing_layout
from tillstar.llm.simhash import near_duplicates


@contextmanager
def losing_shuffle_files(spark, every_seconds):
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()

    def drop_shuffle_outputs():
        while not stop_event.wait(every_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def sampled_scores(docs):
    return score_documents(
        docs, col("doc_id") > 5, Sampler(burn_in=0, samples=2), shard_tokens=500
    )


@pytest.mark.parametrize("operator", [sampled_scores, packing_layout, near_duplicates])
def test_shuffle_file_loss_does_not_change_results(spark, documents, operator):
    docs = documents([generate_text(random.Random(n % 30), 40) for n in range(50)])
    expected = operator(docs).collect()
    with losing_shuffle_files(spark, every_seconds=1.5):
        assert_rows(operator(docs), expected)
