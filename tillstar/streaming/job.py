"""Base class and sinks for streaming jobs, covering output directories, triggers and checkpoints."""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstar.operators.frames import kept
from tillstar.session import is_local, unless_set
from tillstar.sources import files
from tillstar.sources.scratch import scratch_scope

# Unbounded state (one entry per key ever seen) outgrows the heap, so store it on disk in RocksDB.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for streaming jobs that store their outputs and checkpoints under one directory.

    A job created on a previously used directory resumes from its checkpoints. Micro-batches are idempotent:
    replaying one after a crash produces the same outputs as running it once.
    """

    keeps_every_key = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, *streams: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with unless_set(self.spark, self._session_defaults()):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=self.path("checkpoints", name)
                )
                for name, writer in self.writers(*streams).items()
            ]

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all input that has arrived since the last run, then stop."""
        with self._running(streams) as queries:
            for query in queries:
                query.awaitTermination()

    def keep_up(
        self, *streams: DataFrame, every: str, look: Callable[[], None] = lambda: None
    ) -> None:
        """Run a micro-batch at each trigger interval until one of the job's queries fails or is stopped.

        ``look`` is called at the same interval, for sources that must poll for new input.
        """
        (interval,) = self.spark.sql(f"SELECT INTERVAL '{every}'").first()
        with self._running(streams, every) as queries:
            next_poll_at = time.monotonic()
            for query in cycle(queries):
                if time.monotonic() >= next_poll_at:
                    next_poll_at = time.monotonic() + interval.total_seconds()
                    look()
                if query.awaitTermination(timeout=1):
                    return

    def path(self, *segments: str) -> str:
        """Return a path under the job's directory."""
        return files.join(self.folder, *segments)

    @contextmanager
    def _running(
        self, streams: Sequence[DataFrame], every: str | None = None
    ) -> Iterator[list[StreamingQuery]]:
        # A query clones the session config on start, but its file sources keep reading the original config.
        with unless_set(self.spark, self._session_defaults()):
            queries = self.start(*streams, every=every)
            try:
                yield queries
            finally:
                for query in queries:
                    query.stop()

    def _session_defaults(self) -> dict[str, str]:
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        return {
            # The first run fixes the state partition count, so don't derive it from a cluster's current parallelism.
            **(
                {"spark.sql.shuffle.partitions": parallelism}
                if is_local(self.spark)
                else {}
            ),
            # Spark would otherwise launch one task per file in a batch, just to look up its size.
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
            **(_ROCKSDB_STATE_CONF if self.keeps_every_key else {}),
        }


def foreach_batch_sink(
    stream: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer that caches each batch for reuse and runs ``handler`` in a scratch scope."""
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with kept(batch_df), scratch_scope(spark):
            # Populate the cache so the batch has size statistics. Spark would otherwise assume it is huge and
            # shuffle an entire stored table to join it.
            batch_df.count()
            handler(batch_df, batch_id)

    return stream.writeStream.foreachBatch(process_batch)


def parquet_sink(stream: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer for Spark's built-in exactly-once Parquet sink."""
    return stream.writeStream.format("parquet").option("path", path)
