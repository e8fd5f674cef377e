"""Idempotent Parquet outputs for ``foreachBatch``: replaying a batch does not duplicate rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillstar.operators.frames import as_schema, cast_to_schema, small_frame
from tillstar.sources import files
from tillstar.sources.parquet import overwrite_table

_BATCH_ID_COLUMN = "batch_id"
_COMMIT_MARKER = "_done"


class BatchLog:
    """An append-only table partitioned by batch ID. Readers see only committed batches."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark = spark
        self.folder = folder
        self.schema = as_schema(schema)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write and commit a batch, unless it is already committed."""
        if not self.has(batch_id):
            overwrite_table(
                cast_to_schema(df, self.schema), self._batch_folder(batch_id)
            )
            files.write_text(self.spark, self._marker(batch_id), "")

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return files.exists(self.spark, self._marker(batch_id))

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        names = files.list_names(self.spark, self.folder)
        batch_ids = sorted(
            (
                int(name.partition("=")[2])
                for name in names
                if name.startswith(_BATCH_ID_COLUMN)
            ),
            reverse=True,
        )
        return next(filter(self.has, batch_ids), -1)

    def read(self, first: int = 0, last: int | None = None) -> DataFrame:
        """Read batches ``first`` through ``last`` inclusive, defaulting to all committed batches."""
        last = self.last_batch() if last is None else last
        if last < first:
            return small_frame(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema)
        if first > 0 or last == 0:
            return reader.parquet(*map(self._batch_folder, range(first, last + 1)))
        return (
            reader.parquet(self.folder)
            .filter(col(_BATCH_ID_COLUMN).between(first, last))
            .drop(_BATCH_ID_COLUMN)
        )

    def _batch_folder(self, batch_id: int) -> str:
        return files.join(self.folder, f"{_BATCH_ID_COLUMN}={batch_id}")

    def _marker(self, batch_id: int) -> str:
        return files.join(self._batch_folder(batch_id), _COMMIT_MARKER)


class BatchStateStore:
    """Persists state from one micro-batch to the next.

    Writes alternate between two directories, so a replayed batch can still read its input and old state is overwritten.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark = spark
        self.folder = folder
        self.schema = as_schema(schema)

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's state and return a DataFrame backed by the written files."""
        return overwrite_table(cast_to_schema(df, self.schema), self._turn(batch_id))

    def read(self, batch_id: int) -> DataFrame:
        """Return the state written by a batch, or an empty DataFrame if ``batch_id`` is negative."""
        if batch_id < 0:
            return small_frame(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._turn(batch_id))

    def _turn(self, batch_id: int) -> str:
        return files.join(self.folder, ("even", "odd")[batch_id % 2])


class IncrementalResultTable:
    """A result table that appends finalized rows and overwrites open rows, which may still change."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.settled = BatchLog(spark, files.join(folder, "settled"), schema)
        self.open = BatchStateStore(spark, files.join(folder, "open"), schema)

    def write(self, df: DataFrame, is_finalized: Column, batch_id: int) -> None:
        """Write a batch's results. ``df`` must hold all rows not finalized by an earlier batch."""
        self.open.write(df.filter(~is_finalized), batch_id)
        self.settled.append(df.filter(is_finalized), batch_id)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return self.settled.has(batch_id)

    def read(self) -> DataFrame:
        """Return all finalized and open rows as of the latest committed batch."""
        last_batch_id = self.settled.last_batch()
        return self.settled.read(last=last_batch_id).unionByName(
            self.open.read(last_batch_id)
        )
