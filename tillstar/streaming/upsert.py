"""Upsert a feed into a warehouse table, handling corrections, retries and out-of-order messages."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from tillstar.operators.cleaning import (
    blanks_to_null,
    parse_orders,
    cast_customers,
    cast_orders,
)
from tillstar.operators.conform import text_violations
from tillstar.operators.dedup import keep_first_per_key
from tillstar.operators.merge import upsert
from tillstar.operators.star import select_order_facts
from tillstar.plans.merging import merge_into
from tillstar.schema import (
    DIM_CUSTOMERS,
    FACT_ORDERS,
    LOADED_AT,
    TableSpec,
    feed_schema,
)
from tillstar.settings import CleaningSettings, StreamingSettings
from tillstar.sources import files
from tillstar.sources.parquet import read_table
from tillstar.sources.scratch import materialize, scratch_scope
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.job import StreamJob, parquet_sink, foreach_batch_sink
from tillstar.streaming.outputs import BatchLog


class FeedUpsert(StreamJob):
    """Upserts the latest version of each key into the warehouse and quarantines invalid messages.

    Spark's state keeps each key's version with the latest ``sent_at``, breaking ties by highest ``feed_id``, so a
    late-arriving message never overwrites a newer one and the table needs no feed metadata columns. A new
    row's load timestamp is the arrival time of its first message.

    Each batch only appends its changed rows to a changelog, so cost scales with batch size. ``read`` merges
    pending changes with the warehouse table at read time. Every ``fold_every`` batches they are compacted into
    the table and become visible to other warehouse readers.
    """

    keeps_every_key = True
    spec: TableSpec
    dataset: str

    def __init__(
        self,
        warehouse: Warehouse,
        folder: str,
        cleaning: CleaningSettings = CleaningSettings(),
        fold_every: int = StreamingSettings.fold_every,
    ):
        super().__init__(warehouse.spark, folder)
        self.warehouse = warehouse
        self.cleaning = cleaning
        self.fold_every = fold_every
        self.changes = BatchLog(
            self.spark, self.path("changes"), self.spec.schema.add("changed_in", "long")
        )

    @abstractmethod
    def judge(self, messages_df: DataFrame) -> DataFrame:
        """Validate messages, adding a ``reason`` column that is null for valid rows."""

    @abstractmethod
    def convert(self, valid_df: DataFrame) -> DataFrame:
        """Convert the raw columns of valid messages to the target table's columns."""

    def writers(self, messages_df: DataFrame) -> dict[str, DataStreamWriter]:
        validated_df = self.judge(messages_df)
        is_valid = col("reason").isNull()
        latest_df = (
            self.convert(validated_df.filter(is_valid))
            .groupBy(self.spec.key)
            .agg(
                F.max(struct("sent_at", "feed_id", *self.spec.attributes)).alias(
                    "newest"
                ),
                F.min("received_at").alias(LOADED_AT),
            )
            .select(
                self.spec.key,
                *(f"newest.{name}" for name in self.spec.attributes),
                LOADED_AT,
            )
        )
        return {
            "merge": foreach_batch_sink(latest_df, self.merge).outputMode("update"),
            "quarantine": parquet_sink(
                validated_df.filter(~is_valid).select(*messages_df.columns, "reason"),
                self.path("quarantine"),
            ),
        }

    def merge(self, latest_df: DataFrame, batch_id: int) -> None:
        """Append a batch's updated rows to the changelog and compact it when due. This is idempotent."""
        self.changes.append(latest_df.withColumn("changed_in", lit(batch_id)), batch_id)
        if batch_id - self._last_folded() >= self.fold_every:
            self.fold()

    def fold(self) -> None:
        """Compact all pending changes into the warehouse table."""
        first_batch = self._last_folded() + 1
        last_batch = self.changes.last_batch()
        if first_batch <= last_batch:
            with scratch_scope(self.spark):
                merge_into(
                    self.warehouse.table(self.spec),
                    materialize(self._newest(first_batch, last_batch), "fold"),
                    self.spec,
                )
            self.warehouse.register(self.spec)
            files.write_text(self.spark, self.path("folded", f"{last_batch:012d}"), "")

    def read(self) -> DataFrame:
        """Return the warehouse table with pending changes applied."""
        first_batch = self._last_folded() + 1
        last_batch = self.changes.last_batch()
        base_df = self.warehouse.table(self.spec).read()
        return (
            upsert(base_df, self._newest(first_batch, last_batch), self.spec)
            if first_batch <= last_batch
            else base_df
        )

    def read_quarantine(self) -> DataFrame:
        """Return the quarantined messages with their rejection ``reason``."""
        return read_table(
            self.spark,
            self.path("quarantine"),
            f"{feed_schema(self.dataset)}, reason string",
        )

    def _last_folded(self) -> int:
        return max(
            map(
                int,
                filter(str.isdigit, files.list_names(self.spark, self.path("folded"))),
            ),
            default=-1,
        )

    def _newest(self, first_batch: int, last_batch: int) -> DataFrame:
        return keep_first_per_key(
            self.changes.read(first_batch, last_batch),
            [self.spec.key],
            [desc("changed_in")],
        ).drop("changed_in")


class FactUpsert(FeedUpsert):
    """Upserts order messages into the fact table. Referential integrity and value ranges are not checked."""

    spec, dataset = FACT_ORDERS, "orders"

    def judge(self, messages_df: DataFrame) -> DataFrame:
        return parse_orders(messages_df, self.cleaning).withColumn(
            "reason", coalesce(text_violations(self.spec), "defect")
        )

    def convert(self, valid_df: DataFrame) -> DataFrame:
        return select_order_facts(
            cast_orders(valid_df, self.cleaning), "feed_id", "sent_at", "received_at"
        )


class CustomerUpsert(FeedUpsert):
    """Upserts sign-ups and account changes into the customer dimension."""

    spec, dataset = DIM_CUSTOMERS, "customers"

    def judge(self, messages_df: DataFrame) -> DataFrame:
        return blanks_to_null(messages_df).withColumn(
            "reason", text_violations(self.spec)
        )

    def convert(self, valid_df: DataFrame) -> DataFrame:
        return cast_customers(valid_df, self.cleaning)
