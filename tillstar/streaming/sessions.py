"""Sessionize the order feed, with exact counts even for continuously active accounts.

Spark's session window stores a whole session under one state key, and counting distinct orders would keep
all their IDs there. A shared account can produce a third of the feed in one unbounded session. To avoid this skew,
time is split into buckets the size of the session gap. No session boundary falls inside a bucket, so sessions are
derived from at most one row per customer and bucket, while order IDs remain ordinary rows distributed across tasks.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lag, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tillstar.functions.dates import timestamp_ntz_literal, time_bucket_index
from tillstar.operators.cleaning import blanks_to_null
from tillstar.operators.joins import lookup
from tillstar.schema import feed_schema
from tillstar.session import run_concurrently
from tillstar.streaming.job import StreamJob, foreach_batch_sink
from tillstar.streaming.outputs import BatchLog, BatchStateStore, IncrementalResultTable

_SESSION_COLUMNS = ["customer_id", "session_start", "session_end"]
_SESSION_SCHEMA = (
    "customer_id string, session_start timestamp_ntz, session_end timestamp_ntz"
)


def assign_sessions(
    messages_df: DataFrame, gap: timedelta, began: Column | str = "sent_at"
) -> DataFrame:
    """Set ``session_start`` and ``session_end``. Inactivity longer than ``gap``, by ``sent_at``, ends a session.

    ``began`` gives the known start of a message's session, in case its earliest messages are no longer in the input.
    """
    bucketed_df = messages_df.withColumn("slot", time_bucket_index(col("sent_at"), gap))
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    is_same_session = col("first") <= lag("last").over(customer_window) + lit(gap)
    bounds_df = (
        bucketed_df.groupBy("customer_id", "slot")
        .agg(
            F.min("sent_at").alias("first"),
            F.max("sent_at").alias("last"),
            F.min(began).alias("began"),
        )
        .withColumn("opening", when(is_same_session, None).otherwise(col("began")))
        .withColumn("session_start", F.max("opening").over(customer_window))
        .withColumn(
            "session_end",
            F.max("last").over(Window.partitionBy("customer_id", "session_start")),
        )
        .select(*_SESSION_COLUMNS, "slot")
    )
    return lookup(
        bucketed_df.drop("session_start", "session_end"),
        bounds_df,
        ["customer_id", "slot"],
    ).drop("slot")


class OrderSessions(StreamJob):
    """Groups each customer's order messages into sessions. The feed must be ordered by ``received_at``.

    Messages delayed by up to ``lateness`` can still extend or merge sessions; those delayed further go to
    a side output. A session is finalized once no message within that limit can affect it, and only messages
    from open sessions are carried over to the next batch.

    A session longer than ``lateness`` may never end, so its old messages are moved from state to an archive.
    It is aggregated only when it is finalized or the result is read. The state carried between batches is
    therefore bounded by about twice ``lateness`` worth of traffic, however long the job runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = timedelta(minutes=30),
        lateness: timedelta = timedelta(hours=24),
    ):
        super().__init__(spark, folder)
        self.gap, self.lateness = gap, lateness
        self.sessions = IncrementalResultTable(
            spark,
            self.path("sessions"),
            f"{_SESSION_SCHEMA}, messages bigint, order_count bigint",
        )
        self.too_late = BatchLog(spark, self.path("too_late"), feed_schema("orders"))
        self.archive = BatchLog(
            spark,
            self.path("archive"),
            "customer_id string, session_start timestamp_ntz, order_id string",
        )
        self.recent = BatchStateStore(
            spark,
            self.path("recent"),
            f"{_SESSION_SCHEMA}, sent_at timestamp_ntz, order_id string, "
            "is_long boolean, is_settled boolean, is_archived boolean",
        )

    def writers(self, messages_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "sessions": foreach_batch_sink(blanks_to_null(messages_df), self.advance)
        }

    def advance(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a batch of messages to the open sessions and finalize those that have expired."""
        is_late = col("received_at") > col("sent_at") + lit(self.lateness)
        run_concurrently(
            self.spark,
            lambda: self.too_late.append(batch_df.filter(is_late), batch_id),
            lambda: self._update_sessions(batch_df.filter(~is_late), batch_id),
        )

    def read(self) -> DataFrame:
        """Return all finalized and open sessions with their message and distinct order counts."""
        last_batch_id = self.sessions.settled.last_batch()
        long_running_df = self.recent.read(last_batch_id).filter(
            "is_long AND NOT is_settled"
        )
        return self.sessions.read().unionByName(
            _aggregate_sessions(
                self._with_archive(long_running_df, last_batch_id)
            ).drop("is_settled")
        )

    def _update_sessions(self, on_time_df: DataFrame, batch_id: int) -> None:
        state_df = self.recent.write(self._place(on_time_df, batch_id), batch_id)
        to_aggregate_df = state_df.filter("is_settled OR NOT is_long")
        _, has_no_long_sessions = run_concurrently(
            self.spark,
            lambda: self.archive.append(state_df.filter("is_archived"), batch_id),
            to_aggregate_df.filter("is_long").isEmpty,
        )
        if not has_no_long_sessions:
            to_aggregate_df = self._with_archive(to_aggregate_df, batch_id)
        self.sessions.write(
            _aggregate_sessions(to_aggregate_df), col("is_settled"), batch_id
        )

    def _place(self, on_time_df: DataFrame, batch_id: int) -> DataFrame:
        """Assign sessions and status flags to new messages and those carried over from the previous batch."""
        previous_state_df = self.recent.read(batch_id - 1).filter(
            "NOT is_settled AND NOT is_archived"
        )
        new_df = on_time_df.select("customer_id", "order_id", "sent_at").dropna()
        messages_df = previous_state_df.unionByName(new_df, allowMissingColumns=True)
        (max_received_at,) = on_time_df.agg(F.max("received_at")).first()

        def is_expired(timestamp_col: str) -> Column:
            return (
                col(timestamp_col)
                < timestamp_ntz_literal(max_received_at - self.lateness - self.gap)
                if max_received_at
                else lit(False)
            )

        is_long = col("session_end") > col("session_start") + lit(self.lateness)
        is_finalized = is_expired("session_end")
        is_archived = is_long & ~is_finalized & is_expired("sent_at")
        sessionized_df = assign_sessions(
            messages_df, self.gap, began=coalesce("session_start", "sent_at")
        )
        return sessionized_df.withColumns(
            {"is_long": is_long, "is_settled": is_finalized, "is_archived": is_archived}
        )

    def _with_archive(self, messages_df: DataFrame, batch_id: int) -> DataFrame:
        """Union a batch's messages with those archived for the same sessions in earlier batches."""
        long_sessions_df = (
            messages_df.filter("is_long")
            .select(*_SESSION_COLUMNS, "is_settled")
            .distinct()
        )
        archived_df = lookup(
            self.archive.read(last=batch_id - 1),
            long_sessions_df,
            ["customer_id", "session_start"],
        )
        return messages_df.unionByName(archived_df, allowMissingColumns=True)


def _aggregate_sessions(messages_df: DataFrame) -> DataFrame:
    return messages_df.groupBy(*_SESSION_COLUMNS, "is_settled").agg(
        count("*").alias("messages"), count_distinct("order_id").alias("order_count")
    )
