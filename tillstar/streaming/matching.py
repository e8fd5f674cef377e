"""Match orders from customers missing from the warehouse to their sign-up messages.

A stream-stream join would pair each order with every sign-up for its customer in the time window, and would not
emit unmatched orders until later events advanced the watermark. Instead, both feeds are merged into one timeline in
which each order looks up only the next sign-up, and every order is emitted in the micro-batch it arrives in.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from tillstar.functions.dates import timestamp_ntz_literal
from tillstar.operators.cleaning import blanks_to_null
from tillstar.operators.joins import lookup
from tillstar.operators.ordered import first_after, sort_into_slices, scan
from tillstar.schema import DIM_CUSTOMERS
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.job import StreamJob, foreach_batch_sink
from tillstar.streaming.outputs import BatchStateStore, IncrementalResultTable

_MESSAGE_COLUMNS = ["is_order", "feed_id", "customer_id", "received_at", "state"]


def match_signups(messages_df: DataFrame, tolerance: timedelta) -> DataFrame:
    """Add a ``match`` to each order: its customer's earliest sign-up within ``tolerance`` before or after it."""
    is_order = col("is_order")
    received_at = col("received_at")
    sort_time = when(is_order, received_at - lit(tolerance)).otherwise(received_at)
    timeline = sort_into_slices(
        messages_df, ["customer_id"], [sort_time, ~is_order, "feed_id"]
    )
    signup = when(~is_order, struct("feed_id", "received_at", "state"))
    is_within_tolerance = is_order & (
        col("next.received_at") <= received_at + lit(tolerance)
    )
    return scan(timeline, ["customer_id"], next=first_after(signup)).select(
        *messages_df.columns, when(is_within_tolerance, col("next")).alias("match")
    )


class SignupMatcher(StreamJob):
    """Matches the order and customer feeds. Each must be ordered by ``received_at``, but either may run ahead.

    An order is finalized once the customer feed advances past its match or the end of its match window (``reach``).
    A sign-up is retained in state until the order feed advances past its match window.
    """

    def __init__(
        self, warehouse: Warehouse, folder: str, reach: timedelta = timedelta(hours=24)
    ):
        super().__init__(warehouse.spark, folder)
        self.customers = warehouse.table(DIM_CUSTOMERS)
        self.reach = reach
        self.matches = IncrementalResultTable(
            self.spark,
            self.path("matches"),
            "feed_id bigint, customer_id string, customer_feed_id bigint, state string, order_came_first boolean",
        )
        self.recent = BatchStateStore(
            self.spark,
            self.path("recent"),
            "is_order boolean, feed_id bigint, customer_id string, received_at timestamp_ntz, state string, "
            "match struct<feed_id: bigint, received_at: timestamp_ntz, state: string>, is_settled boolean",
        )

    def writers(
        self, orders_df: DataFrame, signups_df: DataFrame
    ) -> dict[str, DataStreamWriter]:
        messages_df = orders_df.withColumn("is_order", lit(True)).unionByName(
            signups_df.withColumn("is_order", lit(False)), allowMissingColumns=True
        )
        return {
            "match": foreach_batch_sink(
                blanks_to_null(messages_df.select(*_MESSAGE_COLUMNS)), self.advance
            )
        }

    def advance(self, batch_df: DataFrame, batch_id: int) -> None:
        """Match pending and new orders against buffered and new sign-ups."""
        if self.matches.has(batch_id):
            return
        max_received_at = dict(
            batch_df.groupBy("is_order").agg(F.max("received_at")).collect()
        )
        known_customers_df = self.customers.read().select("customer_id")
        new_df = lookup(
            batch_df.dropna(subset="customer_id"),
            known_customers_df,
            ["customer_id"],
            "left_anti",
        )
        pending_df = (
            self.recent.read(batch_id - 1)
            .filter(~col("is_settled"))
            .select(*_MESSAGE_COLUMNS)
        )
        matched_df = match_signups(pending_df.unionByName(new_df), self.reach)
        is_settled = self._is_settled(
            orders_reached=max_received_at.get(True),
            signups_reached=max_received_at.get(False),
        )
        orders_df = self.recent.write(
            matched_df.withColumn("is_settled", is_settled), batch_id
        ).filter("is_order")
        result_columns = {
            "customer_feed_id": col("match.feed_id"),
            "state": col("match.state"),
            "order_came_first": col("received_at") < col("match.received_at"),
        }
        self.matches.write(
            orders_df.withColumns(result_columns), col("is_settled"), batch_id
        )

    def read(self) -> DataFrame:
        """Return every order from an unknown customer with its current match, or nulls if unmatched."""
        return self.matches.read()

    def _is_settled(
        self, orders_reached: datetime | None, signups_reached: datetime | None
    ) -> Column:
        if not signups_reached:
            return lit(False)
        received_at = col("received_at")
        is_order_final = coalesce(
            "match.received_at", received_at + lit(self.reach)
        ) < timestamp_ntz_literal(signups_reached)
        is_signup_expired = (
            received_at
            < timestamp_ntz_literal(min(orders_reached - self.reach, signups_reached))
            if orders_reached
            else False
        )
        return when(col("is_order"), is_order_final).otherwise(is_signup_expired)
