"""Reconstruct customer history overwritten by upserts, using the change feed.

Events are ordered by ``sent_at``, with ``feed_id`` as the tiebreaker; arrival time is ignored. A customer's
warehouse row is the initial snapshot and precedes all events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_distinct,
    desc,
    lit,
    struct,
)

from tillstar.operators.cleaning import blanks_to_null, parse_orders, cast_orders
from tillstar.operators.dedup import keep_first_per_key
from tillstar.operators.ordered import (
    first_after,
    last_before,
    sort_into_slices,
    scan,
    sum_before,
)
from tillstar.settings import CleaningSettings
from tillstar.sources.scratch import materialize

_CUSTOMER_KEY = ["customer_id"]
_TRACKED_COLUMNS = ["first_name", "last_name", "email", "state"]


def build_customer_history(customers: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of name, email and state, with one row per customer version."""
    events_df = keep_first_per_key(
        _union_snapshot_and_feed(customers, customer_feed),
        [*_CUSTOMER_KEY, "sent_at"],
        [desc("feed_id")],
    )
    timeline_df = sort_into_slices(
        events_df.drop("feed_id"), _CUSTOMER_KEY, [asc_nulls_first("sent_at")]
    )
    tracked_values = struct(*_TRACKED_COLUMNS)
    changes_df = scan(
        timeline_df, _CUSTOMER_KEY, before=last_before(tracked_values)
    ).filter(~tracked_values.eqNullSafe(col("before")))
    versions_df = materialize(changes_df.drop("before"), "versions")
    return scan(
        versions_df,
        _CUSTOMER_KEY,
        earlier=sum_before(lit(1)),
        valid_to=first_after(col("sent_at")),
    ).select(
        "customer_id",
        (col("earlier") + 1).cast("int").alias("version"),
        *_TRACKED_COLUMNS,
        col("sent_at").alias("valid_from"),
        "valid_to",
    )


def revenue_by_state_as_of(
    order_feed: DataFrame,
    customer_feed: DataFrame,
    customers: DataFrame,
    cleaning: CleaningSettings = CleaningSettings(),
) -> DataFrame:
    """Attribute the latest version of each feed order to the customer's state when the order was first sent.

    Orders and customer changes are unioned into one timeline to avoid a range join, which would pair every
    order of a high-volume account with every change to that account.
    """
    orders_df = (
        cast_orders(parse_orders(order_feed, cleaning), cleaning)
        .filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.max(struct("sent_at", "feed_id", "customer_id", "line_total")).alias(
                "last"
            ),
            F.min("sent_at").alias("sent_at"),
        )
        .select(
            "last.customer_id",
            "sent_at",
            "last.feed_id",
            "last.line_total",
            lit(True).alias("is_order"),
        )
        .filter(col("customer_id").isNotNull())
    )
    customer_states_df = _union_snapshot_and_feed(customers, customer_feed).select(
        "customer_id",
        "sent_at",
        "feed_id",
        struct("state").alias("home"),
        lit(False).alias("is_order"),
    )
    timeline_df = sort_into_slices(
        orders_df.unionByName(customer_states_df, allowMissingColumns=True),
        _CUSTOMER_KEY,
        [asc_nulls_first("sent_at"), "is_order", "feed_id"],
    )
    return (
        scan(timeline_df, _CUSTOMER_KEY, then=last_before(col("home")))
        .filter(col("is_order") & col("then").isNotNull())
        .groupBy(col("then.state").alias("state"))
        .agg(
            count("*").alias("order_count"),
            count_distinct("customer_id").alias("buyers"),
            F.sum("line_total").alias("revenue"),
        )
    )


def _union_snapshot_and_feed(
    customers: DataFrame, customer_feed: DataFrame
) -> DataFrame:
    events_df = blanks_to_null(customer_feed).filter(col("customer_id").isNotNull())
    return events_df.select(
        "customer_id", *_TRACKED_COLUMNS, "sent_at", "feed_id"
    ).unionByName(
        customers.select("customer_id", *_TRACKED_COLUMNS), allowMissingColumns=True
    )
