"""Streaming reports on the order feed. Late messages are included regardless of delay."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    count_if,
    current_timestamp,
    expr,
    from_json,
    inline,
    lit,
    pmod,
    struct,
    to_json,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tillstar.functions.dates import hour_start
from tillstar.functions.money import from_scaled_units, to_scaled_units
from tillstar.operators.cleaning import parse_orders, cast_orders
from tillstar.operators.frames import records
from tillstar.schema import DIM_PRODUCTS
from tillstar.settings import CleaningSettings
from tillstar.shipping import ship_library
from tillstar.sources.versioned import VersionedTable
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.job import StreamJob, foreach_batch_sink

_GROUP_COLUMNS = ["order_date", "category", "unit"]
_BOOKING_SCHEMA = "order_date date, category string, unit double, units bigint"
_NUM_SALT_BUCKETS = 8


class DailyRevenue(StreamJob):
    """Aggregates revenue by order date and category, retracting an order's previous amount when it is corrected.

    A streaming sum does not support retractions, so Spark's state keeps each order's versions, tagged by batch. Each
    batch adds an order's latest version and retracts the latest one from earlier batches. Only these deltas are
    applied to the report, so cost scales with batch size. Amounts are summed as scaled integers, so a retraction
    leaves no rounding error, even for extreme values.

    Product categories come from the warehouse as of the job's most recent start.
    """

    keeps_every_key = True

    def __init__(
        self,
        warehouse: Warehouse,
        folder: str,
        cleaning: CleaningSettings = CleaningSettings(),
    ):
        super().__init__(warehouse.spark, folder)
        self.products = warehouse.table(DIM_PRODUCTS)
        self.cleaning = cleaning
        self.report = VersionedTable(
            self.spark,
            self.path("report"),
            "order_date date, category string, unit double, order_count bigint, units decimal(38,0)",
        )

    def writers(self, messages_df: DataFrame) -> dict[str, DataStreamWriter]:
        ship_library(self.spark)
        orders_df = cast_orders(
            parse_orders(messages_df, self.cleaning), self.cleaning
        ).dropna(subset="order_id")
        # Spark does not handle join skew in streaming queries, so salt the join key to spread out hot products.
        salted_df = orders_df.withColumn(
            "salt", pmod(F.hash("feed_id"), lit(_NUM_SALT_BUCKETS))
        )
        products_df = self.products.read().selectExpr(
            "product_id",
            "category",
            "true AS is_known",
            f"explode(sequence(0, {_NUM_SALT_BUCKETS - 1})) AS salt",
        )
        unit, units = to_scaled_units(col("line_total"))
        # Serialize the booking as JSON so it passes through the state store without type conversion.
        booking_json = to_json(
            struct("order_date", "category", unit.alias("unit"), units.alias("units"))
        )
        versions_df = salted_df.join(
            products_df, ["product_id", "salt"], "left"
        ).select(
            "order_id",
            expr(
                "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', sent_at)"
            ).alias("sent"),
            "feed_id",
            when(col("is_known"), booking_json).alias("booking"),
        )
        # In a stream this is the batch timestamp, even on replay. Negate it so the original wins a tie with a retry.
        batch_tag = -unix_millis(current_timestamp())
        history_df = (
            versions_df.mapInArrow(_keep_latest_per_batch, versions_df.schema)
            .withColumn("batch", batch_tag)
            .groupBy("order_id")
            .agg(
                collect_list(struct("sent", "feed_id", "batch", "booking")).alias(
                    "versions"
                )
            )
        )
        prior_versions = F.filter(
            "versions", lambda version: version["batch"] != batch_tag
        )
        changes_df = history_df.select(
            array_max("versions")["booking"].alias("booked"),
            array_max(prior_versions)["booking"].alias("reversed"),
        ).filter("booked IS DISTINCT FROM reversed")
        return {"book": foreach_batch_sink(changes_df, self.book).outputMode("update")}

    def book(self, changes_df: DataFrame, batch_id: int) -> None:
        """Apply a batch's changes to the report, unless they have already been applied."""
        if self.report.manifest().note.get("batch_id") == batch_id:
            return
        combined_df = self.report.read().unionByName(
            _compute_revenue_deltas(changes_df)
        )
        totals_df = combined_df.groupBy(*_GROUP_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in ("order_count", "units"))
        )
        self.report.replace(
            totals_df.filter(col("order_count") > 0), note={"batch_id": batch_id}
        )

    def read(self) -> DataFrame:
        """Return the order count and revenue for each date and category with at least one order."""
        revenue = F.sum(from_scaled_units(col("unit"), col("units")))
        grouped = self.report.read().groupBy("order_date", "category")
        return grouped.agg(
            F.sum("order_count").alias("order_count"), revenue.alias("revenue")
        )


def _keep_latest_per_batch(
    blocks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to the latest version per order, limiting state growth for hot keys."""
    for record_batch in blocks:
        sorted_batch = record_batch.sort_by(
            [("sent", "descending"), ("feed_id", "descending")]
        )
        encoded_order_ids = (
            sorted_batch["order_id"].dictionary_encode().indices.to_numpy()
        )
        yield sorted_batch.take(np.unique(encoded_order_ids, return_index=True)[1])


def _compute_revenue_deltas(changes_df: DataFrame) -> DataFrame:
    signed_bookings = records(
        [
            {"sign": 1, "booking": col("booked")},
            {"sign": -1, "booking": col("reversed")},
        ]
    )
    return (
        changes_df.select(inline(signed_bookings))
        .dropna()
        .select("sign", from_json("booking", _BOOKING_SCHEMA).alias("booking"))
        .select("sign", "booking.*")
        .selectExpr(*_GROUP_COLUMNS, "sign AS order_count", "units * sign AS units")
    )


class QualityMonitor(StreamJob):
    """Counts late, undated, malformed and incomplete messages by ``sent_at`` hour.

    The state is one row per hour, small enough to retain indefinitely and rewrite in full after each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_after: timedelta = timedelta(hours=1),
        cleaning: CleaningSettings = CleaningSettings(),
    ):
        super().__init__(spark, folder)
        self.late_after = late_after
        self.cleaning = cleaning
        self.hours = VersionedTable(
            spark,
            self.path("hours"),
            "hour_start timestamp_ntz, messages bigint, late bigint, undated bigint, malformed bigint, "
            "missing_quantity bigint",
        )

    def writers(self, messages_df: DataFrame) -> dict[str, DataStreamWriter]:
        hourly_df = (
            parse_orders(messages_df, self.cleaning)
            .groupBy(hour_start(col("sent_at")).alias("hour_start"))
            .agg(
                count("*").alias("messages"),
                count_if(
                    col("received_at") > col("sent_at") + lit(self.late_after)
                ).alias("late"),
                count_if(col("parsed_date").isNull()).alias("undated"),
                count_if("malformed").alias("malformed"),
                count_if(col("quantity").isNull()).alias("missing_quantity"),
            )
        )
        return {
            "count": hourly_df.writeStream.outputMode("complete").foreachBatch(
                lambda df, _: self.hours.replace(df)
            )
        }

    def read(self) -> DataFrame:
        """Return the data quality counts for each hour with at least one message."""
        return self.hours.read()
