"""Record-level streaming jobs for orders: file ingestion, data quality validation and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tillstar.functions.text import first_matching_name
from tillstar.operators.cleaning import blanks_to_null, parse_orders, cast_orders
from tillstar.operators.joins import flag_known
from tillstar.schema import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    RAW_COLUMNS,
    feed_schema,
    raw_schema,
)
from tillstar.session import run_concurrently
from tillstar.settings import CleaningSettings, Settings
from tillstar.sources.parquet import read_table
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.job import StreamJob, parquet_sink, foreach_batch_sink
from tillstar.streaming.outputs import BatchLog

_TYPED_ORDER_SCHEMA = (
    "order_id string, customer_id string, product_id string, quantity int, order_date date, "
    "unit_price_at_order double, line_total double, quantity_was_imputed boolean"
)


class OrderFileIngest(StreamJob):
    """Cleans records from order files as they land, quarantining those with a missing ID or a defect."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cleaning: CleaningSettings = CleaningSettings(),
    ):
        super().__init__(spark, folder)
        self.cleaning = cleaning
        self.accepted = BatchLog(
            spark, self.path("accepted"), f"file_path string, {_TYPED_ORDER_SCHEMA}"
        )
        self.quarantine = BatchLog(
            spark,
            self.path("quarantine"),
            f"file_path string, {raw_schema('orders')}, reason string",
        )

    def writers(self, records_df: DataFrame) -> dict[str, DataStreamWriter]:
        reason = when(col("order_id").isNull(), "missing_id").otherwise(col("defect"))
        return {
            "ingest": foreach_batch_sink(
                parse_orders(records_df, self.cleaning).withColumn("reason", reason),
                self.route,
            )
        }

    def route(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's valid records to the accepted table and the rest to the quarantine table."""
        is_valid = col("reason").isNull()
        run_concurrently(
            self.spark,
            lambda: self.accepted.append(
                cast_orders(batch_df.filter(is_valid), self.cleaning), batch_id
            ),
            lambda: self.quarantine.append(batch_df.filter(~is_valid), batch_id),
        )

    def read(self) -> DataFrame:
        """Return the accepted and rejected record counts and the accepted revenue for each file."""
        return (
            self.accepted.read()
            .select("file_path", "line_total")
            .unionByName(
                self.quarantine.read().select("file_path", "reason"),
                allowMissingColumns=True,
            )
            .groupBy("file_path")
            .agg(
                count_if(col("reason").isNull()).alias("accepted"),
                count("reason").alias("rejected"),
                F.sum("line_total").alias("revenue"),
            )
        )


def validate_orders(
    messages_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
    settings: Settings = Settings(),
) -> DataFrame:
    """Apply ``parse_orders`` and add ``status``: the first cleaning or quality rule a row fails, or ``accepted``."""
    quantity = coalesce("parsed_quantity", lit(settings.cleaning.default_quantity))
    status = first_matching_name(
        {
            "missing_id": col("order_id").isNull(),
            "bad_date": col("parsed_date").isNull(),
            "bad_number": col("malformed"),
            "unknown_customer": ~col("has_customer"),
            "unknown_product": ~col("has_product"),
            "quantity_range": ~quantity.between(*settings.thresholds.quantity_range),
            "line_total_range": ~(quantity * col("parsed_price")).between(
                *settings.thresholds.line_total_range
            ),
            "accepted": lit(True),
        }
    )
    return (
        parse_orders(messages_df, settings.cleaning)
        .transform(flag_known, customers_df, "customer_id", "has_customer")
        .transform(flag_known, products_df, "product_id", "has_product")
        .withColumn("status", status)
        .drop("has_customer", "has_product")
    )


class OrderValidation(StreamJob):
    """Routes each order message to the accepted table with typed values, or to quarantine with its raw values.

    Each micro-batch is validated against the warehouse's customer and product dimensions as of processing time.
    """

    def __init__(
        self, warehouse: Warehouse, folder: str, settings: Settings = Settings()
    ):
        super().__init__(warehouse.spark, folder)
        self.warehouse = warehouse
        self.settings = settings
        envelope_schema = (
            "feed_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz"
        )
        self.accepted = BatchLog(
            self.spark,
            self.path("accepted"),
            f"{envelope_schema}, {_TYPED_ORDER_SCHEMA}",
        )
        self.quarantine = BatchLog(
            self.spark,
            self.path("quarantine"),
            f"{feed_schema('orders')}, status string",
        )

    def writers(self, messages_df: DataFrame) -> dict[str, DataStreamWriter]:
        # Join the dimensions inside foreachBatch, where Spark can split skewed customer or product keys.
        return {"validate": foreach_batch_sink(messages_df, self.route)}

    def route(self, batch_df: DataFrame, batch_id: int) -> None:
        """Validate a micro-batch and append each message to the accepted or quarantine table.

        Messages absent from the persisted quarantine are accepted. A batch replayed after a crash therefore
        writes each message to exactly one output, even if the dimensions changed between attempts.
        """
        customers_df, products_df = (
            self.warehouse.table(spec).read() for spec in (DIM_CUSTOMERS, DIM_PRODUCTS)
        )
        validated_df = validate_orders(
            batch_df, customers_df, products_df, self.settings
        )
        self.quarantine.append(
            validated_df.filter(col("status") != "accepted"), batch_id
        )
        valid_df = batch_df.join(
            self.quarantine.read(batch_id, batch_id), "feed_id", "left_anti"
        )
        cleaning = self.settings.cleaning
        self.accepted.append(
            cast_orders(parse_orders(valid_df, cleaning), cleaning), batch_id
        )

    def read(self) -> DataFrame:
        """Return every message with its ``status`` and, if accepted, its ``line_total``."""
        accepted_df = self.accepted.read().select(
            "feed_id", "order_id", lit("accepted").alias("status"), "line_total"
        )
        return accepted_df.unionByName(
            self.quarantine.read().select("feed_id", "order_id", "status"),
            allowMissingColumns=True,
        )


class MessageDeduplicator(StreamJob):
    """Deduplicates order messages. Messages that differ in ``sent_at`` or any order column are distinct.

    The source may resend at any time, so there is no watermark and state is never evicted.
    """

    keeps_every_key = True

    def writers(self, messages_df: DataFrame) -> dict[str, DataStreamWriter]:
        deduplicated_df = blanks_to_null(
            messages_df.select("sent_at", *RAW_COLUMNS["orders"])
        ).dropDuplicates()
        return {"deduplicate": parquet_sink(deduplicated_df, self.path("messages"))}

    def read(self) -> DataFrame:
        """Return the deduplicated messages, unparsed."""
        return read_table(
            self.spark,
            self.path("messages"),
            f"sent_at timestamp_ntz, {raw_schema('orders')}",
        )
