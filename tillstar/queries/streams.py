"""Queries that replay recorded input through the streaming jobs, restarting them from checkpoints mid-replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.queries.inputs import new_monthly_warehouse, new_warehouse, table, tables
from tillstar.sources.scratch import new_scratch_path
from tillstar.streaming.ingest import (
    OrderFileIngest,
    OrderValidation,
    MessageDeduplicator,
)
from tillstar.streaming.job import StreamJob
from tillstar.streaming.matching import SignupMatcher
from tillstar.streaming.replay import replay_raw_files, replay_feeds
from tillstar.streaming.reports import DailyRevenue, QualityMonitor
from tillstar.streaming.sessions import OrderSessions
from tillstar.streaming.upsert import CustomerUpsert, FactUpsert, FeedUpsert


def stream_file_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest each order file once on arrival and count its accepted and rejected records."""
    job = OrderFileIngest(spark, new_scratch_path(spark, "file-ingest"))
    return replay_raw_files(
        job,
        table(spark, sf_dir, "landing_files"),
        "orders",
        new_scratch_path(spark, "landing"),
    )


def stream_validate_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accept or quarantine each order message and return its status."""
    job = OrderValidation(
        new_warehouse(spark, sf_dir), new_scratch_path(spark, "validation")
    )
    return _replay(job, sf_dir, "order_feed")


def stream_drop_retries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the messages in the order feed."""
    return _replay(
        MessageDeduplicator(spark, new_scratch_path(spark, "retry-filter")),
        sf_dir,
        "order_feed",
    )


def stream_upsert_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the order feed into the month-partitioned fact table in micro-batches and return the table."""
    warehouse = new_monthly_warehouse(spark, sf_dir)
    return _replay_and_compact(
        FactUpsert(warehouse, new_scratch_path(spark, "fact-upsert")),
        sf_dir,
        "order_feed",
    )


def stream_upsert_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the customer feed into the customer dimension in micro-batches and return the table."""
    job = CustomerUpsert(
        new_warehouse(spark, sf_dir), new_scratch_path(spark, "customer-upsert")
    )
    return _replay_and_compact(job, sf_dir, "customer_feed")


def stream_daily_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate streaming revenue by order date and category, using the latest version of each order."""
    job = DailyRevenue(
        new_warehouse(spark, sf_dir), new_scratch_path(spark, "daily-revenue")
    )
    return _replay(job, sf_dir, "order_feed")


def stream_quality_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count late, undated, malformed and incomplete order messages per hour."""
    return _replay(
        QualityMonitor(spark, new_scratch_path(spark, "monitor")), sf_dir, "order_feed"
    )


def stream_order_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize the order feed by customer."""
    return _replay(
        OrderSessions(spark, new_scratch_path(spark, "sessions")), sf_dir, "order_feed"
    )


def stream_match_new_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join orders from customers not in the warehouse to signup messages that arrived in time."""
    job = SignupMatcher(
        new_warehouse(spark, sf_dir), new_scratch_path(spark, "signup-matches")
    )
    return _replay(job, sf_dir, "order_feed", "customer_feed")


def _replay(job: StreamJob, sf_dir: str, *feed_names: str) -> DataFrame:
    return replay_feeds(
        job,
        tables(job.spark, sf_dir, *feed_names),
        new_scratch_path(job.spark, "inbox"),
    )


def _replay_and_compact(job: FeedUpsert, sf_dir: str, feed_name: str) -> DataFrame:
    _replay(job, sf_dir, feed_name)
    job.fold()
    return job.read()
