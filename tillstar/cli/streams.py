"""Commands that run streaming jobs on folders of incoming messages or raw CSV files."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillstar.cli.common import (
    ROOT,
    WAREHOUSE,
    Option,
    command,
    folder,
    open_warehouse,
    show,
)
from tillstar.schema import RAW_COLUMNS, feed_schema
from tillstar.settings import Settings
from tillstar.sources.drops import RawFileWatcher
from tillstar.streaming.ingest import (
    OrderFileIngest,
    OrderValidation,
    MessageDeduplicator,
)
from tillstar.streaming.job import StreamJob
from tillstar.streaming.matching import SignupMatcher
from tillstar.streaming.reports import DailyRevenue, QualityMonitor
from tillstar.streaming.sessions import OrderSessions
from tillstar.streaming.upsert import CustomerUpsert, FactUpsert, FeedUpsert

_ORDERS = folder("orders", "where order messages arrive as Parquet", required=True)
_CUSTOMERS = folder(
    "customers", "where customer messages arrive as Parquet", required=True
)
_JOB_OPTIONS = (
    folder("output", "the job's outputs and checkpoints", required=True),
    Option(
        "--every",
        metavar="INTERVAL",
        help='keep running, such as "1 minute"; else stop when caught up',
    ),
    Option(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="work off a backlog in batches of at most N files",
    ),
    Option(
        "--state-partitions",
        type=int,
        metavar="N",
        help="counts only at the job's first start",
    ),
)
_MERGE_INTERVAL = Option(
    "--fold-every",
    type=int,
    metavar="N",
    help="merge into the warehouse every N batches and at the end",
)


@command(ROOT, *_JOB_OPTIONS)
def stream_files(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Ingest and clean each raw order file once, as it arrives."""
    job = OrderFileIngest(spark, args.output, settings.cleaning)
    watcher = RawFileWatcher(
        spark,
        args.root,
        "orders",
        job.path("arrivals"),
        settings.streaming.files_per_batch,
    )
    _run(job, args, settings, watcher.records(RAW_COLUMNS["orders"]), look=watcher.look)


@command(_ORDERS, *WAREHOUSE, *_JOB_OPTIONS)
def stream_validate(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Validate order messages and quarantine the invalid ones."""
    _run_on_feeds(
        OrderValidation(open_warehouse(spark, args), args.output, settings),
        args,
        settings,
        "orders",
    )


@command(_ORDERS, *_JOB_OPTIONS)
def stream_drop_retries(
    spark: SparkSession, args: Namespace, settings: Settings
) -> None:
    """Deduplicate resent order messages."""
    _run_on_feeds(MessageDeduplicator(spark, args.output), args, settings, "orders")


@command(_ORDERS, *WAREHOUSE, *_JOB_OPTIONS, _MERGE_INTERVAL)
def stream_facts(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Upsert order messages into the warehouse's fact table."""
    warehouse = open_warehouse(spark, args, may_be_new=True)
    job = FactUpsert(
        warehouse, args.output, settings.cleaning, settings.streaming.fold_every
    )
    _run_on_feeds(job, args, settings, "orders")


@command(_CUSTOMERS, *WAREHOUSE, *_JOB_OPTIONS, _MERGE_INTERVAL)
def stream_customers(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Upsert sign-ups and account changes into the warehouse's customer dimension."""
    warehouse = open_warehouse(spark, args, may_be_new=True)
    job = CustomerUpsert(
        warehouse, args.output, settings.cleaning, settings.streaming.fold_every
    )
    _run_on_feeds(job, args, settings, "customers")


@command(_ORDERS, *WAREHOUSE, *_JOB_OPTIONS)
def stream_revenue(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Maintain running revenue totals per order date and category."""
    _run_on_feeds(
        DailyRevenue(open_warehouse(spark, args), args.output, settings.cleaning),
        args,
        settings,
        "orders",
    )


@command(_ORDERS, *_JOB_OPTIONS)
def stream_monitor(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Count late, undated, malformed and incomplete order messages per hour."""
    _run_on_feeds(
        QualityMonitor(spark, args.output, cleaning=settings.cleaning),
        args,
        settings,
        "orders",
    )


@command(_ORDERS, *_JOB_OPTIONS)
def stream_sessions(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Group each customer's order messages into shopping sessions."""
    _run_on_feeds(OrderSessions(spark, args.output), args, settings, "orders")


@command(_ORDERS, _CUSTOMERS, *WAREHOUSE, *_JOB_OPTIONS)
def stream_signups(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Match orders from unknown customers to their sign-up messages."""
    _run_on_feeds(
        SignupMatcher(open_warehouse(spark, args), args.output),
        args,
        settings,
        "orders",
        "customers",
    )


def _run_on_feeds(
    job: StreamJob, args: Namespace, settings: Settings, *datasets: str
) -> None:
    def read_feed(dataset: str) -> DataFrame:
        reader = job.spark.readStream.option(
            "maxFilesPerTrigger", settings.streaming.files_per_batch
        )
        return reader.schema(feed_schema(dataset)).parquet(getattr(args, dataset))

    _run(job, args, settings, *map(read_feed, datasets))


def _run(
    job: StreamJob,
    args: Namespace,
    settings: Settings,
    *streams: DataFrame,
    look: Callable[[], None] = lambda: None,
) -> None:
    if settings.streaming.state_partitions:
        job.spark.conf.set(
            "spark.sql.shuffle.partitions", settings.streaming.state_partitions
        )
    if args.every:
        job.keep_up(*streams, every=args.every, look=look)
    else:
        look()
        job.catch_up(*streams)
        if isinstance(job, FeedUpsert):
            job.fold()
        show(job.read())


COMMANDS = (
    stream_files,
    stream_validate,
    stream_drop_retries,
    stream_facts,
    stream_customers,
    stream_revenue,
    stream_monitor,
    stream_sessions,
    stream_signups,
)
