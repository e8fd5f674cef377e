"""Test that streaming results are independent of batch boundaries, restarts and batch replays."""

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import dayofmonth

from tests import shop
from tests.compare import assert_matches_sql, assert_rows
from tests.metrics import rows_moved
from tests.shop import read_raw_order_records
from tillstar.operators.cleaning import parse_orders
from tillstar.queries.inputs import new_warehouse, tables
from tillstar.queries.statements import list_sql_queries, statement
from tillstar.queries.streams import stream_file_ingest
from tillstar.schema import DIM_CUSTOMERS, DIM_PRODUCTS, feed_schema, raw_schema
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.ingest import OrderValidation, MessageDeduplicator
from tillstar.streaming.matching import SignupMatcher
from tillstar.streaming.replay import replay_feeds
from tillstar.streaming.reports import DailyRevenue, QualityMonitor
from tillstar.streaming.sessions import OrderSessions
from tillstar.streaming.upsert import CustomerUpsert, FactUpsert


@pytest.fixture
def jobs(spark, awkward_shop, folder):
    """Map each SQL statement name to its streaming job and input feeds on the edge-case dataset."""
    orders, signups = tables(spark, awkward_shop, "order_feed", "customer_feed")
    warehouse = new_warehouse(spark, awkward_shop)
    job_dir = folder("job")
    return {
        "stream_validate_orders": (OrderValidation(warehouse, job_dir), [orders]),
        "stream_drop_retries": (MessageDeduplicator(spark, job_dir), [orders]),
        "stream_upsert_facts": (FactUpsert(warehouse, job_dir), [orders]),
        "stream_upsert_customers": (CustomerUpsert(warehouse, job_dir), [signups]),
        "stream_daily_revenue": (DailyRevenue(warehouse, job_dir), [orders]),
        "stream_quality_monitor": (QualityMonitor(spark, job_dir), [orders]),
        "stream_order_sessions": (OrderSessions(spark, job_dir), [orders]),
        "stream_match_new_customers": (
            SignupMatcher(warehouse, job_dir),
            [orders, signups],
        ),
    }


def delete_last_commit(job):
    """Delete each checkpoint's last commit to simulate a crash after the batch's outputs were written."""
    for commits_dir in Path(job.folder).glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def replay_every_batch(job, monkeypatch):
    original_catch_up = job.catch_up

    def crash_and_recover(*streams):
        original_catch_up(*streams)
        delete_last_commit(job)
        original_catch_up(*streams)

    monkeypatch.setattr(job, "catch_up", crash_and_recover)


@pytest.mark.parametrize(
    "name", [name for name in list_sql_queries() if name.startswith("stream_")]
)
def test_results_are_unchanged_by_smaller_batches_and_replays(
    jobs, awkward_shop, folder, monkeypatch, name
):
    job, feeds = jobs[name]
    replay_every_batch(job, monkeypatch)
    assert_matches_sql(
        replay_feeds(job, feeds, folder("inbox"), waves=4),
        statement(name),
        awkward_shop,
    )


def test_multi_day_sessions_are_exact_with_bounded_state(spark, tmp_path, monkeypatch):
    def generate_messages(customer_id, days):
        for step in range(days * 48):
            sent_at = datetime(2025, 1, 1) + timedelta(minutes=30 * step)
            yield sent_at, sent_at + timedelta(
                hours=24 if step % 70 == 5 else 0
            ), f"O{step % 100}", customer_id

    messages = [*generate_messages("never pauses", 10), *generate_messages("stops", 6)]
    feed = [
        (feed_id, *message, None, None, None, None)
        for feed_id, message in enumerate(messages)
    ]
    input_dir = shop.write({"order_feed": feed}, tmp_path / "inputs")
    job = OrderSessions(spark, str(tmp_path / "job"))
    replay_every_batch(job, monkeypatch)
    sessions = replay_feeds(
        job, tables(spark, input_dir, "order_feed"), str(tmp_path / "inbox"), waves=4
    )

    assert_matches_sql(sessions, statement("stream_order_sessions"), input_dir)
    assert_rows(
        job.sessions.settled.read().select("customer_id", "messages", "order_count"),
        [("stops", 288, 100)],
    )
    assert job.recent.read(3).filter("NOT is_settled AND NOT is_archived").count() <= 50


@pytest.mark.parametrize("leader", [0, 1])
def test_signup_matching_tolerates_lag_in_either_feed(
    spark, jobs, awkward_shop, folder, leader
):
    job, feeds = jobs["stream_match_new_customers"]
    for is_first_batch in (True, False):
        for feed_index, feed in enumerate(feeds):
            before_cutoff = dayofmonth("received_at") < (
                13 if feed_index == leader else 10
            )
            feed.filter(before_cutoff == is_first_batch).write.parquet(
                folder(f"feed{feed_index}"), mode="append"
            )
        job.catch_up(
            *(
                spark.readStream.schema(feed.schema).parquet(folder(f"feed{n}"))
                for n, feed in enumerate(feeds)
            )
        )
    assert_matches_sql(
        job.read(), statement("stream_match_new_customers"), awkward_shop
    )


def test_late_message_merges_sessions_and_finalized_sessions_are_evicted(
    spark, frame, folder
):
    noon = datetime(2025, 1, 1, 12)

    def make_message(order_id, sent_minutes, received_hours):
        sent_at = noon + timedelta(minutes=sent_minutes)
        received_at = noon + timedelta(hours=received_hours)
        return 0, sent_at, received_at, order_id, "C1", None, None, None, None

    def run_batch(*messages):
        frame(messages, feed_schema("orders")).write.parquet(
            folder("inbox"), mode="append"
        )
        job = OrderSessions(spark, folder("job"))
        job.catch_up(
            spark.readStream.schema(feed_schema("orders")).parquet(folder("inbox"))
        )
        return job

    assert (
        run_batch(make_message("O1", 0, 0), make_message("O2", 60, 1)).read().count()
        == 2
    )
    merged_session = ("C1", noon, noon + timedelta(hours=1), 3, 2)
    assert_rows(run_batch(make_message("O1", 30, 24)).read(), [merged_session])

    job = run_batch(make_message("O3", 45, 48), make_message("O4", 48 * 60, 48))
    assert_rows(job.sessions.settled.read(), [merged_session])
    assert_rows(job.too_late.read().select("order_id"), [("O3",)])
    assert job.read().count() == 2


@pytest.mark.parametrize(
    ("name", "rows", "counts"),
    [
        (
            "stream_upsert_facts",
            statement("order_rows", "order_feed"),
            f"usable AND {statement('order_fits')}",
        ),
        (
            "stream_upsert_customers",
            statement("customer_rows", "customer_feed"),
            statement("customer_fits"),
        ),
    ],
    ids=["facts", "customers"],
)
def test_invalid_messages_are_quarantined(
    jobs, awkward_shop, folder, name, rows, counts
):
    job, feeds = jobs[name]
    replay_feeds(job, feeds, folder("inbox"))
    rejected_sql = f"SELECT feed_id FROM ({rows}) WHERE ({counts}) IS NOT TRUE"
    assert_matches_sql(
        job.read_quarantine().filter("reason <> ''").select("feed_id"),
        rejected_sql,
        awkward_shop,
    )


def test_validation_picks_up_new_customers_without_changing_replayed_results(
    jobs, frame, monkeypatch
):
    job, _ = jobs["stream_validate_orders"]
    noon = datetime(2025, 1, 1, 12)

    def make_order_batch(feed_id):
        return frame(
            [(feed_id, noon, noon, "O1", "newcomer", "P5", "2", "2025-01-01", "3")],
            feed_schema("orders"),
        )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(job.accepted, "append", Mock(side_effect=OSError("power cut")))
        job.route(make_order_batch(1), batch_id=0)
    job.warehouse.table(DIM_CUSTOMERS).replace(
        frame([("newcomer",)], DIM_CUSTOMERS.schema)
    )
    job.route(make_order_batch(1), batch_id=0)
    job.route(make_order_batch(2), batch_id=1)
    assert_rows(
        job.read(), [(1, "O1", "unknown_customer", None), (2, "O1", "accepted", 6.0)]
    )


def test_job_stops_all_queries_when_one_fails(spark, jobs, folder, monkeypatch):
    job, (feed,) = jobs["stream_upsert_customers"]
    feed.write.parquet(folder("inbox"))
    monkeypatch.setattr(job, "merge", Mock(side_effect=OSError("disk full")))
    with pytest.raises(StreamingQueryException, match="disk full"):
        job.keep_up(
            spark.readStream.schema(feed.schema).parquet(folder("inbox")),
            every="1 second",
        )
    assert not spark.streams.active


def deliver(job, frame, dataset, messages):
    """Append test messages to the job's input directory and process all available data."""
    frame(messages, feed_schema(dataset)).write.parquet(
        job.path("inbox"), mode="append"
    )
    job.catch_up(
        job.spark.readStream.schema(feed_schema(dataset)).parquet(job.path("inbox"))
    )


def test_revenue_includes_extreme_amounts_and_corrections_restore_exact_total(
    spark, frame, folder
):
    warehouse = Warehouse(spark, folder("warehouse"))
    noon = datetime(2025, 1, 1, 12)
    warehouse.table(DIM_PRODUCTS).replace(
        frame([("P", "rake", "Garden", 1.0, noon)], DIM_PRODUCTS.schema)
    )
    job = DailyRevenue(warehouse, folder("job"))
    feed_ids = count()

    def revenue_after(**prices):
        orders = [
            (next(feed_ids), noon, noon, o, "C", "P", "2", "2025-01-01", price)
            for o, price in prices.items()
        ]
        deliver(job, frame, "orders", orders)
        return tuple(job.read().select("order_count", "revenue").first())

    assert revenue_after(O1="0.05", O2="1e40", O3="3e20") == (3, 2e40)
    assert revenue_after(O2="1e308") == (3, float("inf"))
    assert revenue_after(O2="0.1", O3="0.0000005") == (3, 0.300001)


def test_daily_revenue_uses_native_state_operator(spark, jobs, frame, folder):
    (job, _), noon = jobs["stream_daily_revenue"], datetime(2025, 1, 1, 12)
    # Simulate a burst of corrections to a single order.
    corrections = [
        (n, noon, noon, "O1", "C", "P5", "1", "2025-01-01", str(n)) for n in range(5000)
    ]
    frame(corrections, feed_schema("orders")).write.parquet(folder("inbox"))
    (query,) = job.start(
        spark.readStream.schema(feed_schema("orders")).parquet(folder("inbox"))
    )
    query.awaitTermination()
    (state_operator,) = query.recentProgress[0].stateOperators
    assert (state_operator.operatorName, state_operator.numRowsTotal) == (
        "stateStoreSave",
        1,
    )
    assert_rows(job.read().select("order_count", "revenue"), [(1, 4999.0)])


@pytest.mark.parametrize(
    "name", ["stream_upsert_facts", "stream_upsert_customers", "stream_daily_revenue"]
)
def test_batch_io_does_not_grow_with_stored_data(spark, jobs, frame, configure, name):
    configure({"spark.sql.shuffle.partitions": "2"})
    (job, _), noon, io_per_batch = jobs[name], datetime(2025, 1, 1, 12), []
    dataset = "customers" if name.endswith("customers") else "orders"
    values = (
        ("a", "b", None, "NY", None)
        if dataset == "customers"
        else ("C", "P5", "1", "2025-01-01", "2")
    )
    for batch_id in range(10):
        messages = [
            (n, noon, noon, f"new{n}", *values)
            for n in range(100 * batch_id, 100 * batch_id + 100)
        ]
        with rows_moved(spark) as metrics:
            deliver(job, frame, dataset, messages)
        io_per_batch.append(metrics["read"] + metrics["written"])
    assert max(io_per_batch[2:]) <= io_per_batch[1] <= 600


def test_upserts_are_readable_immediately_and_reach_warehouse_on_compaction(
    spark, frame, folder
):
    warehouse = Warehouse(spark, folder("warehouse"))
    noon = datetime(2025, 1, 1, 12)
    job = CustomerUpsert(warehouse, folder("job"), fold_every=2)
    snapshots = []
    for feed_id, state in enumerate(["NY", "CA", "TX"]):
        deliver(
            job,
            frame,
            "customers",
            [(feed_id, noon, noon, "C", "a", "b", None, state, None)],
        )
        snapshots.append(
            [
                [row.state for row in df.collect()]
                for df in (job.read(), warehouse.read()["dim_customers"])
            ]
        )
    assert snapshots == [[["NY"], []], [["CA"], ["CA"]], [["TX"], ["CA"]]]


def test_each_file_is_ingested_once(spark, frame, any_shop):
    records_by_file = defaultdict(list)
    for record in parse_orders(
        frame(
            read_raw_order_records(any_shop),
            f"file_path string, {raw_schema('orders')}",
        )
    ).collect():
        records_by_file[record.file_path].append(record)
    expected = []
    for path, records in records_by_file.items():
        valid_records = [
            record
            for record in records
            if record.order_id is not None and record.defect is None
        ]
        totals = [
            (1 if r.quantity is None else r.parsed_quantity) * r.parsed_price
            for r in valid_records
            if r.parsed_price is not None
        ]
        expected.append(
            (
                path,
                len(valid_records),
                len(records) - len(valid_records),
                sum(totals) if totals else None,
            )
        )
    assert_rows(stream_file_ingest(spark, any_shop), expected)
