"""Tests for erasing the PII of closed accounts from stored tables. All names and emails are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows, get_file_mtimes
from tests.shop import read_rows
from tillstar.plans.erasure import (
    convert_to_erasable_table,
    erase_customers,
    create_erasable_table,
)
from tillstar.queries.warehouse import customer_erasure
from tillstar.sources.versioned import PartitionSpec, VersionedTable

CUSTOMER_SCHEMA = "customer_id string, first_name string, email string"
ACCOUNTS = [
    ("C1", "Ann", "ann@shop.example"),
    ("C2", "Bo", "ann@shop.example"),
    ("C3", "Cy", "none"),
    ("", "Di", None),
]
REJECTED_ROWS = [
    ("C1", "Ann", "old@shop.example"),
    (None, "Ann", "ann@shop.example"),
    (None, "Ed", "none"),
]
UNCOUNTED_ROWS = [(None, "Ann", "old@shop.example"), ("c1", "Ann", "Ann@shop.example")]
EXPECTED_AFTER_ERASURE = [
    [
        ("C1", None, None, True),
        (*ACCOUNTS[1], False),
        ("C3", None, None, True),
        (*ACCOUNTS[3], False),
    ],
    [("C1", None, None, True), (None, None, None, True), (*REJECTED_ROWS[2], False)],
    [(None, None, None, True), (*UNCOUNTED_ROWS[1], False)],
]


@pytest.fixture
def requests(frame):
    return frame(
        [("C1",), ("C1",), ("C3",), ("C9",), ("",), (None,)], "customer_id string"
    )


@pytest.fixture
def stored(frame, folder):
    tables = enumerate([ACCOUNTS, REJECTED_ROWS, UNCOUNTED_ROWS])
    return [
        create_erasable_table(frame(rows, CUSTOMER_SCHEMA), folder(f"tables/{index}"))
        for index, rows in tables
    ]


def read_parquet_rows(folder):
    return [
        row
        for path in Path(folder).rglob("*.parquet")
        for row in pq.read_table(path).to_pylist()
    ]


def test_erasure_purges_pii_from_disk_and_is_idempotent(requests, stored, folder):
    assert erase_customers(requests, stored[:1], stored[1:]) == []
    for index, expected in enumerate(EXPECTED_AFTER_ERASURE):
        assert_rows(
            (row.values() for row in read_parquet_rows(folder(f"tables/{index}"))),
            expected,
        )
    mtimes_before = get_file_mtimes(folder("tables"))
    erase_customers(requests, stored[:1], stored[1:])
    assert get_file_mtimes(folder("tables")) == mtimes_before


def test_retry_after_failure_erases_email_found_only_in_quarantine(
    requests, stored, monkeypatch
):
    def raise_disk_full(*_, **__):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(stored[2], "replace", raise_disk_full)
        erase_customers(requests, stored[:1], stored[1:])
    erase_customers(requests, stored[:1], stored[1:])
    for table, expected in zip(stored, EXPECTED_AFTER_ERASURE):
        assert_rows(table.read(), expected)


def test_files_from_previous_runs_are_reported_but_not_modified(
    spark, frame, folder, requests
):
    partition_spec = PartitionSpec.by_hash("customer_id", 4)
    VersionedTable(spark, folder("old/accounts"), CUSTOMER_SCHEMA).replace(
        frame(ACCOUNTS, CUSTOMER_SCHEMA), partition_spec, {"load": "first"}
    )
    frame(REJECTED_ROWS, CUSTOMER_SCHEMA).write.parquet(folder("old/refused"))
    mtimes_before = get_file_mtimes(folder("old"))

    accounts_table = VersionedTable(spark, folder("old/accounts"), CUSTOMER_SCHEMA)
    quarantine_table = convert_to_erasable_table(
        spark, folder("old/refused"), folder("erased")
    )
    stale_paths = erase_customers(requests, [accounts_table], [quarantine_table])
    assert {
        f"file:{folder(name)}" for name in ("old/accounts/v00000001", "old/refused")
    } <= set(stale_paths)
    assert mtimes_before.items() <= get_file_mtimes(folder("old")).items()
    assert (accounts_table.manifest().split, accounts_table.manifest().note) == (
        partition_spec,
        {"load": "first"},
    )
    for table, expected in zip(
        (accounts_table, quarantine_table), EXPECTED_AFTER_ERASURE
    ):
        assert_rows(table.read().drop("erased"), [row[:3] for row in expected])


def test_erasure_query_leaves_no_requested_pii_in_scratch_space(
    spark, small_shop, folder, configure
):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    spark.conf.set("spark.checkpoint.dir", folder("scratch"))
    try:
        result_count = customer_erasure(spark, small_shop).count()
    finally:
        spark.conf.unset("spark.checkpoint.dir")
    requested_ids = {
        row["customer_id"] for row in read_rows(small_shop, "erasure_requests")
    } - {None, ""}
    scratch_rows = read_parquet_rows(folder("scratch"))
    pii = [
        (row["first_name"], row["last_name"], row["email"])
        for row in scratch_rows
        if row["customer_id"] in requested_ids
    ]
    assert len(scratch_rows) == result_count and set(pii) == {(None, None, None)}
