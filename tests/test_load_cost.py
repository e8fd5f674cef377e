"""Tests that loads shuffle full rows only when they must be co-located. All rows are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tests import shop
from tests.compare import assert_rows
from tests.metrics import rows_moved
from tillstar.operators import sifting
from tillstar.operators.cleaning import clean_orders
from tillstar.operators.merge import upsert
from tillstar.plans.load import load_table
from tillstar.plans.reconciliation import reconcile
from tillstar.plans.undo import undo_load, write_journal
from tillstar.queries.inputs import new_monthly_warehouse, table
from tillstar.queries.warehouse import merge_fact_orders
from tillstar.schema import DIM_PRODUCTS, FACT_ORDERS, raw_schema
from tillstar.sources.scratch import materialize
from tillstar.sources.versioned import PartitionSpec
from tillstar.sources.warehouse import Warehouse

NOW = datetime(2025, 2, 1)


def orders(spark, start_id, stop_id, date_key_expr):
    df = spark.range(start_id, stop_id, numPartitions=2).selectExpr(
        "concat('O', id) AS order_id",
        "left(md5(string(id)), 20) AS customer_id",
        "left(md5(string(-id)), 20) AS product_id",
        f"{date_key_expr} AS date_key",
        "1 AS quantity",
        "sqrt(id) AS unit_price_at_order",
        "cbrt(id) AS line_total",
        "false AS quantity_was_imputed",
        f"TIMESTAMP_NTZ '{NOW}' AS loaded_at",
    )
    return materialize(df, "orders")


@pytest.fixture
def stocked(spark, folder, configure):
    """Return a warehouse, a staged batch touching all its monthly partitions, and the fact table's shuffle bytes."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    warehouse = Warehouse(spark, folder("warehouse"))
    with rows_moved(spark) as metrics:
        warehouse.table(FACT_ORDERS).replace(
            orders(spark, 0, 8000, "20240101 + id % 4 * 100"), PartitionSpec.by_month()
        )
    return (
        warehouse,
        orders(spark, 7900, 8200, "20240101 + id % 5 * 100"),
        metrics["shuffled_bytes"],
    )


def test_load_touching_all_partitions_does_not_shuffle_existing_rows(spark, stocked):
    warehouse, staged_df, full_shuffle_bytes = stocked
    expected_df = upsert(warehouse.table(FACT_ORDERS).read(), staged_df, FACT_ORDERS)
    with rows_moved(spark) as metrics:
        load_table(warehouse, FACT_ORDERS, staged_df, NOW)
    assert metrics["shuffled_bytes"] < full_shuffle_bytes / 2
    assert_rows(warehouse.table(FACT_ORDERS).read(), expected_df)


def test_new_orders_are_written_to_monthly_partitions_without_shuffle(spark, stocked):
    warehouse, _, full_shuffle_bytes = stocked
    with rows_moved(spark) as metrics:
        result = load_table(
            warehouse,
            FACT_ORDERS,
            orders(spark, 8000, 16_000, "20240501 + id % 2 * 100"),
            NOW,
        )
    assert (result.inserted, result.final_rows) == (8000, 16_000)
    assert warehouse.table(FACT_ORDERS).read([202406]).count() == 4000
    assert metrics["shuffled_bytes"] < full_shuffle_bytes / 2


def test_new_orders_are_written_only_once(spark, stocked):
    warehouse, _, _ = stocked
    staged_df = orders(spark, 8000, 16_000, "20240501 + id % 2 * 100")
    with rows_moved(spark) as metrics:
        load_table(warehouse, FACT_ORDERS, staged_df, NOW)
    assert metrics["written"] == 8000
    assert_rows(warehouse.table(FACT_ORDERS).read([202405, 202406]), staged_df)


def test_merging_extract_does_not_shuffle_orders_without_duplicates(
    spark, stocked, tmp_path
):
    warehouse, _, full_shuffle_bytes = stocked
    input_dir = shop.write({}, tmp_path)
    warehouse.table(FACT_ORDERS).read().write.parquet(
        f"{input_dir}/wh_orders.parquet", mode="overwrite"
    )
    incoming_df = orders(spark, 8000, 16_000, "0").union(orders(spark, 8000, 8100, "0"))
    string_exprs = (
        "'1' AS quantity",
        "'2024-05-01' AS order_date",
        "string(unit_price_at_order)",
    )
    raw_df = incoming_df.selectExpr(
        "order_id", "customer_id", "product_id", *string_exprs
    )
    raw_df.write.parquet(f"{input_dir}/raw_orders.parquet", mode="overwrite")
    with rows_moved(spark) as metrics:
        merged_df = merge_fact_orders(spark, input_dir)
    assert metrics["shuffled_bytes"] < full_shuffle_bytes * 3 / 4
    assert_rows(
        merged_df.select("order_id"), [(f"O{number}",) for number in range(16_000)]
    )


@pytest.mark.parametrize("hash_bits", [6, 38])
def test_hash_prefilter_does_not_change_deduplication_result(
    frame, many_tasks, monkeypatch, hash_bits
):
    monkeypatch.setattr(sifting, "_HASH_BITS", hash_bits)
    unique_rows = [
        (f"S{number}", "C", "", str(number), "2024-01-01", "2.5")
        for number in range(50)
    ]
    edge_case_rows = [
        (None, "C2", "P", "1", "2024-01-01", "1"),
        ("", "C1", "P", "1", "2024-01-01", "1"),
        ("O1", "C", "P", "1", "never", "1"),
        ("O1", "C", "P", None, "01/02/2024", "1"),
        ("O1", "C", "P", "3", "2024-01-03", "1"),
        ("O2", "C", "P", "two", "2024-01-01", "1"),
        ("O3", "C", "P", "", "2024-01-01", None),
    ]
    raw_df = frame(
        [*unique_rows, *edge_case_rows, unique_rows[0]], raw_schema("orders")
    )
    cleaned_df = clean_orders(raw_df, sift=True)
    assert (cleaned_df.count(), cleaned_df.dtypes) == (53, clean_orders(raw_df).dtypes)
    assert_rows(cleaned_df, clean_orders(raw_df))


def test_saturated_hash_prefilter_does_not_change_load_result(stocked, monkeypatch):
    warehouse, staged_df, _ = stocked
    monkeypatch.setattr(sifting, "_HASH_BITS", 6)
    expected_df = upsert(warehouse.table(FACT_ORDERS).read(), staged_df, FACT_ORDERS)
    assert load_table(warehouse, FACT_ORDERS, staged_df, NOW).inserted == 200
    assert_rows(warehouse.table(FACT_ORDERS).read(), expected_df)


def test_journal_and_rollback_do_not_shuffle_existing_rows(spark, stocked, folder):
    warehouse, staged_df, full_shuffle_bytes = stocked
    original_df = warehouse.table(FACT_ORDERS).read()
    with rows_moved(spark) as metrics:
        write_journal(
            warehouse, {FACT_ORDERS.name: staged_df}, folder("journal"), [FACT_ORDERS]
        )
        load_table(warehouse, FACT_ORDERS, staged_df, NOW)
        undo_load(warehouse, folder("journal"))
    assert metrics["shuffled_bytes"] < full_shuffle_bytes
    assert_rows(warehouse.table(FACT_ORDERS).read(), original_df)


def test_reload_does_not_shuffle_unmatched_existing_rows(spark, stocked):
    warehouse, _, full_shuffle_bytes = stocked
    with rows_moved(spark) as metrics:
        result = load_table(
            warehouse,
            FACT_ORDERS,
            orders(spark, 0, 300, "20240101 + id % 4 * 100"),
            NOW,
        )
    assert (result.inserted, result.updated, result.parts) == (0, 300, ())
    assert metrics["shuffled_bytes"] < full_shuffle_bytes / 2


def test_reload_reads_only_keys_from_unaffected_partitions(spark, stocked):
    warehouse, _, _ = stocked
    january_df = materialize(warehouse.table(FACT_ORDERS).read([202401]), "january")
    with rows_moved(spark) as metrics:
        result = load_table(warehouse, FACT_ORDERS, january_df, NOW)
    validation_reads = 2 * 2000
    key_comparison_reads = 2000 + 8000
    row_comparison_reads = 3 * 2000
    assert (
        metrics["read"]
        <= validation_reads + key_comparison_reads + row_comparison_reads
    )
    assert (result.inserted, result.updated, result.parts, result.final_rows) == (
        0,
        2000,
        (),
        8000,
    )


def test_load_does_not_reread_its_output(spark, frame, folder):
    staged_df = frame(
        [("A", "a", "x", 1.0, NOW), (None, "b", "x", 1.0, NOW)], DIM_PRODUCTS.schema
    )
    staged_df = materialize(staged_df.coalesce(1), "products")
    with rows_moved(spark) as metrics:
        result = load_table(
            Warehouse(spark, folder("warehouse")), DIM_PRODUCTS, staged_df, NOW
        )
    assert metrics["read"] <= 3 * 2
    assert (result.staged, result.refused, result.inserted, result.final_rows) == (
        2,
        1,
        1,
        1,
    )


def test_edge_case_rows_and_empty_batches_are_merged_with_exact_counts(
    spark, frame, folder
):
    def build_facts(*id_date_pairs):
        return frame(
            [
                (order_id, "C", "P", date_key, 1, 2.0, 2.0, False, NOW)
                for order_id, date_key in id_date_pairs
            ],
            FACT_ORDERS.schema,
        )

    warehouse = Warehouse(spark, folder("warehouse"))
    unchanged = [
        ("twice", 20240105),
        ("twice", 20240105),
        (None, 20240205),
        ("left alone", 20240305),
    ]
    warehouse.table(FACT_ORDERS).replace(
        build_facts(*unchanged, ("undated", None), ("negative", -5)),
        PartitionSpec.by_month(),
    )
    empty_result = load_table(warehouse, FACT_ORDERS, build_facts(), NOW)

    # The duplicate key in the target yields four join matches for four accepted rows, even though one is an insert.
    changed = [("undated", 20240405), ("negative", None), ("new", 20240505)]
    result = load_table(
        warehouse,
        FACT_ORDERS,
        build_facts(("twice", 20240105), (None, 20240205), *changed),
        NOW,
    )
    assert_rows(warehouse.table(FACT_ORDERS).read(), build_facts(*unchanged, *changed))
    assert (result.refused, result.inserted, result.updated, result.final_rows) == (
        1,
        1,
        3,
        7,
    )
    assert (empty_result.staged, empty_result.parts, empty_result.final_rows) == (
        0,
        (),
        6,
    )


def test_reconciliation_does_not_shuffle_unmatched_existing_rows(spark, stocked):
    warehouse, staged_df, full_shuffle_bytes = stocked
    with rows_moved(spark) as metrics:
        summary_rows = reconcile(
            warehouse.read(), {FACT_ORDERS.name: staged_df}, [FACT_ORDERS]
        ).collect()
    assert_rows(summary_rows, [(FACT_ORDERS.name, 300, 0, 200, 80, 20, False)])
    assert metrics["shuffled_bytes"] < full_shuffle_bytes / 2


def test_existing_facts_are_partitioned_by_month_without_shuffle(spark, small_shop):
    with rows_moved(spark) as metrics:
        fact_table = new_monthly_warehouse(spark, small_shop).table(FACT_ORDERS)
    assert metrics["shuffled"] == 0
    assert_rows(fact_table.read(), table(spark, small_shop, "wh_orders"))
    assert_rows(
        fact_table.read([202406]),
        fact_table.read().filter(col("date_key").between(20240600, 20240699)),
    )
