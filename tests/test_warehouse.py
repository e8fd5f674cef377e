"""Tests for warehouse initialization, loading, recovery and repair, using synthetic data."""

from datetime import date, datetime
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, dayofmonth, expr, raise_error, when

from tests.compare import assert_rows, get_file_mtimes
from tests.shop import ORDER_HEADER
from tillstar.analytics.reports import build_standard_reports
from tillstar.operators.conform import ConformanceError
from tillstar.plans.backfill import Backfill
from tillstar.plans.deletions import mark_deletions
from tillstar.plans.load import (
    conform_zone,
    load_summary,
    load_table,
    load_warehouse,
    initialize_warehouse,
)
from tillstar.plans.merging import PartitionChange
from tillstar.plans.reconciliation import reconcile
from tillstar.plans.repair import repair_date_dimension, repair_orphans
from tillstar.plans.summaries import MonthlySales
from tillstar.plans.undo import UndoError, undo_load, write_journal
from tillstar.queries.inputs import (
    new_monthly_warehouse,
    create_processed_zone,
    new_warehouse,
    load_warehouse_star,
)
from tillstar.schema import (
    DIM_CUSTOMERS,
    DIM_DATE,
    DIM_PRODUCTS,
    FACT_ORDERS,
    STAR_TABLES,
)
from tillstar.sources.drops import write_raw_files
from tillstar.sources.processed import publish_tables
from tillstar.sources.versioned import (
    ConcurrentWriteError,
    PartitionSpec,
    VersionedTable,
)
from tillstar.sources.warehouse import Warehouse

EARLIER, NOW, LATER = (datetime(2025, month, 1) for month in (1, 2, 3))
PRODUCT_SCHEMA = (
    "product_id string, product_name string, category string, unit_price double"
)
LAYOUTS = [None, PartitionSpec.by_hash("product_id", 4)]


@pytest.fixture
def warehouse(spark, folder):
    return Warehouse(spark, folder("warehouse"))


@pytest.fixture
def facts(frame):
    """``facts(O1=date_key, ...)`` builds staged fact rows that differ only in order ID and date key."""
    return lambda **date_keys: frame(
        [
            (order_id, "C", "P", date_key, 1, 2.0, 2.0, False, EARLIER)
            for order_id, date_key in date_keys.items()
        ],
        FACT_ORDERS.schema,
    )


@pytest.fixture
def journalled_load(folder):
    """``journalled_load(warehouse, loaded_at, fact_orders=df, ...)`` loads tables and returns the journal path."""

    def run_load(warehouse, loaded_at, **staged_tables):
        journal_path = folder(f"journal-{loaded_at:%m}")
        specs = [spec for spec in STAR_TABLES if spec.name in staged_tables]
        write_journal(warehouse, staged_tables, journal_path, specs)
        for spec in specs:
            load_table(warehouse, spec, staged_tables[spec.name], loaded_at)
        return journal_path

    return run_load


@pytest.mark.parametrize("split", LAYOUTS)
def test_upsert_overwrites_with_nulls_and_preserves_loaded_at_and_unmatched_rows(
    warehouse, frame, split
):
    table = warehouse.table(DIM_PRODUCTS)
    table.replace(
        frame(
            [("A", "a", "x", 1.0, EARLIER), ("B", "b", "x", 2.0, EARLIER)],
            DIM_PRODUCTS.schema,
        ),
        split,
    )
    staged_df = frame([("B", None, None, None), ("C", "c", "y", 3.0)], PRODUCT_SCHEMA)
    expected_rows = [
        ("A", "a", "x", 1.0, EARLIER),
        ("B", None, None, None, EARLIER),
        ("C", "c", "y", 3.0, NOW),
    ]
    for loaded_at, expected_counts in ((NOW, (1, 1, 3)), (LATER, (0, 2, 3))):
        result = load_table(warehouse, DIM_PRODUCTS, staged_df, loaded_at)
        assert (result.inserted, result.updated, result.final_rows) == expected_counts
        assert_rows(table.read(), expected_rows)


def test_date_dimension_is_insert_only(warehouse, frame):
    def build_date_df(day_name):
        return frame(
            [(20240229, date(2024, 2, 29), 2024, 2, 29, 1, day_name)], DIM_DATE.schema
        )

    load_table(warehouse, DIM_DATE, build_date_df("Thu"), NOW)
    assert (
        load_table(warehouse, DIM_DATE, build_date_df("Thursday"), LATER).rows_affected
        == 0
    )
    assert_rows(warehouse.table(DIM_DATE).read(), build_date_df("Thu"))


def test_load_resolves_columns_by_name_and_quarantines_invalid_rows_intact(
    spark, warehouse, frame
):
    staged_df = frame(
        [
            ("1.5", "note", "A", "a", "x"),
            ("free", "note", "B", "b", "x" * 101),
            ("1", "note", None, "c", "x"),
        ],
        "unit_price string, extra string, product_id string, product_name string, category string",
    )
    result = load_table(warehouse, DIM_PRODUCTS, staged_df, NOW)
    assert_rows(warehouse.table(DIM_PRODUCTS).read(), [("A", "a", "x", 1.5, NOW)])
    assert_rows(
        spark.read.parquet(result.quarantine),
        [
            (
                "free",
                "note",
                "B",
                "b",
                "x" * 101,
                "category:too_long,unit_price:wrong_type",
            ),
            ("1", "note", None, "c", "x", "product_id:null_key"),
        ],
    )


def test_lossy_numeric_casts_are_quarantined_instead_of_truncated(
    spark, warehouse, facts
):
    quantity_expr = expr(
        "CASE order_id WHEN 'whole' THEN 2.0D WHEN 'broken' THEN 2.9D WHEN 'huge' THEN 1e12 END"
    )
    staged_df = facts(
        whole=20240105, broken=20240105, huge=20240105, missing=20240105
    ).withColumn("quantity", quantity_expr)
    result = load_table(warehouse, FACT_ORDERS, staged_df, NOW)
    assert_rows(
        warehouse.table(FACT_ORDERS).read().select("order_id", "quantity"),
        [("whole", 2), ("missing", None)],
    )
    quarantined_df = spark.read.parquet(result.quarantine).select(
        "quantity", "problems"
    )
    assert_rows(
        quarantined_df, [(2.9, "quantity:wrong_type"), (1e12, "quantity:wrong_type")]
    )


def test_load_fails_on_duplicate_source_key(warehouse, frame):
    with pytest.raises(ConformanceError, match="repeat a key"):
        load_table(
            warehouse,
            DIM_PRODUCTS,
            frame([("A", "a", "x", 1.0), ("A", "b", "x", 1.0)], PRODUCT_SCHEMA),
            NOW,
        )
    assert not warehouse.table(DIM_PRODUCTS).exists()


def test_load_fails_on_duplicate_order_before_merging_dimensions(
    warehouse, frame, facts, folder
):
    product_df = frame([("P", "a", "x", 1.0)], PRODUCT_SCHEMA)
    order_df = facts(O1=20240105)
    publish_tables(
        {"dim_products": product_df, "fact_orders": order_df.union(order_df)},
        folder("zone"),
    )
    with pytest.raises(ConformanceError, match="repeat a key"):
        load_warehouse(warehouse, folder("zone"), NOW, [DIM_PRODUCTS, FACT_ORDERS])
    assert not warehouse.table(DIM_PRODUCTS).exists()


def test_load_fails_on_missing_column(warehouse, frame):
    with pytest.raises(ConformanceError, match="has no column category"):
        load_table(
            warehouse,
            DIM_PRODUCTS,
            frame([("A", "a", "x", 1.0)], PRODUCT_SCHEMA).drop("category"),
            NOW,
        )


def test_conform_quarantines_invalid_rows_or_writes_nothing_in_strict_mode(
    spark, warehouse, frame, folder
):
    publish_tables(
        {
            "dim_products": frame(
                [("A", "a", "x", 1.0), ("B" * 21, "b", "x", 1.0)], PRODUCT_SCHEMA
            )
        },
        folder("zone"),
    )
    with pytest.raises(ConformanceError, match="product_id: too_long"):
        conform_zone(spark, folder("zone"), folder("out"), [DIM_PRODUCTS], strict=True)
    with pytest.raises(ConformanceError, match="product_id: too_long"):
        load_warehouse(warehouse, folder("zone"), NOW, [DIM_PRODUCTS], strict=True)
    assert not get_file_mtimes(folder("out")) and not get_file_mtimes(
        folder("warehouse")
    )

    conform_zone(spark, folder("zone"), folder("out"), [DIM_PRODUCTS])
    assert_rows(
        spark.read.parquet(folder("out/conformed/dim_products")), [("A", "a", "x", 1.0)]
    )
    assert_rows(
        spark.read.parquet(folder("out/quarantine/dim_products")).select("product_id"),
        [("B" * 21,)],
    )


@pytest.mark.parametrize("split", LAYOUTS)
def test_previous_version_stays_readable_after_failed_write(spark, folder, split):
    table = VersionedTable(spark, folder("table"), "product_id string")
    table.replace(spark.range(2).toDF("product_id"), split)
    failing_df = spark.range(100).select(
        when(col("id") == 99, raise_error("disk full"))
        .otherwise("new")
        .alias("product_id")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df, split)
    assert_rows(table.read(), [("0",), ("1",)])
    assert table.unused_versions() == []

    table.replace(table.read().filter("product_id = '1'"), split)
    assert_rows(table.read(), [("1",)])
    assert table.unused_versions()[0].endswith("v00000001")


def test_upsert_rewrites_only_changed_partitions_and_moves_orders_between_months(
    warehouse, facts
):
    table = warehouse.table(FACT_ORDERS)
    table.replace(facts(O1=20240105, O2=20240205), PartitionSpec.by_month())
    january_files = table.read([202401]).inputFiles()

    staged_df = facts(O1=20240105, O2=20240305, O3=20240306)
    result = load_table(warehouse, FACT_ORDERS, staged_df, NOW)
    assert result.parts == (
        PartitionChange(202402, 0, 0, 0, 1),
        PartitionChange(202403, 1, 0, 1, 0),
    )
    assert table.read([202401]).inputFiles() == january_files
    assert sorted(table.manifest().folders) == ["202401", "202403"]
    assert_rows(
        table.read().select("order_id", "date_key", "loaded_at"),
        [("O1", 20240105, EARLIER), ("O2", 20240305, EARLIER), ("O3", 20240306, NOW)],
    )

    files_before_reload = sorted(table.read().inputFiles())
    assert load_table(warehouse, FACT_ORDERS, staged_df, LATER).parts == ()
    assert sorted(table.read().inputFiles()) == files_before_reload


def test_restart_completes_load_after_fact_write_failure(
    spark, small_shop, monkeypatch
):
    zone = create_processed_zone(spark, small_shop)
    baseline = new_warehouse(spark, small_shop)
    interrupted = new_monthly_warehouse(spark, small_shop)
    load_warehouse(baseline, zone, NOW)

    original_publish = VersionedTable._publish

    def fail_on_fact_publish(table, *args):
        if table.folder.endswith(FACT_ORDERS.name):
            raise OSError("power cut")
        original_publish(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(VersionedTable, "_publish", fail_on_fact_publish)
        load_warehouse(interrupted, zone, NOW)
    assert_rows(
        interrupted.table(FACT_ORDERS).read(),
        load_warehouse_star(spark, small_shop)[FACT_ORDERS.name],
    )
    assert_rows(
        interrupted.table(DIM_CUSTOMERS).read(), baseline.table(DIM_CUSTOMERS).read()
    )

    restarted = Warehouse(spark, interrupted.folder)
    summary_df = load_summary(spark, load_warehouse(restarted, zone, NOW))
    assert_rows(summary_df.select("position", "table_name"), [(4, FACT_ORDERS.name)])
    for spec in STAR_TABLES:
        assert_rows(restarted.table(spec).read(), baseline.table(spec).read())


@pytest.mark.parametrize("splits", [{}, {FACT_ORDERS.name: None}])
def test_catalog_reflects_each_load_and_reinitialization_preserves_data(
    spark, folder, facts, splits
):
    namespace = f"shop_{len(splits)}"
    warehouse = Warehouse(spark, folder("the shop's warehouse"), namespace)
    existing_tables = {FACT_ORDERS.name: facts(O1=20240105, O2=20240205)}
    initialize_warehouse(warehouse, existing_tables, splits)
    assert spark.table(f"{namespace}.fact_orders").count() == 2
    assert spark.table(f"{namespace}.dim_date").count() == 0

    publish_tables({FACT_ORDERS.name: facts(O2=20240305, O3=20240106)}, folder("zone"))
    load_warehouse(warehouse, folder("zone"), NOW, [FACT_ORDERS])
    initialize_warehouse(warehouse, existing_tables, splits)
    actual_df = spark.sql(f"SELECT order_id, date_key FROM {namespace}.fact_orders")
    assert_rows(actual_df, [("O1", 20240105), ("O2", 20240305), ("O3", 20240106)])


def test_orphan_repair_adds_placeholders_idempotently_and_preserves_existing_rows(
    spark, awkward_shop
):
    warehouse = new_warehouse(spark, awkward_shop)
    original_rows = warehouse.table(DIM_CUSTOMERS).read().collect()
    missing_keys = (
        repair_orphans(warehouse).filter("table_name = 'dim_customers'").collect()
    )
    assert missing_keys and repair_orphans(warehouse).isEmpty()
    placeholders = [
        (row.missing_id, None, None, None, None, None, False, row.first_loaded_at)
        for row in missing_keys
    ]
    assert_rows(warehouse.table(DIM_CUSTOMERS).read(), original_rows + placeholders)


def test_date_repair_adds_missing_dates_idempotently_and_only_reports_invalid_keys(
    warehouse, facts
):
    warehouse.table(FACT_ORDERS).replace(facts(O1=20240229, O2=20240229, O3=20230229))
    invalid_key_row = (20230229, None, 1, 2.0, EARLIER)
    assert_rows(
        repair_date_dimension(warehouse),
        [(20240229, date(2024, 2, 29), 2, 4.0, EARLIER), invalid_key_row],
    )
    assert_rows(repair_date_dimension(warehouse), [invalid_key_row])
    assert_rows(
        warehouse.table(DIM_DATE).read(),
        [(20240229, date(2024, 2, 29), 2024, 2, 29, 1, "Thursday")],
    )


@pytest.mark.parametrize("split", [None, PartitionSpec.by_month()])
def test_loads_are_undone_in_reverse_order_and_can_be_reapplied(
    warehouse, facts, journalled_load, split
):
    table = warehouse.table(FACT_ORDERS)
    original_df = facts(O1=20240105)
    table.replace(original_df, split)
    first_journal = journalled_load(
        warehouse, NOW, fact_orders=facts(O1=20240205, O2=20240305)
    )
    after_first_load_df = table.read()
    second_journal = journalled_load(
        warehouse, LATER, fact_orders=facts(O2=20240405, O3=20240305)
    )

    with pytest.raises(UndoError, match="written since"):
        undo_load(warehouse, first_journal)
    assert undo_load(warehouse, second_journal) == [FACT_ORDERS.name]
    assert undo_load(warehouse, second_journal) == []
    assert_rows(table.read(), after_first_load_df)
    undo_load(warehouse, first_journal)
    assert_rows(table.read(), original_df)

    load_table(warehouse, FACT_ORDERS, facts(O1=20240205, O2=20240305), NOW)
    assert_rows(table.read(), after_first_load_df)


def test_undo_of_initial_load_leaves_empty_table(spark, folder, facts, journalled_load):
    warehouse = Warehouse(spark, folder("warehouse"), namespace="undone_shop")
    undo_load(
        warehouse, journalled_load(warehouse, NOW, fact_orders=facts(O1=20240105))
    )
    assert spark.table("undone_shop.fact_orders").isEmpty()


def test_undo_preserves_later_changes_to_other_rows(warehouse, facts, journalled_load):
    journal_path = journalled_load(warehouse, NOW, fact_orders=facts(O1=20240105))
    load_table(warehouse, FACT_ORDERS, facts(O2=20240106), LATER)
    undo_load(warehouse, journal_path)
    assert_rows(warehouse.table(FACT_ORDERS).read().select("order_id"), [("O2",)])


def test_undo_changes_no_tables_on_conflict_or_missing_journal(
    warehouse, frame, facts, journalled_load, folder
):
    product_df = frame([("A", "a", "x", 1.0)], PRODUCT_SCHEMA)
    journal_path = journalled_load(
        warehouse, NOW, dim_products=product_df, fact_orders=facts(O1=20240105)
    )
    load_table(
        warehouse, DIM_PRODUCTS, frame([("A", "b", "x", 1.0)], PRODUCT_SCHEMA), LATER
    )
    for path, expected_error in (
        (journal_path, "written since"),
        (folder("elsewhere"), "no complete journal"),
    ):
        with pytest.raises(UndoError, match=expected_error):
            undo_load(warehouse, path)
    assert (
        warehouse.table(FACT_ORDERS).read().count()
        == warehouse.table(DIM_PRODUCTS).read().count()
        == 1
    )


@pytest.mark.parametrize("split", [None, PartitionSpec.by_month()])
def test_load_fails_on_concurrent_write_without_data_loss(
    warehouse, facts, monkeypatch, split
):
    table = warehouse.table(FACT_ORDERS)
    original_write = VersionedTable._write
    table.replace(facts(O1=20240105), split)

    def write_with_concurrent_load(*args):
        monkeypatch.undo()
        write_result = original_write(*args)
        load_table(warehouse, FACT_ORDERS, facts(O3=20240305), LATER)
        return write_result

    monkeypatch.setattr(VersionedTable, "_write", write_with_concurrent_load)
    with pytest.raises(ConcurrentWriteError):
        load_table(warehouse, FACT_ORDERS, facts(O2=20240205), NOW)
    load_table(warehouse, FACT_ORDERS, facts(O2=20240205), NOW)
    assert_rows(table.read().select("order_id"), [("O1",), ("O2",), ("O3",)])


def test_reconcile_detects_missing_and_mismatched_rows(facts):
    stored_df = facts(same=1, altered=1, older=1)
    staged_df = facts(same=1, altered=2, lost=1, **{"x" * 21: 1})
    reconciliation_df = reconcile(
        {FACT_ORDERS.name: stored_df}, {FACT_ORDERS.name: staged_df}, [FACT_ORDERS]
    )
    assert_rows(reconciliation_df, [(FACT_ORDERS.name, 4, 1, 1, 1, 1, False)])


def test_monthly_sales_refreshes_incrementally_and_matches_full_report(
    warehouse, frame, facts, journalled_load
):
    def refresh_and_verify():
        sales = MonthlySales(warehouse)
        refreshed_months = sales.update()
        assert_rows(
            sales.report(),
            build_standard_reports(warehouse.read())["monthly_revenue_by_category"],
        )
        return refreshed_months

    warehouse.table(FACT_ORDERS).replace(
        facts(O1=20240105, O2=20240205), PartitionSpec.by_month()
    )
    load_table(
        warehouse,
        DIM_PRODUCTS,
        frame([("P", "rake", "Garden", 2.0)], PRODUCT_SCHEMA),
        EARLIER,
    )
    repair_date_dimension(warehouse)
    assert refresh_and_verify() == [202401, 202402]

    load_table(
        warehouse,
        DIM_PRODUCTS,
        frame([("P", "rake", "Tools", 2.0)], PRODUCT_SCHEMA),
        NOW,
    )
    assert refresh_and_verify() == []
    journal_path = journalled_load(warehouse, LATER, fact_orders=facts(O2=20240305))
    assert refresh_and_verify() == [202402, 202403]
    repair_date_dimension(warehouse)
    assert refresh_and_verify() == [202403]
    assert_rows(
        MonthlySales(warehouse).report(),
        [(2024, 1, "Tools", 2.0, 1), (2024, 3, "Tools", 2.0, 1)],
    )
    undo_load(warehouse, journal_path)
    assert refresh_and_verify() == [202402, 202403]


def test_soft_delete_keeps_original_timestamp_and_clears_when_key_reappears(
    warehouse, frame
):
    load_table(
        warehouse,
        DIM_PRODUCTS,
        frame([(key, "a", "x", 1.0) for key in "ABC"], PRODUCT_SCHEMA),
        EARLIER,
    )

    def apply_soft_deletes(source_keys, loaded_at):
        source_df = frame(
            [(key, key) for key in source_keys], "customer_id string, product_id string"
        )
        return mark_deletions(
            warehouse, {"customers": source_df, "products": source_df}, loaded_at
        ).drop("table_name")

    assert_rows(apply_soft_deletes(["C", None], NOW), [("A", NOW), ("B", NOW)])
    assert_rows(apply_soft_deletes(["B", "B"], LATER), [("A", NOW), ("C", LATER)])
    assert warehouse.table(DIM_PRODUCTS).read().count() == 3


@pytest.mark.parametrize("first_stop", [date(2025, 1, 1), date(2025, 1, 4)])
def test_backfill_defers_orphan_orders_and_can_resume(
    warehouse, frame, folder, monkeypatch, first_stop
):
    def build_orders_csv(*lines):
        return "\n".join([ORDER_HEADER, *(f"{line},2025-01-01,10" for line in lines)])

    raw_files = [
        (1, "customers", "customer_id\nC1"),
        (1, "products", "product_id\nP"),
        (
            1,
            "orders",
            build_orders_csv(
                "O1,C1,P,1", "O2,C2,P,2", "O3,C2,P,3", "O4,,P,4", ",C1,P,5"
            ),
        ),
        (2, "orders", build_orders_csv("O3,C2,P,30", "O1,C1,P,6")),
        (4, "customers", "customer_id\nC2\nC1"),
    ]
    arrivals_df = frame(
        [
            (f"raw/{dataset}/{day}.csv", datetime(2025, 1, day, 23), body)
            for day, dataset, body in raw_files
        ],
        "file_path string, landed_at timestamp_ntz, body string",
    )
    write_raw_files(arrivals_df, folder("root"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(warehouse, "register", Mock(side_effect=OSError("power cut")))
        Backfill(warehouse).run(folder("root"), first_stop, arrivals_df)
    for _ in range(2):
        Backfill(warehouse).run(folder("root"), arrivals=arrivals_df)

    log_df = (
        Backfill(warehouse).log().withColumn("landed_date", dayofmonth("landed_date"))
    )
    assert log_df.count() == 12
    assert_rows(
        log_df.filter("table_name = 'fact_orders'").drop("table_name"),
        [
            (1, 5, 1, 1, 0, 1, 3, 10.0),
            (2, 2, 0, 0, 1, 1, 3, 60.0),
            (4, 0, 0, 2, 0, 3, 1, 380.0),
        ],
    )
    first_loaded_at = datetime(2025, 1, 2, 2)
    last_loaded_at = datetime(2025, 1, 5, 2)
    stored_df = (
        warehouse.table(FACT_ORDERS).read().select("order_id", "quantity", "loaded_at")
    )
    assert_rows(
        stored_df,
        [
            ("O1", 6, first_loaded_at),
            ("O2", 2, last_loaded_at),
            ("O3", 30, last_loaded_at),
        ],
    )
