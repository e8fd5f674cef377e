"""Test the quality gate between the raw and processed zones using synthetic extracts."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from tests.compare import assert_rows, get_file_mtimes
from tests.shop import VALID_ORDER, OVERSIZED_ORDER, write_raw_zone
from tillstar.operators.quality import QualityError, QualityReport
from tillstar.operators.star import kept_star
from tillstar.plans.intake import validate_and_publish_daily, split_orders
from tillstar.plans.refresh import attempt_refresh, audited_refresh, refresh
from tillstar.plans.reporting import run_pipeline
from tillstar.queries.cleaning import build_fact_orders
from tillstar.queries.inputs import LOAD_TIME, load_extracts, table
from tillstar.schema import FACT_ORDERS, STAR_TABLES, feed_schema
from tillstar.settings import Settings, QualityThresholds
from tillstar.sources import files
from tillstar.sources.processed import IncompleteZoneError, publish_tables, read_staged
from tillstar.sources.warehouse import Warehouse


def test_rerun_overwrites_processed_zone(spark, folder):
    refresh(
        spark,
        write_raw_zone(folder("raw"), VALID_ORDER, "O2,C1,P1,,01/02/2024,4"),
        folder("zone"),
    )
    result = refresh(
        spark, write_raw_zone(folder("raw"), VALID_ORDER, VALID_ORDER), folder("zone")
    )
    assert result.built_rows == {spec.name: 1 for spec in STAR_TABLES}
    assert_rows(
        spark.read.parquet(folder("zone/fact_orders")),
        [("O1", "C1", "P1", 20240229, 2, 4.5, 9.0, False)],
    )


def test_failed_validation_writes_nothing_and_preserves_previous_output(spark, folder):
    invalid_raw_dir = write_raw_zone(
        folder("bad"), OVERSIZED_ORDER, "O3,C9,P1,1,2024-01-01,1"
    )
    with pytest.raises(
        QualityError, match="fact_orders_to_dim_customers_referential_integrity"
    ):
        refresh(spark, invalid_raw_dir, folder("zone"))
    assert not Path(folder("zone")).exists()

    refresh(spark, write_raw_zone(folder("good"), VALID_ORDER), folder("zone"))
    mtimes = get_file_mtimes(folder("zone"))
    with pytest.raises(QualityError):
        refresh(spark, invalid_raw_dir, folder("zone"))
    assert get_file_mtimes(folder("zone")) == mtimes


def test_star_tables_are_cached_before_quality_checks(spark, folder, monkeypatch):
    def get_fully_cached_rdd_ids():
        rdd_infos = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {
            info.id()
            for info in rdd_infos
            if info.numCachedPartitions() == info.numPartitions()
        }

    initial_rdd_ids = get_fully_cached_rdd_ids()
    new_rdd_ids = []
    original_of = QualityReport.of

    def spy_report_of(tables, checks):
        new_rdd_ids.extend(get_fully_cached_rdd_ids() - initial_rdd_ids)
        return original_of(tables, checks)

    monkeypatch.setattr(QualityReport, "of", spy_report_of)
    refresh(spark, write_raw_zone(folder("raw"), VALID_ORDER), folder("zone"))
    assert len(new_rdd_ids) == len(STAR_TABLES)


@pytest.mark.parametrize(
    ("orders", "days", "facts"),
    [
        ([], 0, 0),
        (
            [
                VALID_ORDER,
                VALID_ORDER,
                ",,P1,1,2024-01-01,1",
                ",,P1,2,2024-01-01,1",
                "O3,C1,P1,1,never,1",
            ],
            2,
            2,
        ),
    ],
)
def test_reports_row_counts_for_empty_and_malformed_extracts(
    spark, folder, orders, days, facts
):
    result = attempt_refresh(
        spark, write_raw_zone(folder("raw"), *orders), folder("zone")
    )
    assert list(result.built_rows.items()) == [
        (spec.name, count) for spec, count in zip(STAR_TABLES, (1, 1, days, facts))
    ]


def test_quality_thresholds_are_configurable(spark, folder):
    relaxed_settings = Settings(thresholds=QualityThresholds(quantity_range=(1, 500)))
    assert refresh(
        spark,
        write_raw_zone(folder("raw"), OVERSIZED_ORDER),
        folder("zone"),
        relaxed_settings,
    ).published


def test_failed_table_write_preserves_all_published_tables(spark, folder):
    names = [spec.name for spec in STAR_TABLES]
    publish_tables(dict.fromkeys(names, spark.range(1)), folder("zone"))
    mtimes = get_file_mtimes(folder("zone"))
    failing_df = spark.range(1).select(raise_error("disk full").cast("int"))
    with pytest.raises(Exception, match="disk full"):
        publish_tables(
            {**dict.fromkeys(names, spark.range(5)), names[-1]: failing_df.toDF("id")},
            folder("zone"),
        )
    assert get_file_mtimes(folder("zone")) == mtimes
    assert [spark.read.parquet(folder(f"zone/{name}")).count() for name in names] == [
        1,
        1,
        1,
        1,
    ]


@pytest.mark.parametrize("failure", [OSError, KeyboardInterrupt])
def test_failed_swap_rolls_back_and_interrupted_swap_blocks_readers(
    spark, folder, monkeypatch, failure
):
    zone, original_move = folder("zone"), files.move
    publish_tables({"a": spark.range(1), "b": spark.range(1)}, zone)

    def fail_on_last_table(session, source, target):
        if "_staging" in source and source.endswith("/b"):
            raise failure
        original_move(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(failure):
        patch.setattr(files, "move", fail_on_last_table)
        publish_tables({"a": spark.range(2), "b": spark.range(2)}, zone)
    if failure is OSError:
        assert [read_staged(spark, zone, name).count() for name in "ab"] == [1, 1]
    else:
        with pytest.raises(IncompleteZoneError):
            read_staged(spark, zone, "a")
    publish_tables({"a": spark.range(3), "b": spark.range(3)}, zone)
    assert [read_staged(spark, zone, name).count() for name in "ab"] == [3, 3]


def test_rows_recomputed_after_executor_loss_match_validated_rows(
    spark, awkward_shop, folder
):
    extracts = {
        dataset: df.repartition(5)
        for dataset, df in load_extracts(spark, awkward_shop).items()
    }
    jsc = spark.sparkContext._jsc
    with kept_star(extracts) as star:
        expected = {name: df.collect() for name, df in star.items()}

        # Simulate losing the only executor by removing its shuffle outputs and cached blocks.
        spark_env = jsc.sc().env()
        cached_rdd_ids = list(jsc.getPersistentRDDs())
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in cached_rdd_ids:
            spark_env.blockManager().master().removeRdd(rdd_id, True)

        published = publish_tables(star, folder("zone"))
    assert len(cached_rdd_ids) >= len(star)
    for name, df in published.items():
        assert_rows(df, expected[name])


def test_audit_lists_written_data_files(spark, folder):
    audit = audited_refresh(
        spark, write_raw_zone(folder("raw"), VALID_ORDER), folder("zone")
    )
    zone = Path(folder("zone"))
    on_disk = [
        (path.parent.name, str(path.relative_to(zone)), path.stat().st_size)
        for path in zone.glob("*/part-*")
    ]
    assert len(on_disk) >= len(STAR_TABLES)
    assert_rows(audit.written_files.select("table_name", "file_path", "size"), on_disk)


def test_failed_refresh_does_not_load_stale_processed_data(spark, folder):
    refresh(spark, write_raw_zone(folder("good"), VALID_ORDER), folder("zone"))
    warehouse = Warehouse(spark, folder("warehouse"))
    run = run_pipeline(
        write_raw_zone(folder("bad"), OVERSIZED_ORDER),
        folder("zone"),
        warehouse,
        folder("reports"),
        LOAD_TIME,
    )
    assert run.refresh.report.first_failure.check_name == "fact_orders_quantity_range"
    assert not run.loads and not warehouse.table(FACT_ORDERS).exists()
    assert sorted(path.name for path in Path(folder("reports")).iterdir()) == sorted(
        run.reports
    )
    assert_rows(run.reports["imputation_rate"], [(0, None, None)])


def test_split_orders_writes_facts_and_partitions_quarantine_by_reason(
    spark, awkward_shop, folder
):
    facts, _ = split_orders(table(spark, awkward_shop, "raw_orders"), folder("out"))
    assert_rows(facts, build_fact_orders(spark, awkward_shop))
    reasons = {
        path.name.removeprefix("reason=")
        for path in Path(folder("out/quarantine")).glob("reason=*")
    }
    assert reasons == {
        "missing_date",
        "bad_date",
        "bad_quantity",
        "bad_price",
        "duplicate",
    }


def test_daily_batch_moves_between_facts_and_quarantine_on_revalidation(
    spark, frame, folder
):
    def make_message(feed_id, day, customer_id, order_date="2025-01-01"):
        received_at = datetime(2025, 1, day, 12)
        return (
            feed_id,
            received_at,
            received_at,
            f"O{feed_id}",
            customer_id,
            "P1",
            "1",
            order_date,
            "2",
        )

    messages = frame(
        [
            make_message(1, 1, "C1"),
            make_message(2, 2, "C2"),
            make_message(3, 2, "C2", "draft"),
        ],
        feed_schema("orders"),
    )

    def publish_and_read(known_customer_id):
        dimension_df = frame(
            [(known_customer_id, "P1")], "customer_id string, product_id string"
        )
        validate_and_publish_daily(messages, dimension_df, dimension_df, folder("out"))
        return [
            sorted(
                spark.read.parquet(folder(name))
                .select("order_id", "delivery_date")
                .collect()
            )
            for name in ("out/facts", "out/quarantine")
        ]

    day1, day2 = date(2025, 1, 1), date(2025, 1, 2)
    assert (
        publish_and_read("C1")
        == publish_and_read("C1")
        == [[("O1", day1)], [("O2", day2), ("O3", day2)]]
    )
    assert publish_and_read("C2") == [[("O2", day2)], [("O1", day1)]]
