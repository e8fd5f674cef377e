"""End-to-end CLI tests, from data generation to reporting. Invalid orders are synthetic test data."""

from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from tests.compare import assert_rows, get_file_mtimes
from tests.shop import VALID_ORDER, OVERSIZED_ORDER, write_raw_zone
from tillstar.cli import COMMANDS, main
from tillstar.cli.analysis import ANALYSES
from tillstar.queries.inputs import new_warehouse, table
from tillstar.queries.registry import all_queries
from tillstar.queries.reports import imputation_rate
from tillstar.schema import FACT_ORDERS
from tillstar.settings import Settings
from tillstar.sources.drops import write_raw_files
from tillstar.sources.warehouse import Warehouse

pytestmark = pytest.mark.usefixtures("spark")

REPO_ROOT = Path(__file__).parents[1]


@pytest.fixture
def run(tmp_path):
    """Return a callable that runs a CLI command with all directories configured in a settings file."""
    config = tmp_path / "settings.yaml"
    config.write_text(
        "folders:\n"
        + "".join(
            f"  {name}: {tmp_path / name}\n"
            for name in ("raw", "processed", "warehouse", "reports")
        )
    )
    return lambda *arguments: main(["--config", str(config), *arguments])


def test_pipeline_runs_end_to_end_and_is_idempotent(spark, run, folder):
    assert run("generate", "--orders", "500") == 0
    assert run("setup") == 0
    assert run("run", "--loaded-at", "2025-10-01T02:00") == 0
    assert [run(command) for command in ("refresh", "load", "repair", "report")] == [
        0,
        0,
        0,
        0,
    ]
    assert (
        spark.read.parquet(folder("reports/imputation_rate")).first().total_rows == 500
    )
    loaded_at_counts_df = (
        Warehouse(spark, folder("warehouse"))
        .table(FACT_ORDERS)
        .read()
        .groupBy("loaded_at")
        .count()
    )
    assert_rows(loaded_at_counts_df, [(datetime(2025, 10, 1, 2), 500)])
    fact_files = list(Path(folder("warehouse/fact_orders")).rglob("*.parquet"))
    assert {path.parent.name.partition("=")[0] for path in fact_files} == {"month_key"}
    assert len({path.parent.parent for path in fact_files}) == 1


@pytest.mark.parametrize("command", ["refresh", "audit", "run"])
def test_failed_quality_check_is_reported_with_exit_code_1(
    run, folder, capsys, command
):
    write_raw_zone(folder("raw"), OVERSIZED_ORDER)
    assert run(command) == 1
    assert "fact_orders_quantity_range" in capsys.readouterr().err
    assert not Path(folder("processed")).exists()


def test_strict_mode_reports_malformed_row(run, folder, capsys):
    write_raw_zone(folder("raw"), "O1,C1,P1,two,2024-02-29,4.5")
    assert run("refresh", "--strict") == 1
    assert (
        'tillstar: malformed number in {"order_id":"O1","quantity":"two"'
        in capsys.readouterr().err
    )
    assert not Path(folder("processed")).exists()


def test_strict_mode_reports_malformed_row_from_wrapped_spark_exception(
    spark, run, monkeypatch, capsys
):
    with pytest.raises(SparkRuntimeException) as exc_info:
        spark.sql("SELECT raise_error('malformed number')").collect()
    wrapped = spark._jvm.org.apache.spark.SparkException(
        "Multiple failures", exc_info.value._origin
    )
    monkeypatch.setattr(
        "tillstar.cli.build_session", Mock(side_effect=Py4JJavaError("failed", wrapped))
    )
    assert run("refresh", "--strict") == 1
    assert "tillstar: malformed number" in capsys.readouterr().err


def test_invalid_directory_is_rejected_before_any_write(
    run, small_shop, folder, capsys
):
    raw_dir = write_raw_zone(folder("raw"), VALID_ORDER)
    mtimes_before = get_file_mtimes(folder(""))
    for arguments, expected_error in (
        (["report"], "there is no warehouse"),
        (["load"], "holds no dim_customers"),
        (["audit", "--incoming", raw_dir], "would overwrite"),
        (
            ["query", "imputation_rate", "--tables", small_shop, "--output", raw_dir],
            "is not empty",
        ),
    ):
        assert run(*arguments) == 1
        assert expected_error in capsys.readouterr().err
    assert get_file_mtimes(folder("")) == mtimes_before


def test_cli_options_override_settings_file(run, folder, capsys):
    incoming = write_raw_zone(folder("incoming"), VALID_ORDER, OVERSIZED_ORDER)
    assert (
        run(
            "audit",
            "--incoming",
            incoming,
            "--processed",
            folder("elsewhere"),
            "--quantity-range",
            "1",
            "500",
        )
        == 0
    )
    assert "fact_orders/part-" in capsys.readouterr().out
    assert Path(folder("elsewhere/fact_orders")).is_dir()


def test_load_preview_drift_check_reconciliation_and_rollback(
    spark, run, folder, capsys
):
    write_raw_zone(folder("raw"), VALID_ORDER)
    assert run("refresh") == run("preview", "--output", folder("preview")) == 0
    assert (
        spark.read.parquet(folder("preview")).filter("change_type = 'insert'").count()
        == 4
    )
    assert run("load", "--journal", folder("journal")) == run("reconcile") == 0
    assert run("screen", "--output", folder("screened")) == 0
    assert (
        spark.read.parquet(folder("screened/drift")).filter("max_gap = 0").count() == 3
    )

    assert run("undo", "--journal", folder("journal")) == run("unused-versions") == 0
    assert run("reconcile") == 1
    captured = capsys.readouterr()
    assert (
        "fact_orders/v00000001" in captured.out
        and "missing or different in dim_customers" in captured.err
    )


def test_backfilled_rows_missing_from_extracts_are_marked_deleted(
    spark, run, frame, folder
):
    write_raw_files(
        frame(
            [("raw/products/a.csv", "product_id\nP1\nP2")],
            "file_path string, body string",
        ),
        folder("root"),
    )
    write_raw_zone(folder("raw"))
    assert run("backfill", "--root", folder("root"), "--last-day", "9999-01-01") == 0
    assert run("mark-deletions", "--output", folder("gone")) == 0
    assert_rows(
        spark.read.parquet(folder("gone")).select("row_key", "order_count"), [("P2", 0)]
    )


def test_erase_removes_customer_pii_and_reports_stale_directories(
    spark, run, frame, folder, capsys
):
    write_raw_zone(folder("raw"), VALID_ORDER)
    frame([("C1",)], "customer_id string").write.parquet(folder("requests"))
    quarantine_dir = folder("warehouse/quarantine/dim_customers")
    assert run("refresh") == run("load") == 0
    assert (
        run(
            "erase",
            "--requests",
            folder("requests"),
            "--load-quarantine",
            quarantine_dir,
            "--output",
            folder("new"),
        )
        == 0
    )
    tables = Warehouse(spark, folder("warehouse")).read()
    assert_rows(
        tables["dim_customers"].select("customer_id", "last_name", "has_valid_email"),
        [("C1", None, False)],
    )
    assert (
        tables["fact_orders"].count() == 1
        and "dim_customers/v00000001" in capsys.readouterr().out
    )


def test_raw_orders_are_profiled_quarantined_and_recovered(spark, run, folder):
    write_raw_zone(
        folder("raw"),
        VALID_ORDER,
        "O1,C1,P1,3,2024-02-29,4.5",
        "O2,C1,P1,1,2024-02-29,$4",
    )
    for aspect, expected_count in (("types", 16), ("values", 16), ("conflicts", 1)):
        assert run("profile", aspect, "--output", folder(aspect)) == 0
        assert spark.read.parquet(folder(aspect)).count() == expected_count
    assert (
        run("quarantine", "--output", folder("sorted"))
        == run("recover", "--output", folder("recovered"))
        == 0
    )
    assert_rows(
        spark.read.parquet(folder("sorted/quarantine")).select("reason"),
        [("duplicate",), ("bad_price",)],
    )
    assert_rows(
        spark.read.parquet(folder("recovered")).select("order_id", "line_total"),
        [("O2", 4.0)],
    )


def test_raw_files_are_listed_compacted_and_ingested(
    spark, run, awkward_shop, folder, capsys
):
    write_raw_files(table(spark, awkward_shop, "landing_files"), folder("root"))
    assert run("inventory", "--root", folder("root")) == 0
    assert "order_date,order_id,quantity" in capsys.readouterr().out
    for command, output_table in (("compact", "orders"), ("stream-files", "accepted")):
        assert run(command, "--root", folder("root"), "--output", folder(command)) == 0
        assert spark.read.parquet(folder(f"{command}/{output_table}")).count() > 0


@pytest.mark.parametrize(
    ("arguments", "written"),
    [
        *((f"analyse {name} --as-of 2024-10-01", "") for name in ANALYSES),
        ("predict spend --as-of 2024-10-01", "predictions"),
        ("export", "wide_orders"),
        ("sample --fraction 0.5", "fact_orders"),
    ],
)
def test_warehouse_commands_write_output(
    spark, run, medium_shop, folder, arguments, written
):
    warehouse_dir = new_warehouse(spark, medium_shop).folder
    assert (
        run(*arguments.split(), "--warehouse", warehouse_dir, "--output", folder("out"))
        == 0
    )
    assert not spark.read.parquet(folder(f"out/{written}")).isEmpty()


def test_sql_resolves_unqualified_table_names(spark, run, small_shop, folder):
    warehouse_dir = new_warehouse(spark, small_shop).folder
    query = "-- a comment\nSELECT count(*) n FROM fact_orders;"
    assert (
        run("sql", query, "--warehouse", warehouse_dir, "--output", folder("out")) == 0
    )
    assert_rows(
        spark.read.parquet(folder("out")),
        [(table(spark, small_shop, "wh_orders").count(),)],
    )


def test_defect_rates_are_configurable(spark, run, small_shop, folder):
    warehouse_dir = new_warehouse(spark, small_shop).folder
    rate_args = ["--missing-rate", "1", "--repeat-rate", "1"]
    assert (
        run(
            "inject-defects",
            "--warehouse",
            warehouse_dir,
            "--output",
            folder("dirty"),
            *rate_args,
        )
        == 0
    )
    duplicate_counts_df = (
        spark.read.csv(folder("dirty/orders"), header=True)
        .groupBy("order_id", "quantity")
        .count()
    )
    assert_rows(duplicate_counts_df.drop("order_id").distinct(), [(None, 2)])


@pytest.mark.parametrize(
    ("command", "inputs"),
    [
        ("gate-days", ["orders", "customers", "warehouse"]),
        ("stream-validate", ["orders", "warehouse"]),
        ("stream-drop-retries", ["orders"]),
        ("stream-customers", ["customers", "warehouse"]),
        ("stream-revenue", ["orders", "warehouse"]),
        ("stream-monitor", ["orders"]),
        ("stream-sessions", ["orders"]),
        ("stream-signups", ["orders", "customers", "warehouse"]),
    ],
)
def test_feed_commands_write_output(spark, run, awkward_shop, folder, command, inputs):
    input_dirs = {"warehouse": new_warehouse(spark, awkward_shop).folder}
    for dataset, feed in (("orders", "order_feed"), ("customers", "customer_feed")):
        input_dirs[dataset] = folder(dataset)
        table(spark, awkward_shop, feed).write.parquet(input_dirs[dataset])
    assert (
        run(
            command,
            *(f"--{name}={input_dirs[name]}" for name in inputs),
            "--output",
            folder("out"),
        )
        == 0
    )
    assert any(Path(folder("out")).rglob("*.parquet"))


def test_stream_processes_available_data_and_terminates(spark, run, small_shop, folder):
    table(spark, small_shop, "order_feed").write.parquet(folder("inbox"))
    assert (
        run("stream-facts", "--orders", folder("inbox"), "--output", folder("job")) == 0
    )
    assert Warehouse(spark, folder("warehouse")).table(FACT_ORDERS).read().count() > 0


def test_runs_query_by_name(spark, run, small_shop, folder):
    assert (
        run(
            "query",
            "imputation_rate",
            "--tables",
            small_shop,
            "--output",
            folder("result"),
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(folder("result")), imputation_rate(spark, small_shop)
    )


def test_missing_directory_option_or_unknown_setting_is_usage_error(tmp_path, capsys):
    (tmp_path / "typo.yaml").write_text("thresholds:\n  quantity_rnage: [1, 5]\n")
    for arguments, expected_error in (
        (["refresh", "--raw", "x"], "needs --processed"),
        (["--config", str(tmp_path / "typo.yaml"), "run"], "quantity_rnage"),
    ):
        with pytest.raises(SystemExit, match="2"):
            main(arguments)
        assert expected_error in capsys.readouterr().err


def test_example_settings_match_defaults():
    example = Settings.from_yaml(REPO_ROOT / "config" / "tillstar.yaml")
    assert example == Settings(folders=example.folders)


def test_every_command_and_query_is_documented():
    readme, query_docs = (
        REPO_ROOT.joinpath(name).read_text()
        for name in ("README.md", "docs/queries.md")
    )
    assert [
        command.name for command in COMMANDS if f"`{command.name}`" not in readme
    ] == []
    assert [name for name in all_queries() if f"`{name}`" not in query_docs] == []
