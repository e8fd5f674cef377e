"""Commands for the raw zone: generating, profiling, cleaning and publishing extracts."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from tillstar.cli.common import (
    QUALITY_CHECK_OPTIONS,
    OUTPUT,
    PROCESSED,
    RAW,
    RESULT,
    ROOT,
    SEED,
    WAREHOUSE,
    FolderError,
    Option,
    command,
    folder,
    open_extracts,
    open_warehouse,
    show,
)
from tillstar.operators import profiling
from tillstar.operators.frames import union_with_labels
from tillstar.operators.inventory import summarise_folders, compare_headers
from tillstar.operators.recovery import recover_orders
from tillstar.operators.synthetic import (
    DefectConfig,
    as_dirty_extracts,
    dirty_orders,
    generate_tables,
)
from tillstar.plans.compaction import compact_drops, compaction_summary
from tillstar.plans.intake import validate_and_publish_daily, split_orders
from tillstar.plans.refresh import attempt_refresh, audited_refresh
from tillstar.schema import (
    DIM_CUSTOMERS,
    DIM_DATE,
    DIM_PRODUCTS,
    FACT_ORDERS,
    feed_schema,
)
from tillstar.settings import Settings
from tillstar.sources import drops, files
from tillstar.sources.extracts import read_extracts, write_extracts

_PROFILES = {
    "types": profiling.discover_types,
    "values": profiling.profile_columns,
    "conflicts": lambda df: profiling.find_conflicting_keys(df, df.columns[0]),
}


@command(
    RAW,
    Option("--customers", type=int, default=200, metavar="N"),
    Option("--products", type=int, default=80, metavar="N"),
    Option("--orders", type=int, default=3000, metavar="N"),
    SEED,
    Option(
        "--clean",
        action="store_true",
        help="leave out missing values, repeats and mixed dates",
    ),
)
def generate(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Write synthetic extracts to the raw zone."""
    tables = generate_tables(
        spark, args.customers, args.products, args.orders, args.seed
    )
    write_extracts(
        tables if args.clean else as_dirty_extracts(tables, args.seed), args.raw
    )


@command(
    *WAREHOUSE,
    OUTPUT,
    SEED,
    Option(
        "--missing-rate", type=float, default=DefectConfig.missing_rate, metavar="SHARE"
    ),
    Option(
        "--repeat-rate", type=float, default=DefectConfig.repeat_rate, metavar="SHARE"
    ),
)
def inject_defects(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Write the warehouse's orders to orders/ as a dirty CSV extract, to test cleaning."""
    star = open_warehouse(spark, args).read()
    defect_config = DefectConfig(
        args.missing_rate, args.repeat_rate, settings.cleaning.date_formats
    )
    orders = dirty_orders(
        star[FACT_ORDERS.name], star[DIM_DATE.name], defect_config, args.seed
    )
    write_extracts({"orders": orders}, args.output)


@command(Option("aspect", choices=_PROFILES), RAW, RESULT)
def profile(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Profile the raw extracts: column types, column values, or duplicate keys with conflicting values."""
    profiles = {
        dataset: _PROFILES[args.aspect](df)
        for dataset, df in open_extracts(spark, settings).items()
    }
    show(union_with_labels(profiles, "dataset"), args.output)


@command(RAW, PROCESSED, *QUALITY_CHECK_OPTIONS)
def refresh(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Clean and validate the raw extracts, and publish the star schema to the processed zone."""
    report = attempt_refresh(spark, args.raw, args.processed, settings).report
    show(report.as_frame(spark))
    report.enforce()


@command(
    RAW,
    PROCESSED,
    *QUALITY_CHECK_OPTIONS,
    folder("incoming", "extracts to land in the raw zone first"),
)
def audit(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Run a refresh with an audit log of column types, row counts, quality checks and files written."""
    if args.incoming and files.qualify_path(spark, args.incoming) == files.qualify_path(
        spark, args.raw
    ):
        raise FolderError(
            "--incoming is the raw zone itself; landing it would overwrite it"
        )
    incoming = (
        read_extracts(spark, args.incoming, settings.cleaning.quoted_line_breaks)
        if args.incoming
        else None
    )
    audit_result = audited_refresh(spark, args.raw, args.processed, settings, incoming)
    show(audit_result.run_log)
    audit_result.refresh.report.enforce()
    show(audit_result.written_files)


@command(RAW, OUTPUT)
def quarantine(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Route each raw order row to facts/, or to quarantine/ with a rejection reason."""
    _, quarantined = split_orders(
        open_extracts(spark, settings)["orders"], args.output, settings.cleaning
    )
    show(quarantined.groupBy("reason").count())


@command(RAW, RESULT)
def recover(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """List the fact rows that cleaning drops because of recoverable formatting errors."""
    show(
        recover_orders(open_extracts(spark, settings)["orders"], settings.cleaning),
        args.output,
    )


@command(
    folder("orders", "order messages as Parquet", required=True),
    folder("customers", "customer messages as Parquet, whose senders count as known"),
    *WAREHOUSE,
    OUTPUT,
    *QUALITY_CHECK_OPTIONS,
)
def gate_days(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Validate order messages by day, writing passing days to facts/ and failing days to quarantine/."""
    star = open_warehouse(spark, args).read()
    messages = spark.read.schema(feed_schema("orders")).parquet(args.orders)
    known_customer_ids = star[DIM_CUSTOMERS.name].select("customer_id")
    if args.customers:
        known_customer_ids = known_customer_ids.union(
            spark.read.schema("customer_id string").parquet(args.customers)
        )
    show(
        validate_and_publish_daily(
            messages, known_customer_ids, star[DIM_PRODUCTS.name], args.output, settings
        )
    )


@command(ROOT)
def inventory(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Summarise the raw CSV files: file count and size per folder, and the header layouts in use."""
    show(summarise_folders(drops.list_data_files(spark, args.root, drops.RAW_DIR)))
    show(compare_headers(drops.read_headers(spark, args.root)))


@command(ROOT, OUTPUT)
def compact(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Compact the raw CSV files into Parquet, partitioned by the date each file was written."""
    show(compaction_summary(compact_drops(spark, args.root, args.output)))


COMMANDS = (
    generate,
    inject_defects,
    profile,
    refresh,
    audit,
    quarantine,
    recover,
    gate_days,
    inventory,
    compact,
)
