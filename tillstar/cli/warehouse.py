"""Commands that create, load, reconcile and repair the warehouse."""

from __future__ import annotations

from argparse import Namespace
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from tillstar.cli.common import (
    QUALITY_CHECK_OPTIONS,
    PROCESSED,
    RAW,
    REPORTS,
    RESULT,
    ROOT,
    WAREHOUSE,
    Option,
    command,
    folder,
    open_extracts,
    open_warehouse,
    show,
)
from tillstar.operators.frames import small_frame
from tillstar.operators.quality import ReconciliationError
from tillstar.plans import deletions, erasure, reconciliation
from tillstar.plans.backfill import Backfill
from tillstar.plans.load import load_summary, load_warehouse, initialize_warehouse
from tillstar.plans.repair import repair_date_dimension, repair_orphans
from tillstar.plans.reporting import run_pipeline
from tillstar.plans.undo import undo_load, write_journal
from tillstar.schema import DIM_CUSTOMERS, DIM_DATE, FACT_ORDERS, STAR_TABLES
from tillstar.settings import Settings
from tillstar.sources import files
from tillstar.sources.processed import read_zone
from tillstar.sources.versioned import PartitionSpec, VersionedTable

_LOADED_AT = Option(
    "--loaded-at",
    type=datetime.fromisoformat,
    metavar="TIME",
    help="the stamp of new rows, now in UTC by default; give the same time again to finish a stopped load",
)


@command(
    *WAREHOUSE,
    folder("existing", "rows to take over, in one Parquet folder per table"),
    Option(
        "--customer-buckets",
        type=int,
        metavar="N",
        help="keep customers in N parts by their id",
    ),
)
def setup(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Create any missing warehouse tables."""
    partition_specs = {}
    if args.customer_buckets:
        partition_specs[DIM_CUSTOMERS.name] = PartitionSpec.by_hash(
            DIM_CUSTOMERS.key, args.customer_buckets
        )
    existing = read_zone(spark, args.existing) if args.existing else None
    initialize_warehouse(
        open_warehouse(spark, args, may_be_new=True), existing, partition_specs
    )


@command(PROCESSED, *WAREHOUSE, RESULT)
def preview(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """List the rows that a load would insert or update, without loading."""
    target_tables = open_warehouse(spark, args, may_be_new=True).read()
    show(
        reconciliation.preview_load(target_tables, read_zone(spark, args.processed)),
        args.output,
    )


@command(
    PROCESSED,
    *WAREHOUSE,
    _LOADED_AT,
    Option(
        "--refuse-misfits",
        action="store_true",
        help="fail instead of quarantining rows that do not fit",
    ),
    folder(
        "journal",
        "a new folder in which to record the rows that change, so that the load can be undone",
    ),
)
def load(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Merge the processed zone into the warehouse."""
    warehouse = open_warehouse(spark, args, may_be_new=True)
    if args.journal:
        write_journal(warehouse, read_zone(spark, args.processed), args.journal)
    loads = load_warehouse(
        warehouse, args.processed, _resolve_load_time(args), strict=args.refuse_misfits
    )
    show(load_summary(spark, loads))


@command(RAW, PROCESSED, *WAREHOUSE, REPORTS, *QUALITY_CHECK_OPTIONS, _LOADED_AT)
def run(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Run the full pipeline: refresh, load and report."""
    warehouse = open_warehouse(spark, args, may_be_new=True)
    result = run_pipeline(
        args.raw,
        args.processed,
        warehouse,
        args.reports,
        _resolve_load_time(args),
        settings,
    )
    show(result.refresh.report.as_frame(spark))
    result.refresh.report.enforce()
    show(load_summary(spark, result.loads))


@command(
    ROOT,
    *WAREHOUSE,
    Option("--last-day", type=date.fromisoformat, metavar="DATE", required=True),
)
def backfill(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Backfill CSV drops one landing date at a time, up to the last complete day."""
    job = Backfill(open_warehouse(spark, args, may_be_new=True), settings.cleaning)
    job.run(args.root, args.last_day)
    show(job.log().orderBy("landed_date", "table_name"))


@command(RAW, *WAREHOUSE, _LOADED_AT, RESULT)
def mark_deletions(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Soft-delete customers and products missing from the full extracts, and show their sales."""
    warehouse = open_warehouse(spark, args)
    deletions_df = deletions.mark_deletions(
        warehouse, open_extracts(spark, settings), _resolve_load_time(args)
    )
    tables = warehouse.read()
    show(
        deletions.with_sales_metrics(
            deletions_df, tables[FACT_ORDERS.name], tables[DIM_DATE.name]
        ),
        args.output,
    )


@command(
    *WAREHOUSE,
    folder(
        "requests",
        "a Parquet table with the customer_id of each account to erase",
        required=True,
    ),
    folder("history", "a stored customer history"),
    folder("load-quarantine", "the customers that loads refused"),
    folder("feed-quarantine", "the customer messages that a stream refused"),
    folder(
        "output",
        "a new folder for the erased copies of the history and the quarantines",
        required=True,
    ),
)
def erase(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Erase the names and emails of closed accounts, and print the folders with residual PII that you must delete."""

    def to_erasable_tables(*options: str) -> list[VersionedTable]:
        paths = {
            option: getattr(args, option) for option in options if getattr(args, option)
        }
        return [
            erasure.convert_to_erasable_table(
                spark, path, files.join(args.output, name)
            )
            for name, path in paths.items()
        ]

    warehouse = open_warehouse(spark, args)
    customer_tables = [warehouse.table(DIM_CUSTOMERS), *to_erasable_tables("history")]
    quarantine_tables = to_erasable_tables("load_quarantine", "feed_quarantine")
    paths_to_delete = erasure.erase_customers(
        spark.read.parquet(args.requests), customer_tables, quarantine_tables
    )
    warehouse.register(DIM_CUSTOMERS)
    for stale_path in paths_to_delete:
        print(stale_path)


@command(PROCESSED, *WAREHOUSE)
def reconcile(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Verify that the warehouse contains every loadable row of the processed zone."""
    summary_df = reconciliation.reconcile(
        open_warehouse(spark, args).read(), read_zone(spark, args.processed)
    )
    summary_rows = summary_df.collect()
    show(small_frame(spark, summary_rows, summary_df.schema))
    unreconciled_tables = [row.table_name for row in summary_rows if not row.reconciled]
    if unreconciled_tables:
        raise ReconciliationError(
            f"staged rows are missing or different in {', '.join(unreconciled_tables)}"
        )


@command(
    *WAREHOUSE, folder("journal", "the journal that the load recorded", required=True)
)
def undo(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Take back a load, if none of its rows has been written since."""
    restored = undo_load(open_warehouse(spark, args), args.journal)
    print(
        f"restored {', '.join(restored)}"
        if restored
        else "no table holds a row of that load"
    )


@command(*WAREHOUSE)
def repair(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Insert the missing customer, product and date dimension rows for orphaned facts."""
    warehouse = open_warehouse(spark, args)
    show(repair_orphans(warehouse))
    show(repair_date_dimension(warehouse))


@command(*WAREHOUSE)
def unused_versions(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Print the version folders that hold no current rows, for a retention policy to expire."""
    warehouse = open_warehouse(spark, args)
    for spec in STAR_TABLES:
        for version in warehouse.table(spec).unused_versions():
            print(version)


def _resolve_load_time(args: Namespace) -> datetime:
    return args.loaded_at or datetime.now(timezone.utc).replace(
        tzinfo=None, microsecond=0
    )


COMMANDS = (
    setup,
    preview,
    load,
    run,
    backfill,
    mark_deletions,
    erase,
    reconcile,
    undo,
    repair,
    unused_versions,
)
