"""Queries that initialize, load and repair the warehouse."""

from __future__ import annotations

from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tillstar.analytics import history, prices, restatement
from tillstar.operators.cleaning import blanks_to_null, clean_customers
from tillstar.operators.conform import (
    get_conforming_rows,
    get_rejected_rows,
    text_violations,
)
from tillstar.operators.frames import union_with_labels
from tillstar.operators.joins import lookup
from tillstar.operators.merge import with_load_timestamp, upsert
from tillstar.operators.star import build_star, build_materialized_star
from tillstar.plans import deletions, erasure, load
from tillstar.plans.backfill import Backfill
from tillstar.plans.reconciliation import preview_load, reconcile
from tillstar.plans.repair import repair_date_dimension, repair_orphans
from tillstar.plans.summaries import MonthlySales
from tillstar.plans.undo import undo_load, write_journal
from tillstar.queries.inputs import (
    LOAD_TIME,
    load_extracts,
    create_landing_zone,
    create_load_inputs,
    new_monthly_warehouse,
    create_processed_zone,
    new_warehouse,
    table,
    tables,
    load_warehouse_star,
)
from tillstar.schema import (
    DIM_CUSTOMERS,
    DIM_DATE,
    DIM_PRODUCTS,
    DIMENSIONS,
    FACT_ORDERS,
    LOADED_AT,
    STAR_TABLES,
    Tables,
    TableSpec,
)
from tillstar.session import map_concurrently, run_concurrently
from tillstar.sources import files
from tillstar.sources.parquet import overwrite_table
from tillstar.sources.processed import read_zone
from tillstar.sources.scratch import materialize, new_scratch_path, scratch_scope
from tillstar.sources.warehouse import Warehouse

_UPDATABLE_TABLES = (DIM_CUSTOMERS, DIM_PRODUCTS, FACT_ORDERS)


def warehouse_setup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Initialize a new namespace from existing rows twice, to exercise idempotency, and describe its table schemas."""
    warehouse = Warehouse(
        spark,
        new_scratch_path(spark, "warehouse"),
        namespace=f"analytics_{uuid4().hex[:12]}",
    )
    existing_tables = load_warehouse_star(spark, sf_dir)
    load.initialize_warehouse(warehouse, existing_tables)
    load.initialize_warehouse(warehouse, existing_tables)
    return warehouse.describe()


def warehouse_load_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the cleaned extracts into the warehouse and return load statistics for each table."""
    return load.load_summary(
        spark, load.load_warehouse(*create_load_inputs(spark, sf_dir), LOAD_TIME)
    )


def warehouse_load_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop a load before the fact table, restart it, rerun it a day later, and count rows by load time."""
    warehouse, processed_dir = create_load_inputs(spark, sf_dir)
    warehouse_dir = warehouse.folder
    load.load_warehouse(
        Warehouse(spark, warehouse_dir), processed_dir, LOAD_TIME, DIMENSIONS
    )
    load.load_warehouse(Warehouse(spark, warehouse_dir), processed_dir, LOAD_TIME)
    load.load_warehouse(
        Warehouse(spark, warehouse_dir), processed_dir, LOAD_TIME + timedelta(days=1)
    )
    return _count_rows_by_load_time(Warehouse(spark, warehouse_dir).read())


def warehouse_load_undo(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the extracts, roll back the load from its journal, and count rows by load time in both states."""
    warehouse, processed_dir = create_load_inputs(spark, sf_dir)
    journal_dir = new_scratch_path(spark, "journal")
    write_journal(warehouse, read_zone(spark, processed_dir), journal_dir)
    load.load_warehouse(warehouse, processed_dir, LOAD_TIME)
    loaded_tables = warehouse.read()
    undo_load(warehouse, journal_dir)
    return union_with_labels(
        {
            "loaded": _count_rows_by_load_time(loaded_tables),
            "undone": _count_rows_by_load_time(warehouse.read()),
        },
        "state",
    )


def load_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count staged rows that are rejected, missing, mismatched or matched in the warehouse, before and after a load."""
    warehouse, processed_dir = create_load_inputs(spark, sf_dir)
    staged_tables = read_zone(spark, processed_dir)
    before_df = reconcile(warehouse.read(), staged_tables)
    load.load_warehouse(warehouse, processed_dir, LOAD_TIME)
    return union_with_labels(
        {"before": before_df, "after": reconcile(warehouse.read(), staged_tables)},
        "state",
    )


def audit_loaded_at(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row counts by table and load time that upserting the extracts would produce."""
    targets = load_warehouse_star(spark, sf_dir)
    sources = _prepare_for_load(build_star(load_extracts(spark, sf_dir)))
    return _count_rows_by_load_time(
        {
            spec.name: upsert(targets[spec.name], sources[spec.name], spec)
            for spec in _UPDATABLE_TABLES
        }
    )


def conform_to_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every value in the cleaned extracts that violates the warehouse schema."""
    return load.conform_zone(
        spark,
        create_processed_zone(spark, sf_dir),
        new_scratch_path(spark, "conformed"),
        _UPDATABLE_TABLES,
    )


def merge_dim_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the cleaned customers into the customer dimension and return the stored table."""
    return _merged(spark, sf_dir, DIM_CUSTOMERS)


def merge_dim_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the cleaned products into the product dimension and return the stored table."""
    return _merged(spark, sf_dir, DIM_PRODUCTS)


def merge_dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert new order dates into the date dimension and return the stored table."""
    return _merged(spark, sf_dir, DIM_DATE)


def merge_fact_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the cleaned orders into the fact table and return the stored table."""
    return _merged(spark, sf_dir, FACT_ORDERS)


def incremental_fact_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the cleaned orders into a fact table partitioned by month and return row counts per partition."""
    warehouse, staged_df = _prepare_warehouse_and_staging(spark, sf_dir, FACT_ORDERS)
    return load.load_with_partition_stats(warehouse, FACT_ORDERS, staged_df, LOAD_TIME)


def incremental_revenue_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly revenue by category after a load, refreshing the stored aggregates for changed months only."""
    warehouse, processed_dir = create_load_inputs(spark, sf_dir)
    monthly_sales = MonthlySales(warehouse)
    monthly_sales.update()
    load.load_warehouse(warehouse, processed_dir, LOAD_TIME)
    monthly_sales.update()
    return monthly_sales.report()


def load_change_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows that a load would insert or update, excluding no-op updates. Nothing is written."""
    return preview_load(
        load_warehouse_star(spark, sf_dir),
        build_star(load_extracts(spark, sf_dir)),
        _UPDATABLE_TABLES,
    )


def revenue_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how loading the extracts would restate previously reported monthly revenue."""
    sources = _prepare_for_load(build_materialized_star(load_extracts(spark, sf_dir)))
    return restatement.revenue_restatement(load_warehouse_star(spark, sf_dir), sources)


def repair_orphan_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert and list placeholder dimension rows for the customers and products referenced by orphan facts."""
    return repair_orphans(new_warehouse(spark, sf_dir))


def repair_missing_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert fact dates missing from the date dimension and return the revenue this restores to the reports."""
    return repair_date_dimension(new_warehouse(spark, sf_dir))


def customer_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 customer history, with a validity period for each version."""
    history_df = history.build_customer_history(
        *tables(spark, sf_dir, "wh_customers", "customer_feed")
    )
    return overwrite_table(history_df, new_scratch_path(spark, "customer-history"))


def product_price_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the list price history and return each price period with its sales from warehouse and extract orders."""
    price_history_df = prices.build_price_history(
        *tables(spark, sf_dir, "wh_products", "product_extracts")
    )
    stored_history_df, cleaned_tables = run_concurrently(
        spark,
        lambda: overwrite_table(price_history_df, new_scratch_path(spark, "prices")),
        lambda: build_materialized_star(load_extracts(spark, sf_dir)),
    )
    targets = load_warehouse_star(spark, sf_dir)
    sources = _prepare_for_load(cleaned_tables)
    merged_dfs = (
        upsert(targets[spec.name], sources[spec.name], spec)
        for spec in (FACT_ORDERS, DIM_DATE)
    )
    return prices.sales_at_list_prices(stored_history_df, *merged_dfs)


def mark_source_deletions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mark customers and products missing from the extracts as deleted and return them with their sales metrics."""
    deletion_markers = deletions.mark_deletions(
        new_warehouse(spark, sf_dir), load_extracts(spark, sf_dir), LOAD_TIME
    )
    return deletions.with_sales_metrics(
        deletion_markers, *tables(spark, sf_dir, "wh_orders", "wh_dates")
    )


def customer_erasure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the customer dimension, history and quarantine tables, erase closed accounts, and report all rows."""
    requests_df, facts_df = tables(spark, sf_dir, "erasure_requests", "wh_orders")
    output_dir = new_scratch_path(spark, "customer-records")
    # Building the history writes PII (names and emails) to scratch space, which must not outlive the erasure.
    with scratch_scope(spark):
        customer_tables = _build_customer_tables(spark, sf_dir)
        stored_tables = map_concurrently(
            spark,
            lambda name: erasure.create_erasable_table(
                customer_tables[name], files.join(output_dir, name)
            ),
            customer_tables,
        )
    dimension_table, history_table, *quarantine_tables = stored_tables
    erasure.erase_customers(
        requests_df, [dimension_table, history_table], quarantine_tables
    )
    return erasure.build_erasure_report(
        {
            name: stored_table.read()
            for name, stored_table in zip(customer_tables, stored_tables)
        },
        requests_df,
        facts_df,
    )


def daily_backfill_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the raw files one day at a time, deferring early-arriving orders, and return statistics per load."""
    warehouse, landing_root = run_concurrently(
        spark,
        lambda: new_monthly_warehouse(spark, sf_dir),
        lambda: create_landing_zone(spark, sf_dir),
    )
    backfill = Backfill(warehouse)
    backfill.run(landing_root, arrivals=table(spark, sf_dir, "landing_files"))
    return backfill.log()


def _build_customer_tables(spark: SparkSession, sf_dir: str) -> Tables:
    existing_df, feed_df, raw_df = tables(
        spark, sf_dir, "wh_customers", "customer_feed", "raw_customers"
    )
    spec = DIM_CUSTOMERS
    cleaned_df = clean_customers(raw_df)
    return {
        spec.name: upsert(
            existing_df,
            with_load_timestamp(get_conforming_rows(cleaned_df, spec), spec, LOAD_TIME),
            spec,
        ),
        "customer_history": history.build_customer_history(existing_df, feed_df),
        "load_quarantine": get_rejected_rows(cleaned_df, spec),
        "feed_quarantine": blanks_to_null(feed_df)
        .withColumn("reason", text_violations(spec))
        .dropna(subset="reason"),
    }


def _prepare_warehouse_and_staging(
    spark: SparkSession, sf_dir: str, spec: TableSpec
) -> list[Warehouse | DataFrame]:
    warehouse_factory = new_monthly_warehouse if spec == FACT_ORDERS else new_warehouse
    cleaned_df = build_star(load_extracts(spark, sf_dir), sift=True)[spec.name]
    return run_concurrently(
        spark,
        lambda: warehouse_factory(spark, sf_dir),
        lambda: materialize(cleaned_df, spec.name),
    )


def _merged(spark: SparkSession, sf_dir: str, spec: TableSpec) -> DataFrame:
    warehouse, staged_df = _prepare_warehouse_and_staging(spark, sf_dir, spec)
    load.load_table(warehouse, spec, staged_df, LOAD_TIME)
    return warehouse.table(spec).read()


def _prepare_for_load(star: Tables) -> Tables:
    return {
        spec.name: with_load_timestamp(
            get_conforming_rows(star[spec.name], spec), spec, LOAD_TIME
        )
        for spec in STAR_TABLES
    }


def _count_rows_by_load_time(star: Tables) -> DataFrame:
    def summarize_table(df: DataFrame) -> DataFrame:
        loaded_at = (
            col(LOADED_AT)
            if LOADED_AT in df.columns
            else lit(None).cast("timestamp_ntz")
        )
        amount = (
            col("line_total")
            if "line_total" in df.columns
            else lit(None).cast("double")
        )
        by_load_time = df.groupBy(loaded_at.alias(LOADED_AT))
        totals_df = by_load_time.agg(
            count("*").alias("row_count"), F.sum(amount).alias("revenue")
        )
        # Count distinct keys separately to avoid shuffling a partial count and sum with every key.
        key_counts_df = by_load_time.agg(
            count_distinct(df.columns[0]).alias("distinct_keys")
        )
        summary_df = lookup(totals_df, key_counts_df, [LOADED_AT], match_nulls=True)
        return summary_df.select(LOADED_AT, "row_count", "distinct_keys", "revenue")

    return union_with_labels({name: summarize_table(df) for name, df in star.items()})
