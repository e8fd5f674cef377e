"""Queries that process a delivery from the raw zone through the quality gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillstar.operators.frames import union_with_labels, small_frame
from tillstar.operators.quality import QualityError
from tillstar.plans.refresh import attempt_refresh, audited_refresh, refresh
from tillstar.plans.reporting import run_pipeline
from tillstar.queries.inputs import (
    LOAD_TIME,
    load_extracts,
    new_monthly_warehouse,
    create_raw_zone,
    table,
)
from tillstar.schema import FACT_ORDERS, RAW_COLUMNS
from tillstar.session import map_concurrently, run_concurrently
from tillstar.sources.processed import read_delivery_id, read_staged
from tillstar.sources.scratch import new_scratch_path


def raw_to_processed_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh an empty processed zone from CSV and reconcile built and published row counts per table."""
    result = attempt_refresh(
        spark,
        create_raw_zone(spark, load_extracts(spark, sf_dir)),
        new_scratch_path(spark, "processed"),
    )
    published_totals = {}
    if result.published:
        totals_df = union_with_labels(
            {
                name: _aggregate_count_and_revenue(df)
                for name, df in result.published.items()
            }
        )
        published_totals = {name: metrics for name, *metrics in totals_df.collect()}
    failure = result.report.first_failure
    return small_frame(
        spark,
        [
            (
                name,
                built_count,
                *published_totals.get(name, (0, None)),
                failure.check_name if failure else None,
            )
            for name, built_count in result.built_rows.items()
        ],
        "table_name string, built_rows bigint, published_rows bigint, published_revenue double, failed_check string",
    )


def audited_refresh_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the extracts to the raw zone, run a refresh and return the per-stage audit log."""
    raw_dir = new_scratch_path(spark, "raw")
    processed_dir = new_scratch_path(spark, "processed")
    return audited_refresh(
        spark, raw_dir, processed_dir, incoming=load_extracts(spark, sf_dir)
    ).run_log


def gate_blocks_bad_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh a zone from the extracts, then the order feed; return the second run's checks and final zone state."""
    first_delivery = load_extracts(spark, sf_dir)
    second_delivery = {
        **first_delivery,
        "orders": table(spark, sf_dir, "order_feed").select(*RAW_COLUMNS["orders"]),
    }
    processed_dir = new_scratch_path(spark, "processed")
    delivery_numbers = {}
    for delivery_number, raw_dir in enumerate(
        map_concurrently(
            spark,
            lambda delivery: create_raw_zone(spark, delivery),
            (first_delivery, second_delivery),
        ),
        1,
    ):
        try:
            report = refresh(spark, raw_dir, processed_dir).report
            delivery_numbers[read_delivery_id(spark, processed_dir)] = delivery_number
        except QualityError as error:
            report = error.report
    published_delivery = delivery_numbers.get(read_delivery_id(spark, processed_dir), 0)
    fact_count = (
        read_staged(spark, processed_dir, FACT_ORDERS.name).count()
        if published_delivery
        else 0
    )
    return report.as_frame(spark).withColumns(
        {
            "published_delivery": lit(published_delivery),
            "published_facts": lit(fact_count).cast("bigint"),
        }
    )


def raw_to_reports_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full pipeline from CSV to reports; return monthly revenue and whether the delivery was loaded."""
    raw_dir, warehouse = run_concurrently(
        spark,
        lambda: create_raw_zone(spark, load_extracts(spark, sf_dir)),
        lambda: new_monthly_warehouse(spark, sf_dir),
    )
    processed_dir, reports_dir = (
        new_scratch_path(spark, label) for label in ("processed", "reports")
    )
    result = run_pipeline(raw_dir, processed_dir, warehouse, reports_dir, LOAD_TIME)
    return result.reports["monthly_revenue_by_category"].withColumn(
        "loaded", lit(bool(result.loads))
    )


def _aggregate_count_and_revenue(rows: DataFrame) -> DataFrame:
    amount = (
        col("line_total") if "line_total" in rows.columns else lit(None).cast("double")
    )
    return rows.agg(count("*").alias("rows"), F.sum(amount).alias("revenue"))
