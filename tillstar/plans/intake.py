"""Ingestion jobs that validate orders per row or per day and route them to ``facts`` or ``quarantine``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, greatest

from tillstar.operators.cleaning import clean_orders, flag_order_defects, cast_orders
from tillstar.operators.frames import small_frame
from tillstar.operators.joins import flag_known
from tillstar.operators.quality import ReconciliationError
from tillstar.operators.star import select_order_facts, row_counts
from tillstar.schema import RAW_COLUMNS
from tillstar.session import run_concurrently
from tillstar.settings import CleaningSettings, Settings, QualityThresholds
from tillstar.sources import files
from tillstar.sources.parquet import overwrite_table, overwrite_partitions
from tillstar.sources.scratch import materialize, scratch_scope

DELIVERY_DATE = "delivery_date"


def split_orders(
    raw_orders: DataFrame, folder: str, cleaning: CleaningSettings = CleaningSettings()
) -> tuple[DataFrame, DataFrame]:
    """Write valid orders as facts, quarantine rejected raw rows with a ``reason``, and return both written tables.

    Raises ``ReconciliationError`` if their row counts do not sum to the input row count.
    """
    spark = raw_orders.sparkSession
    facts_folder, quarantine_folder = _output_paths(folder)
    with scratch_scope(spark):
        flagged = materialize(flag_order_defects(raw_orders, cleaning), "judged-orders")
        rejected = flagged.filter(col("defect").isNotNull()).withColumnRenamed(
            "defect", "reason"
        )
        facts, quarantine = run_concurrently(
            spark,
            lambda: overwrite_table(
                select_order_facts(cast_orders(flagged, cleaning)), facts_folder
            ),
            lambda: overwrite_table(
                rejected.select(*RAW_COLUMNS["orders"], "reason"),
                quarantine_folder,
                ["reason"],
            ),
        )
    counts = dict(
        row_counts(
            {"raw": raw_orders, "kept": facts, "quarantined": quarantine}
        ).collect()
    )
    if counts["kept"] + counts["quarantined"] != counts["raw"]:
        raise ReconciliationError(f"order rows do not add up: {counts}")
    return facts, quarantine


def validate_and_publish_daily(
    messages: DataFrame,
    known_customers: DataFrame,
    known_products: DataFrame,
    folder: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Clean and validate order messages independently for each delivery date, and return one result per date.

    Facts for a passing date are published to its partition. Messages for a failing date are quarantined
    unchanged. All dates are validated in one pass. A rerun overwrites the partitions for its input dates
    in both tables, so a date never appears in both.
    """
    spark = messages.sparkSession
    delivery_date = col(DELIVERY_DATE)
    facts_folder, quarantine_folder = _output_paths(folder)
    messages = messages.withColumn(DELIVERY_DATE, col("received_at").cast("date"))
    orders = clean_orders(
        messages.select(*RAW_COLUMNS["orders"], delivery_date),
        settings.cleaning,
        [DELIVERY_DATE],
    )
    with scratch_scope(spark):
        facts = materialize(select_order_facts(orders, DELIVERY_DATE), "daily-facts")
        results_df = _validate_days(
            messages, facts, known_customers, known_products, settings.thresholds
        )
        results = sorted(results_df.collect())
        passed_dates = [result.delivery_date for result in results if result.published]
        failed_dates = [
            result.delivery_date for result in results if not result.published
        ]
        dates_without_facts = [
            result.delivery_date for result in results if not result.facts
        ]
        run_concurrently(
            spark,
            lambda: overwrite_partitions(
                facts.filter(delivery_date.isin(passed_dates)),
                facts_folder,
                DELIVERY_DATE,
                failed_dates + dates_without_facts,
            ),
            lambda: overwrite_partitions(
                messages.filter(delivery_date.isin(failed_dates)),
                quarantine_folder,
                DELIVERY_DATE,
                passed_dates,
            ),
        )
    return small_frame(spark, results, results_df.schema)


def _output_paths(folder: str) -> tuple[str, str]:
    return files.join(folder, "facts"), files.join(folder, "quarantine")


def _validate_days(
    messages: DataFrame,
    facts: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    thresholds: QualityThresholds,
) -> DataFrame:
    violations = {
        "unknown_customers": ~col("has_customer"),
        "unknown_products": ~col("has_product"),
        "bad_quantities": ~col("quantity").between(*thresholds.quantity_range),
        "bad_totals": ~col("line_total").between(*thresholds.line_total_range),
    }
    daily_counts = (
        facts.transform(flag_known, customers, "customer_id", "has_customer")
        .transform(flag_known, products, "product_id", "has_product")
        .groupBy(DELIVERY_DATE)
        .agg(
            count("*").alias("facts"),
            *(
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
    )
    return (
        messages.groupBy(DELIVERY_DATE)
        .agg(count("*").alias("messages"))
        .join(daily_counts, DELIVERY_DATE, "left")
        .fillna(0)
        .withColumn("published", greatest(*violations) == 0)
    )
