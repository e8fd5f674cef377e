"""Data quality checks and profiling queries for the extracts, feeds and warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstar.analytics import monitoring
from tillstar.operators import profiling, quality
from tillstar.operators.cleaning import blanks_to_null, clean_orders, parse_orders
from tillstar.operators.frames import union_with_labels
from tillstar.operators.star import build_materialized_star
from tillstar.plans.intake import validate_and_publish_daily
from tillstar.queries.inputs import WAREHOUSE_TABLES, load_extracts, table, tables
from tillstar.schema import Tables
from tillstar.settings import QualityThresholds
from tillstar.sources.scratch import new_scratch_path

# Maximum null fraction for raw columns where cleaning expects missing values. Other columns allow no nulls.
_ALLOWED_NULL_FRACTIONS = {"email": 0.05, "quantity": 0.05}

_PARENT_TABLES = {
    "raw_orders": ("raw_customers", "raw_products"),
    "order_feed": ("wh_customers", "wh_products"),
    "wh_orders": ("wh_customers", "wh_products", "wh_dates"),
}

_DATE_COLUMNS = {
    "raw_customers": "signup_date",
    "raw_orders": "order_date",
    "order_feed": "order_date",
    "customer_feed": "signup_date",
}


def quality_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the nine standard quality checks on the cleaned star schema and return their results."""
    return quality.run_checks(
        build_materialized_star(load_extracts(spark, sf_dir)), quality.standard_checks()
    ).orderBy("position")


def check_unique_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that the key (first column) of each raw and warehouse table is unique."""
    input_tables = {
        **_load_raw_tables(spark, sf_dir),
        **{name: table(spark, sf_dir, name) for name in WAREHOUSE_TABLES},
    }
    return union_with_labels(
        {
            name: quality.measure_key(blanks_to_null(df), df.columns[0])
            for name, df in input_tables.items()
        }
    )


def check_null_fraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each raw column's null fraction against its threshold."""

    def check_table(df: DataFrame) -> DataFrame:
        return quality.measure_nulls(
            blanks_to_null(df),
            {name: _ALLOWED_NULL_FRACTIONS.get(name, 0) for name in df.columns},
        )

    return union_with_labels(
        {name: check_table(df) for name, df in _load_raw_tables(spark, sf_dir).items()}
    )


def check_foreign_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count order rows with orphaned foreign keys in the extract, feed and warehouse."""

    def count_orphans(child: str, parent: str) -> DataFrame:
        child_df, parent_df = map(blanks_to_null, tables(spark, sf_dir, child, parent))
        return quality.measure_orphans(
            child_df, parent_df.columns[0], parent_df, parent_df.columns[0]
        )

    results_by_child = {
        child: union_with_labels(
            {parent: count_orphans(child, parent) for parent in parents}, "parent_table"
        )
        for child, parents in _PARENT_TABLES.items()
    }
    return union_with_labels(results_by_child, "child_table")


def check_value_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check incoming quantities and line totals against their allowed ranges, without imputation."""
    ranges = {
        "quantity": QualityThresholds().quantity_range,
        "line_total": QualityThresholds().line_total_range,
    }

    def check_table(name: str) -> DataFrame:
        quantity = col("parsed_quantity")
        values_df = parse_orders(table(spark, sf_dir, name)).select(
            quantity.alias("quantity"),
            (quantity * col("parsed_price")).alias("line_total"),
        )
        return quality.measure_ranges(values_df, ranges)

    return union_with_labels(
        {name: check_table(name) for name in ("raw_orders", "order_feed")}
    )


def schema_discovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the narrowest data type that fits all values in each raw column."""
    return union_with_labels(
        {
            name: profiling.discover_types(df)
            for name, df in _load_raw_tables(spark, sf_dir).items()
        }
    )


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each raw column's cardinality, lengths, padding and most frequent value."""
    return union_with_labels(
        {
            name: profiling.profile_columns(df)
            for name, df in _load_raw_tables(spark, sf_dir).items()
        }
    )


def conflicting_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate raw keys with conflicting values and list the columns that differ."""
    raw_tables = _load_raw_tables(spark, sf_dir)
    return union_with_labels(
        {
            name: profiling.find_conflicting_keys(df, df.columns[0])
            for name, df in raw_tables.items()
        }
    )


def date_format_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the date formats in each source and count unparseable values."""
    return union_with_labels(
        {
            name: profiling.profile_date_formats(table(spark, sf_dir, name), column)
            for name, column in _DATE_COLUMNS.items()
        }
    )


def approx_heavy_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters: customers and products that each account for at least 0.5% of raw order rows."""
    return profiling.find_heavy_hitters(
        table(spark, sf_dir, "raw_orders"), ["customer_id", "product_id"]
    )


def extract_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure distribution drift in quantities, prices and totals between new orders and the warehouse."""
    history_df, raw_orders_df = tables(spark, sf_dir, "wh_orders", "raw_orders")
    return monitoring.distribution_drift(history_df, clean_orders(raw_orders_df))


def daily_volume_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily order counts, flagging large deviations from the day-of-week baseline."""
    return monitoring.daily_volume_alerts(
        *tables(spark, sf_dir, "wh_orders", "wh_dates")
    )


def load_delay_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return warehouse load latency and late-arriving revenue by order month."""
    return monitoring.load_delays(*tables(spark, sf_dir, "wh_orders", "wh_dates"))


def daily_delivery_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish or hold each day of the order feed independently, treating feed signups as known customers."""
    order_feed_df, customer_feed_df, customers_df, products_df = tables(
        spark, sf_dir, "order_feed", "customer_feed", "wh_customers", "wh_products"
    )
    known_customers_df = customers_df.select("customer_id").unionByName(
        customer_feed_df.select("customer_id")
    )
    return validate_and_publish_daily(
        order_feed_df,
        known_customers_df,
        products_df,
        new_scratch_path(spark, "daily-deliveries"),
    )


def _load_raw_tables(spark: SparkSession, sf_dir: str) -> Tables:
    return {
        f"raw_{dataset}": df for dataset, df in load_extracts(spark, sf_dir).items()
    }
