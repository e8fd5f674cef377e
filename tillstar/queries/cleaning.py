"""Queries that clean the raw extracts and build the star schema, both end to end and step by step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstar.functions import dates
from tillstar.operators import cleaning, recovery, star
from tillstar.plans.exports import wide_orders
from tillstar.plans.intake import split_orders
from tillstar.queries.inputs import load_extracts, table
from tillstar.sources.scratch import new_scratch_path


def clean_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return deduplicated customers with a parsed signup date and an email presence flag."""
    return cleaning.clean_customers(table(spark, sf_dir, "raw_customers"))


def clean_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return deduplicated products with a numeric list price."""
    return cleaning.clean_products(table(spark, sf_dir, "raw_products"))


def clean_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return valid, typed, deduplicated orders with line totals and missing quantities imputed and flagged."""
    return cleaning.clean_orders(table(spark, sf_dir, "raw_orders"))


def build_fact_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the fact table from the cleaned orders."""
    return star.select_order_facts(clean_orders(spark, sf_dir))


def build_dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the date dimension with one row per distinct date in the cleaned orders."""
    return star.build_date_dimension(build_fact_orders(spark, sf_dir))


def star_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the star schema from the extracts and return the facts joined to all three dimensions."""
    return wide_orders(star.build_materialized_star(load_extracts(spark, sf_dir)))


def table_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the star schema from the extracts and return the row count of each table."""
    return star.row_counts(star.build_materialized_star(load_extracts(spark, sf_dir)))


def order_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw order rows excluded from the fact table, with their rejection reasons."""
    _, quarantine_df = split_orders(
        table(spark, sf_dir, "raw_orders"), new_scratch_path(spark, "sorted-orders")
    )
    return quarantine_df


def recover_rejected_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recover facts rejected for unambiguous formatting errors, such as a dollar sign or a time component."""
    return recovery.recover_orders(table(spark, sf_dir, "raw_orders"))


def parse_mixed_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the original date string and parsed date of each raw order."""
    orders_df = table(spark, sf_dir, "raw_orders").select(
        "order_id", col("order_date").alias("spelled"), "order_date"
    )
    return cleaning.parse_dates(orders_df, "order_date")


def drop_undated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw order rows that have a parseable date."""
    return cleaning.parse_dates(
        table(spark, sf_dir, "raw_orders"), "order_date"
    ).dropna(subset="order_date")


def date_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive the integer date key for each raw order with a parseable date."""
    return drop_undated(spark, sf_dir).select(
        "order_id", "order_date", dates.date_key(col("order_date")).alias("date_key")
    )


def dedup_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate raw orders by order ID, keeping the lexicographically smallest row."""
    return cleaning.deduplicate(
        cleaning.blanks_to_null(table(spark, sf_dir, "raw_orders")), "order_id"
    )


def flag_present(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each raw customer row has an email."""
    customers_df = cleaning.blanks_to_null(
        table(spark, sf_dir, "raw_customers").select("customer_id", "email")
    )
    return cleaning.flag_present(customers_df, "email", "has_valid_email")


def cast_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the original price string and parsed price of each raw product."""
    products_df = table(spark, sf_dir, "raw_products").select(
        "product_id", col("unit_price").alias("spelled"), "unit_price"
    )
    return cleaning.parse_numbers(products_df, "unit_price")


def impute_and_flag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the quantity of each valid raw order row, with missing values imputed and flagged."""
    return _load_typed_orders(spark, sf_dir).select(
        "order_id", "quantity", "quantity_was_imputed"
    )


def line_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the line total of each valid raw order row, using the unit price at order time."""
    return _load_typed_orders(spark, sf_dir).select(
        "order_id", "quantity", "unit_price_at_order", "line_total"
    )


def _load_typed_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.cast_orders(
        cleaning.parse_orders(table(spark, sf_dir, "raw_orders"))
    )
