"""Reporting and analytics queries over the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.analytics import (
    affinity,
    catalog,
    customers,
    duplicates,
    history,
    reports,
    sales,
)
from tillstar.queries.inputs import YEAR_END, table, tables
from tillstar.sources.parquet import overwrite_table
from tillstar.sources.scratch import new_scratch_path


def monthly_revenue_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return revenue and order count by month and product category."""
    return reports.monthly_revenue_by_category(
        *tables(spark, sf_dir, "wh_orders", "wh_dates", "wh_products")
    )


def revenue_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return order count, revenue and revenue per buyer by state."""
    return reports.revenue_by_state(*tables(spark, sf_dir, "wh_orders", "wh_customers"))


def top_customers_by_lifetime_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 customers by total spend."""
    return reports.top_customers_by_lifetime_value(
        *tables(spark, sf_dir, "wh_orders", "wh_customers")
    )


def imputation_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the proportion of fact rows with an imputed quantity."""
    return reports.imputation_rate(table(spark, sf_dir, "wh_orders"))


def revenue_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate orders, buyers and revenue at every grouping level of period, category and state."""
    return sales.revenue_cube(
        *tables(spark, sf_dir, "wh_orders", "wh_dates", "wh_products", "wh_customers")
    )


def daily_revenue_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily revenue by category with a weekly average, year-to-date total and prior-year value."""
    return sales.daily_revenue_trend(
        *tables(spark, sf_dir, "wh_orders", "wh_dates", "wh_products")
    )


def revenue_by_state_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return order feed revenue by the customer's state of residence at order time."""
    return history.revenue_by_state_as_of(
        *tables(spark, sf_dir, "order_feed", "customer_feed", "wh_customers")
    )


def approx_distinct_buyers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct buyers per category by month and year from persisted monthly sketches."""
    sketches_df = sales.build_buyer_sketches(
        *tables(spark, sf_dir, "wh_orders", "wh_dates", "wh_products")
    )
    return sales.estimate_distinct_buyers(
        overwrite_table(sketches_df, new_scratch_path(spark, "buyer-sketches"))
    )


def approx_order_value_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the lower quartile, median and upper percentiles of order value per category."""
    return sales.order_value_quantiles(
        *tables(spark, sf_dir, "wh_orders", "wh_products")
    )


def top_products_per_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five products by revenue for each category and month."""
    return catalog.top_products_per_category(
        *tables(spark, sf_dir, "wh_orders", "wh_dates", "wh_products")
    )


def product_abc_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes at 80% and 95% of cumulative revenue."""
    return catalog.abc_classes(*tables(spark, sf_dir, "wh_orders", "wh_products"))


def price_paid_versus_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare prices paid with current list prices by month and category."""
    return catalog.price_paid_versus_list(
        *tables(spark, sf_dir, "wh_orders", "wh_dates", "wh_products")
    )


def price_elasticity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand per category."""
    return catalog.price_elasticity(*tables(spark, sf_dir, "wh_orders", "wh_products"))


def imputation_revenue_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate how much imputing missing quantities as 1 understates revenue per category."""
    return catalog.imputation_revenue_impact(
        *tables(spark, sf_dir, "wh_orders", "wh_products")
    )


def signup_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count active buyers per month for each monthly signup cohort."""
    return customers.cohort_retention(
        *tables(spark, sf_dir, "wh_orders", "wh_dates", "wh_customers")
    )


def customer_rfm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(
        *tables(spark, sf_dir, "wh_orders", "wh_dates"), as_of=YEAR_END
    )


def reorder_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the time between orders for each buyer."""
    return customers.reorder_intervals(*tables(spark, sf_dir, "wh_orders", "wh_dates"))


def products_bought_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find products frequently ordered by the same customer on the same day."""
    return affinity.bought_together(table(spark, sf_dir, "wh_orders"))


def similar_products_by_buyers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find similar products based on buyer overlap."""
    return affinity.similar_products(table(spark, sf_dir, "wh_orders"))


def frequent_category_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find frequent itemsets among the categories that customers buy from."""
    return affinity.frequent_category_sets(
        *tables(spark, sf_dir, "wh_orders", "wh_products")
    )


def product_journey_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank products by their centrality in customer purchase sequences."""
    return affinity.journey_rank(table(spark, sf_dir, "wh_orders"))


def suspected_duplicate_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find orders that appear to be retries submitted under a new ID."""
    return duplicates.suspected_double_orders(table(spark, sf_dir, "wh_orders"))


def suspected_duplicate_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find account pairs with the same signup date and state and nearly identical names."""
    return duplicates.look_alike_customers(table(spark, sf_dir, "wh_customers"))


def customer_identity_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster accounts belonging to the same person and return each account's cluster and its total value."""
    return duplicates.identity_clusters(
        *tables(spark, sf_dir, "wh_customers", "wh_orders")
    )
