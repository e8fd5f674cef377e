"""Model queries. Forecasting models are backtested: trained up to a cutoff date and evaluated on later orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.models.outliers import score_orders
from tillstar.models.rules import suggest_rules
from tillstar.operators.cleaning import clean_orders, clean_products
from tillstar.plans import predicting
from tillstar.queries.inputs import YEAR_END, tables, load_warehouse_star
from tillstar.sources.parquet import overwrite_table
from tillstar.sources.scratch import new_scratch_path

LAST_QUARTER = date(2024, 10, 1)
LAST_FOUR_WEEKS = date(2024, 12, 4)


def learned_quantity_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict quantities for all imputed orders (``fill``) and the last quarter's non-imputed orders (``test``)."""
    model_dir = new_scratch_path(spark, "quantity-model")
    return predicting.predict_quantities(
        load_warehouse_star(spark, sf_dir), LAST_QUARTER, model_dir
    )


def repeat_purchase_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each existing buyer's probability of ordering in the last quarter, alongside the actual outcome."""
    model_dir = new_scratch_path(spark, "repeat-model")
    return predicting.predict_repeat_purchases(
        load_warehouse_star(spark, sf_dir), LAST_QUARTER, model_dir
    )


def customer_value_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each existing buyer's spend in the last quarter, alongside actual and prior-period spend."""
    return predicting.predict_spend(
        load_warehouse_star(spark, sf_dir),
        LAST_QUARTER,
        new_scratch_path(spark, "spend-model"),
    )


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each buyer to one of five segments by recency, frequency and spend."""
    return predicting.segment_buyers(
        load_warehouse_star(spark, sf_dir),
        YEAR_END,
        new_scratch_path(spark, "segment-model"),
    )


def product_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the top 10 product recommendations per customer, based on orders before the last quarter."""
    recommendations_df = predicting.recommend_products(
        load_warehouse_star(spark, sf_dir), LAST_QUARTER
    )
    return overwrite_table(
        recommendations_df, new_scratch_path(spark, "recommendations")
    )


def product_category_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest a category for each new or uncategorized product in the extract."""
    known_products_df, raw_products_df = tables(
        spark, sf_dir, "wh_products", "raw_products"
    )
    return predicting.suggest_categories(
        known_products_df,
        clean_products(raw_products_df),
        new_scratch_path(spark, "category-model"),
    )


def category_demand_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast daily units per category for the last four weeks, alongside actuals."""
    return predicting.forecast_category_demand(
        load_warehouse_star(spark, sf_dir), LAST_FOUR_WEEKS
    )


def unusual_order_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute outlier scores for each order in the extract, relative to its product and customer."""
    raw_orders_df, history_df, products_df = tables(
        spark, sf_dir, "raw_orders", "wh_orders", "wh_products"
    )
    return score_orders(clean_orders(raw_orders_df), history_df, products_df)


def suggest_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer additional data quality rules from the warehouse: null thresholds, value ranges and string patterns."""
    return suggest_rules(load_warehouse_star(spark, sf_dir))
