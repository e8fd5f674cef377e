"""Train each model on warehouse data, save it, and generate predictions from the saved model.

Models train only on orders before ``as_of``. Pass today's date for a forecast, or an earlier date for a
backtest, which returns the actuals from that date onward alongside each prediction.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillstar.analytics.customers import compute_rfm
from tillstar.analytics.sales import daily_category_sales
from tillstar.models.buyers import (
    RepeatPurchaseModel,
    SpendModel,
    build_buyer_snapshot,
    aggregate_daily_spend,
)
from tillstar.models.categories import CategoryModel
from tillstar.models.demand import forecast_demand, with_actual_units
from tillstar.models.quantity import QuantityModel
from tillstar.models.recommendations import recommend
from tillstar.models.segments import SegmentModel
from tillstar.operators.joins import flag_known, with_calendar
from tillstar.schema import DIM_DATE, DIM_PRODUCTS, FACT_ORDERS, Tables
from tillstar.sources.scratch import materialize


def predict_quantities(star: Tables, as_of: date, model_folder: str) -> DataFrame:
    """Predict quantities for imputed orders (role ``fill``) and all other orders from ``as_of`` onward (``test``)."""
    orders = _orders_with_dates(star, "left")
    is_imputed = col("quantity_was_imputed")
    in_test_period = col("date") >= as_of
    model = QuantityModel.fit(orders.filter(~is_imputed & ~in_test_period)).save(
        model_folder
    )
    role = when(is_imputed, "fill").otherwise("test")
    return model.predict(orders.filter(is_imputed | in_test_period)).select(
        "order_id", role.alias("role"), "predicted_quantity"
    )


def predict_repeat_purchases(star: Tables, as_of: date, model_folder: str) -> DataFrame:
    """Predict each existing buyer's probability of ordering in the quarter starting at ``as_of``."""
    daily_spend = materialize(
        aggregate_daily_spend(_orders_with_dates(star)), "order-days"
    )
    model = RepeatPurchaseModel.fit(daily_spend, as_of).save(model_folder)
    return model.predict(build_buyer_snapshot(daily_spend, as_of)).select(
        "customer_id", "bought_again", "probability"
    )


def predict_spend(star: Tables, as_of: date, model_folder: str) -> DataFrame:
    """Predict each existing buyer's spend in the quarter starting at ``as_of``, alongside prior-quarter spend."""
    daily_spend = materialize(
        aggregate_daily_spend(_orders_with_dates(star)), "order-days"
    )
    predictions = (
        SpendModel.fit(daily_spend, as_of)
        .save(model_folder)
        .predict(build_buyer_snapshot(daily_spend, as_of))
    )
    return predictions.select(
        "customer_id", "previous_spend", "actual_spend", "predicted_spend"
    )


def segment_buyers(star: Tables, as_of: date, model_folder: str) -> DataFrame:
    """Assign each existing buyer to one of five segments by recency, frequency and monetary value (RFM)."""
    rfm = materialize(
        compute_rfm(star[FACT_ORDERS.name], star[DIM_DATE.name], as_of), "buyers"
    )
    return SegmentModel.fit(rfm).save(model_folder).predict(rfm)


def recommend_products(star: Tables, as_of: date) -> DataFrame:
    """Recommend ten products for each buyer with orders before ``as_of``."""
    return recommend(
        _orders_with_dates(star).filter(col("date") < as_of), star[DIM_PRODUCTS.name]
    )


def forecast_category_demand(star: Tables, as_of: date) -> DataFrame:
    """Forecast daily units per category for the four weeks starting at ``as_of``."""
    categorized_products = star[DIM_PRODUCTS.name].dropna(subset="category")
    daily_sales = materialize(
        daily_category_sales(
            star[FACT_ORDERS.name], star[DIM_DATE.name], categorized_products
        ),
        "daily-sales",
    )
    return with_actual_units(forecast_demand(daily_sales, as_of), daily_sales)


def suggest_categories(
    known_products: DataFrame, incoming_products: DataFrame, model_folder: str
) -> DataFrame:
    """Train on known products and predict categories for cleaned incoming products that are new or uncategorized."""
    model = CategoryModel.fit(known_products).save(model_folder)
    products_to_classify = (
        flag_known(
            incoming_products.dropna(subset="product_id"),
            known_products,
            "product_id",
            "is_known",
        )
        .filter(~col("is_known") | col("category").isNull())
        .select("product_id", "product_name", col("category").alias("given_category"))
    )
    return model.predict(products_to_classify).drop("product_name")


def _orders_with_dates(star: Tables, how: str = "inner") -> DataFrame:
    return with_calendar(star[FACT_ORDERS.name], star[DIM_DATE.name], "date", how=how)
