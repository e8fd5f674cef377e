"""Predict missing order quantities from the product, the customer and the discount."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    regr_sxx,
    regr_sxy,
    rint,
    try_divide,
    when,
    zeroifnull,
)

from tillstar.functions.parsing import is_finite
from tillstar.models.base import DECIMALS, TableModel
from tillstar.operators.frames import small_frame
from tillstar.operators.joins import lookup
from tillstar.settings import QualityThresholds
from tillstar.sources.scratch import materialize_with_metrics


@dataclass(frozen=True)
class QuantityModel(TableModel):
    """Additive model of log quantity: product intercept + relative price effect + customer effect.

    Product intercepts (``level``) and customer effects (``habit``) are smoothed with one average pseudo-observation
    to avoid overfitting to a single purchase. Unseen products use the global mean, and unseen customers get an
    effect of zero.
    """

    overall: DataFrame
    products: DataFrame
    customers: DataFrame

    @classmethod
    def fit(cls, orders: DataFrame) -> QuantityModel:
        """Fit the model. ``orders`` should contain only observed, not imputed, quantities."""
        orders = orders.filter(col("quantity") > 0).withColumn(
            "log_quantity", log("quantity")
        )
        y = col("log_quantity")
        x = _log_price()
        count = col("orders")
        product_stats_df = orders.groupBy("product_id").agg(
            F.count("*").alias("orders"),
            F.sum(y).alias("total"),
            F.round(avg(x), DECIMALS).alias("usual_log_price"),
            regr_sxy(y, x).alias("xy"),
            regr_sxx(y, x).alias("xx"),
        )
        product_stats_df, params = materialize_with_metrics(
            product_stats_df,
            "product-quantities",
            level=F.round(
                zeroifnull(try_divide(F.sum("total"), F.sum(count))), DECIMALS
            ),
            slope=F.round(zeroifnull(F.sum("xy") / (F.sum("xx") + 1)), DECIMALS),
        )
        intercept = F.round((col("total") + params["level"]) / (count + 1), DECIMALS)
        products = product_stats_df.select(
            "product_id", intercept.alias("level"), "usual_log_price"
        )
        customers = (
            lookup(orders, products, ["product_id"])
            .groupBy("customer_id")
            .agg(
                F.round(
                    F.sum(y - _expected_log_quantity(**params)) / (F.count("*") + 1),
                    DECIMALS,
                ).alias("habit")
            )
        )
        params_df = small_frame(
            orders.sparkSession,
            [(params["level"], params["slope"])],
            "level double, slope double",
        )
        return cls(params_df, products, customers)

    def predict(
        self, orders: DataFrame, thresholds: QualityThresholds = QualityThresholds()
    ) -> DataFrame:
        """Add ``predicted_quantity``, an integer clamped to the allowed range. The input quantity is ignored."""
        lower, upper = thresholds.quantity_range
        quantity = rint(
            exp(
                _expected_log_quantity(**self.overall.first().asDict())
                + zeroifnull("habit")
            )
        )
        return (
            orders.transform(lookup, self.products, ["product_id"], "left")
            .transform(lookup, self.customers, ["customer_id"], "left")
            .select(
                *orders.columns,
                _clamp(quantity, lower, upper).cast("int").alias("predicted_quantity"),
            )
        )


def _log_price() -> Column:
    price = col("unit_price_at_order")
    return when((price > 0) & is_finite(price), log(price))


def _expected_log_quantity(level: float, slope: float) -> Column:
    # Clamp to avoid extrapolating: a price several times above or below normal is a data error, not a promotion.
    log_price_ratio = _clamp(zeroifnull(_log_price() - col("usual_log_price")), -1, 1)
    return coalesce("level", lit(level)) + slope * log_price_ratio


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))
