"""Next-quarter repeat purchase and spend prediction for each buyer.

Both models are trained on a snapshot from one quarter earlier: features come from what was known about each buyer
at that point, and labels come from the quarter that followed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    datediff,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    log2,
    when,
)

from tillstar.functions.money import sum_or_zero
from tillstar.models.base import DECIMALS, TableModel
from tillstar.operators.frames import small_frame
from tillstar.sources.scratch import materialize_with_metrics

QUARTER = timedelta(days=92)

# Half-lives in days: activity should drop quickly when orders stop, while spend is noisy and needs a longer history.
_ACTIVITY_HALF_LIFE = 30
_SPEND_HALF_LIFE = 120


def aggregate_daily_spend(orders: DataFrame) -> DataFrame:
    """Return the total ``spend`` per customer and order ``date``. This is the models' only input."""
    return orders.groupBy("customer_id", "date").agg(
        sum_or_zero("line_total").alias("spend")
    )


def build_buyer_snapshot(daily_spend: DataFrame, as_of: date) -> DataFrame:
    """Build one row per customer who ordered before ``as_of`` from the output of ``aggregate_daily_spend``.

    The labels ``bought_again`` and ``actual_spend`` cover the quarter starting at ``as_of``. All other columns use
    only earlier orders: ``activity`` is an exponentially decayed count of order days, and ``pace`` is the recent
    quarterly spend rate.
    """
    age, spend = col("age"), col("spend")
    past_age = when(age > 0, age)
    # Total decay weight of the days since the first order, padded by a month to stabilize the pace of new buyers.
    exposure = (
        (1 - _decay_weight(F.max(past_age) + 30, _SPEND_HALF_LIFE))
        * _SPEND_HALF_LIFE
        / math.log(2)
    )
    return (
        daily_spend.filter(col("date") < as_of + QUARTER)
        .withColumn("age", datediff(lit(as_of), "date"))
        .groupBy("customer_id")
        .agg(
            F.min(past_age).alias("recency"),
            F.max(past_age).alias("tenure"),
            count(past_age).alias("order_days"),
            F.round(
                F.sum(_decay_weight(past_age, _ACTIVITY_HALF_LIFE)), DECIMALS
            ).alias("activity"),
            F.round(
                F.sum(spend * _decay_weight(past_age, _SPEND_HALF_LIFE))
                / exposure
                * QUARTER.days,
                2,
            ).alias("pace"),
            F.round(sum_or_zero(when(past_age <= QUARTER.days, spend)), 6).alias(
                "previous_spend"
            ),
            (F.min(age) <= 0).alias("bought_again"),
            F.round(sum_or_zero(when(age <= 0, spend)), 6).alias("actual_spend"),
        )
        .filter(col("order_days") > 0)
    )


@dataclass(frozen=True)
class RepeatPurchaseModel(TableModel):
    """A logistic regression on a buyer's recency, tenure and order frequency."""

    weights: DataFrame

    @classmethod
    def fit(cls, daily_spend: DataFrame, as_of: date) -> RepeatPurchaseModel:
        """Fit on the ``aggregate_daily_spend`` rows dated before ``as_of``."""
        features = _repeat_purchase_features()
        examples, metrics = materialize_with_metrics(
            build_buyer_snapshot(daily_spend, as_of - QUARTER).select(
                array_to_vector(array(*features.values())).alias("features"),
                col("bought_again").cast("double").alias("label"),
            ),
            "returns",
            has_both_outcomes=F.min("label") < F.max("label"),
        )
        if metrics["has_both_outcomes"]:
            model = GeneralizedLinearRegression(family="binomial", regParam=1e-3).fit(
                examples
            )
            weights = {
                "intercept": model.intercept,
                **dict(zip(features, model.coefficients)),
            }
        else:
            # Fallback when either class is missing: even odds after a month of inactivity, decreasing from there.
            weights = {"intercept": math.log(30), "recency": -1.0}
        rounded_weights = [
            (name, round(float(weight), DECIMALS)) for name, weight in weights.items()
        ]
        return cls(
            small_frame(
                daily_spend.sparkSession,
                rounded_weights,
                "feature string, weight double",
            )
        )

    def predict(self, buyers: DataFrame) -> DataFrame:
        """Add the ``probability`` of an order next quarter to the output of ``build_buyer_snapshot``."""
        features = {"intercept": lit(1.0), **_repeat_purchase_features()}
        log_odds = sum(
            features[name] * weight for name, weight in sorted(self.weights.collect())
        )
        return buyers.withColumn("probability", 1 / (1 + exp(-log_odds)))


@dataclass(frozen=True)
class SpendModel(TableModel):
    """Predicts next quarter's spend as the buyer's ``pace`` times a multiplier fitted per log2 activity bucket.

    Each multiplier minimizes absolute error, so it is 0 for buyers who have probably churned. Buyers in a bucket
    with too few examples, such as shared accounts, fall back to their previous quarter's spend.
    """

    multiples: DataFrame

    @classmethod
    def fit(
        cls,
        daily_spend: DataFrame,
        as_of: date,
        min_bucket_size: int = 10,
        max_multiplier: float = 10.0,
    ) -> SpendModel:
        """Fit on the ``aggregate_daily_spend`` rows dated before ``as_of``, with a cap of ``max_multiplier``."""
        # The optimal multiplier is the pace-weighted median of spend / pace. A histogram is enough to compute it.
        ratio = least(
            F.round(col("actual_spend") / col("pace"), 2), lit(max_multiplier)
        )
        bucket_window = Window.partitionBy("band")
        multipliers = (
            build_buyer_snapshot(daily_spend, as_of - QUARTER)
            .filter(col("pace") > 0)
            .groupBy(_activity_bucket(), ratio.alias("multiple"))
            .agg(count("*").alias("buyers"), F.sum(ceil("pace")).alias("weight"))
            .withColumns(
                {
                    "peers": F.sum("buyers").over(bucket_window),
                    "share": F.sum("weight").over(bucket_window.orderBy("multiple"))
                    / F.sum("weight").over(bucket_window),
                }
            )
            .filter((col("peers") >= min_bucket_size) & (col("share") >= 0.5))
            .groupBy("band")
            .agg(F.min("multiple").alias("multiple"))
        )
        return cls(multipliers)

    def predict(self, buyers: DataFrame) -> DataFrame:
        """Add next quarter's ``predicted_spend`` to the output of ``build_buyer_snapshot``."""
        prediction = greatest(
            coalesce(col("multiple") * col("pace"), "previous_spend"), lit(0.0)
        )
        bucketed = buyers.select("*", _activity_bucket()).join(
            broadcast(self.multiples), "band", "left"
        )
        return bucketed.select(*buyers.columns, prediction.alias("predicted_spend"))


def _repeat_purchase_features() -> dict[str, Column]:
    recency = col("recency")
    tenure = col("tenure")
    order_days = col("order_days")
    return {
        "recency": log1p(recency),
        "tenure": log1p(tenure),
        "order_days": log(order_days),
        "activity": log1p("activity"),
        "missed_orders": log1p(recency * order_days / (tenure - recency + 60)),
    }


def _activity_bucket() -> Column:
    """Return the log2 activity bucket. There are at most ten, since even daily orders keep activity below 64."""
    return greatest(floor(log2("activity")), lit(-4)).alias("band")


def _decay_weight(age: Column, half_life: int) -> Column:
    return F.pow(0.5, age / half_life)
