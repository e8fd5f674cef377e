"""Outlier scoring for orders that pass the fixed range checks but are anomalous for their product or customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tillstar.functions.text import first_matching_name
from tillstar.operators.joins import lookup
from tillstar.session import map_concurrently
from tillstar.settings import QualityThresholds
from tillstar.sources.scratch import materialize

# Grouping key -> {signal name: order column to compare with that key's history}.
_SIGNALS = {
    "product_id": {"price": "unit_price_at_order", "quantity": "quantity"},
    "customer_id": {"spend": "line_total"},
}

# Each key's variance is shrunk toward the pooled variance with a prior weight of this many orders.
# The standard deviation has a floor of 5%.
_PRIOR_ORDERS = 5
_MIN_VARIANCE = 0.05**2


def score_orders(
    orders: DataFrame,
    history: DataFrame,
    products: DataFrame,
    review_threshold: float = 4.0,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return outlier scores for each cleaned order within the allowed ranges.

    ``price_score``, ``quantity_score`` and ``spend_score`` are z-scores on a log scale. The list price counts
    as one historical price, and keys with no history fall back to the global baseline. ``score`` is the largest
    absolute z-score; if it is at least ``review_threshold``, ``review_reason`` names the signal responsible.
    """
    baseline_df = history.unionByName(
        products.select("product_id", col("unit_price").alias("unit_price_at_order")),
        allowMissingColumns=True,
    )
    is_in_range = col("quantity").between(*thresholds.quantity_range) & coalesce(
        col("line_total").between(*thresholds.line_total_range), lit(True)
    )
    scored_df = orders.filter(is_in_range).select(
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        "unit_price_at_order",
        "line_total",
    )
    baselines = map_concurrently(
        orders.sparkSession, lambda key: _compute_baselines(baseline_df, key), _SIGNALS
    )
    # Join once per key: a second join would reuse the first's partitioning, so skewed keys could not be split.
    for (key, signals), (key_stats_df, global_stats) in zip(
        _SIGNALS.items(), baselines
    ):
        z_scores = [
            F.round(
                _z_score(_safe_log1p(column), col(f"{name}_norm"), global_stats[name]),
                3,
            ).alias(f"{name}_score")
            for name, column in signals.items()
        ]
        scored_df = lookup(scored_df, key_stats_df, [key], "left").select(
            *scored_df.columns, *z_scores
        )

    abs_scores = {
        name: F.abs(f"{name}_score")
        for signals in _SIGNALS.values()
        for name in signals
    }
    top_signal = first_matching_name(
        {name: abs_score == col("score") for name, abs_score in abs_scores.items()}
    )
    return scored_df.withColumn(
        "score", greatest(*abs_scores.values(), lit(0.0))
    ).withColumn("review_reason", when(col("score") >= review_threshold, top_signal))


def _safe_log1p(column: str) -> Column:
    return when(col(column).between(0, 1e300), log1p(column))


def _compute_baselines(history: DataFrame, key: str) -> tuple[DataFrame, Row]:
    """Return materialized per-key statistics, one column per signal, and each signal's global statistics."""
    signals = _SIGNALS[key]
    agg_exprs = [
        _summary_stats(_safe_log1p(column)).alias(f"{name}_norm")
        for name, column in signals.items()
    ]
    stats_df = materialize(history.groupBy(key).agg(*agg_exprs), "norms")
    return (
        stats_df,
        stats_df.agg(
            *(_pooled_stats(col(f"{name}_norm")).alias(name) for name in signals)
        ).first(),
    )


def _summary_stats(x: Column) -> Column:
    """Return the count, mean and sum of squared deviations, or null if there are no values."""
    count = F.count(x)
    sum_squares = var_pop(x) * count
    return when(
        count > 0,
        struct(count.alias("seen"), avg(x).alias("mean"), sum_squares.alias("squares")),
    )


def _pooled_stats(key_stats: Column) -> Column:
    """Return the global mean and variance, and the pooled within-key variance (``within``)."""
    n = key_stats["seen"]
    mean = key_stats["mean"]
    sum_squares = key_stats["squares"]
    global_mean = try_divide(F.sum(n * mean), F.sum(n))
    return struct(
        global_mean.alias("mean"),
        (
            try_divide(F.sum(sum_squares + n * mean * mean), F.sum(n))
            - global_mean * global_mean
        ).alias("variance"),
        zeroifnull(try_divide(F.sum(sum_squares), F.sum(n - 1))).alias("within"),
    )


def _z_score(x: Column, key_stats: Column, global_stats: Row) -> Column:
    n = key_stats["seen"]
    key_variance = (
        (key_stats["squares"] + _PRIOR_ORDERS * global_stats.within)
        / (n - 1 + _PRIOR_ORDERS)
        * (1 + 1 / n)
    )
    variance = greatest(
        coalesce(key_variance, lit(global_stats.variance)), lit(_MIN_VARIANCE)
    )
    return (x - coalesce(key_stats["mean"], lit(global_stats.mean))) / sqrt(variance)
