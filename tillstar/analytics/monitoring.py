"""Dataset-level quality monitoring: distribution drift, daily volume anomalies and load latency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    get,
    inline,
    size,
    sort_array,
    try_divide,
    weekday,
    when,
)

from tillstar.functions.money import sum_or_zero
from tillstar.operators.frames import union_with_labels, records, small_frame
from tillstar.operators.joins import with_calendar
from tillstar.operators.ordered import sort_into_slices, scan, sum_before
from tillstar.operators.series import fill_missing_days
from tillstar.schema import LOADED_AT

_SIDES = ("warehouse", "extract")


def distribution_drift(
    warehouse_df: DataFrame,
    extract_df: DataFrame,
    measures: Sequence[str] = ("quantity", "unit_price_at_order", "line_total"),
) -> DataFrame:
    """Compute each dataset's count and mean, and the exact Kolmogorov-Smirnov distance ``max_gap``, per measure.

    Values are rounded to six decimal places so that floating-point noise does not make equal amounts differ.
    """
    measure_structs = records(
        {"measure": name, "value": col(name).cast("double")} for name in measures
    )
    histogram_df = (
        union_with_labels(
            {
                side: df.select(inline(measure_structs))
                for side, df in zip(_SIDES, (warehouse_df, extract_df))
            },
            "side",
        )
        .filter(col("value").isNotNull())
        .groupBy("measure", "value")
        .agg(*(count_if(col("side") == side).alias(side) for side in _SIDES))
        .groupBy("measure", F.round("value", 6).alias("value"))
        .agg(*(F.sum(side).alias(side) for side in _SIDES))
    )
    sorted_df = sort_into_slices(histogram_df, ["measure"], ["value"])
    totals_df = sorted_df.groupBy("measure").agg(
        *(F.sum(side).alias(f"{side}_values") for side in _SIDES),
        *(
            _weighted_mean(col("value"), col(side)).alias(f"{side}_mean")
            for side in _SIDES
        ),
    )
    # The fraction below each value is the empirical CDF at the previous value; both CDFs are 1 at the last value.
    warehouse_cdf, extract_cdf = (
        try_divide(f"{side}_below", f"{side}_values") for side in _SIDES
    )
    drift_df = (
        scan(
            sorted_df,
            ["measure"],
            **{f"{side}_below": sum_before(col(side)) for side in _SIDES},
        )
        .join(broadcast(totals_df), "measure")
        .groupBy(*totals_df.columns)
        .agg(F.max(F.abs(warehouse_cdf - extract_cdf)).alias("max_gap"))
    )
    measures_df = small_frame(
        warehouse_df.sparkSession, [(name,) for name in measures], "measure string"
    )
    return measures_df.join(drift_df, "measure", "left").fillna(
        0, [f"{side}_values" for side in _SIDES]
    )


def daily_volume_alerts(
    facts: DataFrame, dates: DataFrame, weeks: int = 8, factor: float = 2.0
) -> DataFrame:
    """Flag daily order counts as ``low``, ``high`` or null relative to the trailing median for the same weekday."""
    counts_df = with_calendar(
        facts.groupBy("date_key").count(), dates, col("date").alias("order_date")
    )
    daily_df = fill_missing_days(
        counts_df.select("order_date", col("count").alias("order_count")),
        [],
        "order_date",
    )

    weekday_window = (
        Window.partitionBy(weekday("order_date"))
        .orderBy("order_date")
        .rowsBetween(-weeks, -1)
    )
    prior_counts = col("earlier")
    order_count = col("order_count")
    expected = col("expected")
    median = (get(prior_counts, (weeks - 1) // 2) + get(prior_counts, weeks // 2)) / 2
    return (
        daily_df.withColumn(
            "earlier", sort_array(collect_list(order_count).over(weekday_window))
        )
        .select(
            "order_date",
            order_count,
            when(size(prior_counts) == weeks, median).alias("expected"),
        )
        .withColumn(
            "alert",
            when(order_count < expected / factor, "low").when(
                order_count > expected * factor, "high"
            ),
        )
    )


def load_delays(facts: DataFrame, dates: DataFrame, allowed_days: int = 1) -> DataFrame:
    """Summarize load latency in days by order month, showing how long each month's reports took to stabilize.

    Orders delayed by more than ``allowed_days`` are late. ``median_days`` and ``p99_days`` are exact nearest-rank
    percentiles, computed from a histogram with one row per month and delay.
    """
    delay_days = col("days")
    order_count = col("orders")
    month_window = Window.partitionBy("year", "month")

    def compute_delay_percentile(percent: int) -> Column:
        return F.min(when(col("loaded") * 100 >= col("total") * percent, delay_days))

    return (
        with_calendar(facts, dates, "date", "year", "month")
        .groupBy(
            "year", "month", datediff(col(LOADED_AT).cast("date"), "date").alias("days")
        )
        .agg(count("*").alias("orders"), F.sum("line_total").alias("revenue"))
        .withColumns(
            {
                "loaded": F.sum(order_count).over(month_window.orderBy(delay_days)),
                "total": F.sum(order_count).over(month_window),
            }
        )
        .groupBy("year", "month")
        .agg(
            F.sum(order_count).alias("order_count"),
            sum_or_zero(when(delay_days > allowed_days, order_count)).alias(
                "late_orders"
            ),
            sum_or_zero(when(delay_days > allowed_days, col("revenue"))).alias(
                "late_revenue"
            ),
            compute_delay_percentile(50).alias("median_days"),
            compute_delay_percentile(99).alias("p99_days"),
            F.max(delay_days).alias("longest_days"),
        )
    )


def _weighted_mean(value: Column, weight: Column) -> Column:
    return try_divide(F.sum(when(weight > 0, value * weight)), F.sum(weight))
