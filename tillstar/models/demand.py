"""Forecasting daily units per category."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    median,
    sequence,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from tillstar.operators.joins import lookup
from tillstar.operators.series import fill_missing_days


def forecast_demand(
    daily_sales: DataFrame,
    start: date,
    horizon_days: int = 28,
    level_weeks: int = 6,
    seasonality_weeks: int = 52,
) -> DataFrame:
    """Return ``forecast_units`` per ``category`` and ``forecast_date`` from ``start`` on, using only earlier data.

    ``daily_sales`` holds ``units`` per ``category`` and ``order_date``. The forecast is the category's level over the
    last ``level_weeks`` times the shop-wide weekday seasonality over the last ``seasonality_weeks``. Both are medians,
    so outliers such as promotions and closures do not distort the forecast for ordinary weeks.
    """
    past_sales = daily_sales.filter(col("order_date") < start).select(
        "category", "order_date", "units"
    )
    history = fill_missing_days(past_sales, ["category"], "order_date").withColumns(
        {
            "weekday": weekday("order_date"),
            "weeks_ago": floor((datediff(lit(start), "order_date") - 1) / 7),
        }
    )
    seasonality = broadcast(
        _weekday_seasonality(history.filter(col("weeks_ago") < seasonality_weeks))
    )
    factor = coalesce("factor", lit(1.0))
    recent_deseasonalized = when(
        col("weeks_ago") < level_weeks, try_divide("units", factor)
    )
    forecast_dates = sequence(lit(start), lit(start + timedelta(days=horizon_days - 1)))
    return (
        history.join(seasonality, "weekday", "left")
        .groupBy("category")
        .agg(greatest(median(recent_deseasonalized), lit(0.0)).alias("level"))
        .withColumn("forecast_date", explode(forecast_dates))
        .withColumn("weekday", weekday("forecast_date"))
        .join(seasonality, "weekday", "left")
        .select(
            "category", "forecast_date", (col("level") * factor).alias("forecast_units")
        )
    )


def with_actual_units(forecast: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Join ``actual_units`` onto a forecast, defaulting to 0 on days without orders."""
    actuals = daily_sales.select(
        "category", col("order_date").alias("forecast_date"), "units"
    )
    return lookup(
        forecast, actuals, ["category", "forecast_date"], "left", match_nulls=True
    ).select(
        "category",
        "forecast_date",
        zeroifnull("units").alias("actual_units"),
        "forecast_units",
    )


def _weekday_seasonality(history: DataFrame) -> DataFrame:
    """Return the median ratio of each weekday's units to its week's mean (at most seven rows)."""
    return (
        history.groupBy("weeks_ago", "weekday")
        .agg(F.sum("units").alias("units"))
        .withColumn(
            "relative",
            try_divide("units", avg("units").over(Window.partitionBy("weeks_ago"))),
        )
        .groupBy("weekday")
        .agg(median("relative").alias("factor"))
    )
