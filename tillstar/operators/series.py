"""Gap filling for daily time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, sequence

from tillstar.functions.money import sum_or_zero
from tillstar.sources.scratch import materialize_with_metrics


def fill_missing_days(
    daily_df: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Zero-fill missing days so that each series, identified by ``keys``, covers the input's full date range.

    ``daily_df`` must have one row per series and day, and its other columns must be numeric.
    """
    materialized_df, bounds = materialize_with_metrics(
        daily_df, "daily", first=F.min(date_col), last=F.max(date_col)
    )
    days = sequence(lit(bounds["first"]).cast("date"), lit(bounds["last"]).cast("date"))
    date_spine = (
        materialized_df.groupBy(*keys)
        .agg(count("*"))
        .select(*keys, explode(days).alias(date_col))
    )
    measures = [name for name in daily_df.columns if name not in (*keys, date_col)]
    return (
        materialized_df.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(*keys, date_col)
        .agg(*(sum_or_zero(name).alias(name) for name in measures))
    )
