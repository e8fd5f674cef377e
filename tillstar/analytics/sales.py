"""Sales aggregations by period, category and state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
    year,
)

from tillstar.functions.text import empty_to_null, concat_matching_names
from tillstar.operators.joins import lookup, with_calendar
from tillstar.operators.series import fill_missing_days

# HyperLogLog sketches with 2^14 registers have a relative error of about 0.8% and take at most 16 KB.
_SKETCH_PRECISION = 14


def revenue_cube(
    facts: DataFrame, dates: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate orders, exact distinct buyers and revenue over twelve grouping sets of period, category and state.

    The period is a quarter, a year or all time. Distinct buyer counts are additive only across states, since each
    customer has one state. Rolling up by period and category per customer first makes buyers a plain row count.
    """
    sum_aggs = [
        F.sum("order_count").alias("order_count"),
        F.sum("revenue").alias("revenue"),
    ]
    rollup_columns = ["year", "quarter", "category"]
    levels = [
        period + category
        for period in (["year", "quarter"], ["year"], [])
        for category in (["category"], [])
    ]
    group_columns = ["level", *rollup_columns]
    return (
        lookup(
            with_calendar(facts, dates, "year", "quarter"),
            products.select("product_id", "category"),
            ["product_id"],
        )
        .groupBy("customer_id", *rollup_columns)
        .agg(count("*").alias("order_count"), F.sum("line_total").alias("revenue"))
        .join(customers.select("customer_id", "state"), "customer_id")
        .groupingSets(
            [["customer_id", "state", *level] for level in levels],
            "customer_id",
            "state",
            *rollup_columns,
        )
        .agg(
            concat_matching_names(
                {name: grouping(name) == 0 for name in rollup_columns}
            ).alias("level"),
            *sum_aggs,
        )
        .groupingSets(
            [[*group_columns, "state"], group_columns], *group_columns, "state"
        )
        .agg(
            (grouping("state") == 0).alias("by_state"),
            count("*").alias("buyers"),
            *sum_aggs,
        )
        .withColumn(
            "level",
            concat_ws(",", empty_to_null(col("level")), when(col("by_state"), "state")),
        )
        .select(
            coalesce(empty_to_null(col("level")), lit("total")).alias("grouped_by"),
            *(*rollup_columns, "state", "order_count", "buyers", "revenue"),
        )
    )


def daily_category_sales(
    facts: DataFrame, dates: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate ``revenue`` and ``units`` by ``category`` and ``order_date``. Days without orders are omitted."""
    dated_facts = with_calendar(facts, dates, col("date").alias("order_date"))
    return (
        lookup(dated_facts, products.select("product_id", "category"), ["product_id"])
        .groupBy("category", "order_date")
        .agg(F.sum("line_total").alias("revenue"), F.sum("quantity").alias("units"))
    )


def daily_revenue_trend(
    facts: DataFrame, dates: DataFrame, products: DataFrame
) -> DataFrame:
    """Return gap-filled daily revenue per category, with a 7-day moving average, year-to-date total and 52-week lag."""
    daily_revenue = daily_category_sales(facts, dates, products).drop("units")
    category_window = Window.partitionBy("category").orderBy("order_date")
    ytd_window = Window.partitionBy("category", year("order_date")).orderBy(
        "order_date"
    )
    return fill_missing_days(daily_revenue, ["category"], "order_date").withColumns(
        {
            "average_7d": avg("revenue").over(category_window.rowsBetween(-6, 0)),
            "year_to_date": F.sum("revenue").over(ytd_window),
            "revenue_52w_ago": lag("revenue", 364).over(category_window),
        }
    )


def build_buyer_sketches(
    facts: DataFrame, dates: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the order count and a HyperLogLog ``sketch`` of buyers per category and month, to store and merge later."""
    return (
        lookup(
            with_calendar(facts, dates, "year", "month"),
            products.select("product_id", "category"),
            ["product_id"],
        )
        .groupBy("category", "year", "month")
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg(xxhash64("customer_id"), _SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and yearly (null month) distinct buyers per category from ``build_buyer_sketches`` output."""
    yearly_keys = ["category", "year"]
    return sketches.groupingSets(
        [[*yearly_keys, "month"], yearly_keys], *yearly_keys, "month"
    ).agg(
        F.sum("order_count").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
    )


def order_value_quantiles(
    facts: DataFrame,
    products: DataFrame,
    percentiles: tuple[int, ...] = (25, 50, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Compute approximate percentiles of order value per category.

    Each estimate is an observed value, with a relative rank error of about ``1 / accuracy``.
    """
    priced_orders = facts.filter(col("line_total").isNotNull())
    estimates = percentile_approx(
        "line_total", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        lookup(priced_orders, products.select("product_id", "category"), ["product_id"])
        .groupBy("category")
        .agg(count("*").alias("order_count"), estimates.alias("estimates"))
        .select(
            "category",
            "order_count",
            posexplode("estimates").alias("position", "estimate"),
        )
        .select(
            "category",
            get(lit(list(percentiles)), "position").alias("percentile"),
            "order_count",
            "estimate",
        )
    )
