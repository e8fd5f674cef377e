"""Customer RFM, retention and reorder analytics. Facts with no matching date dimension row are excluded."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    datediff,
    floor,
    inline,
    lag,
    lit,
    median,
    trunc,
    when,
)

from tillstar.functions.dates import month_index
from tillstar.functions.money import from_micros, sum_or_zero, to_micros
from tillstar.operators.frames import records
from tillstar.operators.joins import with_calendar
from tillstar.operators.ordered import sort_into_slices, scan, sum_before
from tillstar.sources.scratch import materialize_with_metrics


def compute_rfm(facts: DataFrame, dates: DataFrame, as_of: date) -> DataFrame:
    """Compute ``recency_days``, ``order_count`` and ``spend`` per buyer from orders before ``as_of``."""
    return (
        with_calendar(facts, dates.filter(col("date") < as_of), "date")
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("date")).alias("recency_days"),
            count("*").alias("order_count"),
            from_micros(sum_or_zero(to_micros(col("line_total")))).alias("spend"),
        )
    )


def rfm_scores(
    facts: DataFrame, dates: DataFrame, as_of: date, grades: int = 5
) -> DataFrame:
    """Assign RFM scores from 1 to ``grades`` based on the fraction of buyers ranked strictly lower.

    Ties receive the same score. Only distinct metric values are ranked, to find the threshold for each score.
    """
    rank_exprs = {
        "r_score": -col("recency_days"),
        "f_score": col("order_count"),
        "m_score": col("spend"),
    }
    rfm_df, metrics = materialize_with_metrics(
        compute_rfm(facts, dates, as_of), "buyers", count=count("*")
    )
    histogram_df = (
        rfm_df.select(
            inline(
                records(
                    {"name": name, "merit": expr.cast("double")}
                    for name, expr in rank_exprs.items()
                )
            )
        )
        .groupBy("name", "merit")
        .count()
    )
    thresholds = (
        scan(
            sort_into_slices(histogram_df, ["name"], ["merit"]),
            ["name"],
            worse=sum_before(col("count")),
        )
        .groupBy(
            "name", (floor(col("worse") * grades / metrics["count"]) + 1).alias("score")
        )
        .agg(F.min("merit").alias("merit"))
        .collect()
    )

    def build_score_expr(name: str) -> Column:
        candidate_scores = [
            when(rank_exprs[name] >= row.merit, row.score)
            for row in thresholds
            if row.name == name
        ]
        return array_max(array(lit(1), *candidate_scores))

    return rfm_df.withColumns({name: build_score_expr(name) for name in rank_exprs})


def cohort_retention(
    facts: DataFrame, dates: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute retention and cumulative revenue per customer, by signup cohort and months since signup."""
    members_df = customers.filter(col("signup_date").isNotNull()).select(
        "customer_id", trunc("signup_date", "month").alias("cohort_month")
    )
    cohort_sizes_df = members_df.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("month_offset")
    return (
        with_calendar(facts, dates, month_index(col("date")).alias("order_month"))
        .groupBy("customer_id", "order_month")
        .agg(F.sum("line_total").alias("revenue"))
        .join(members_df, "customer_id")
        .withColumn(
            "month_offset", col("order_month") - month_index(col("cohort_month"))
        )
        .filter(col("month_offset") >= 0)
        .groupBy("cohort_month", "month_offset")
        .agg(
            count("*").alias("active_customers"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .join(cohort_sizes_df, "cohort_month")
        .select(
            *("cohort_month", "month_offset", "cohort_size", "active_customers"),
            (col("active_customers") / col("cohort_size")).alias("retention"),
            "revenue",
            (F.sum("revenue").over(cumulative_window) / col("cohort_size")).alias(
                "cumulative_value"
            ),
        )
    )


def reorder_intervals(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute the median and maximum number of days between consecutive order dates for each buyer.

    Orders are first deduplicated by customer and date, so even a high-volume account has at most one row per day.
    """
    previous_date = lag("date").over(Window.partitionBy("customer_id").orderBy("date"))
    return (
        with_calendar(facts, dates, "date")
        .select("customer_id", "date")
        .distinct()
        .withColumn("gap", datediff("date", previous_date))
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            median("gap").alias("median_gap"),
            F.max("gap").alias("longest_gap"),
        )
    )
