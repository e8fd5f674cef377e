"""Product revenue and pricing analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    regr_sxx,
    regr_sxy,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillstar.functions.money import from_micros, sum_or_zero, to_micros
from tillstar.functions.parsing import is_finite
from tillstar.operators.dedup import top_per_key
from tillstar.operators.joins import lookup, with_calendar
from tillstar.operators.ordered import sort_into_slices, scan, sum_before
from tillstar.sources.scratch import materialize


def top_products_per_category(
    facts: DataFrame, dates: DataFrame, products: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top products by revenue for each category and month, with their revenue share."""
    group_keys = ["year", "month", "category"]
    sales_df = materialize(
        with_calendar(
            facts.filter(col("line_total").isNotNull()), dates, "year", "month"
        )
        .groupBy("product_id", "year", "month")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(to_micros(col("line_total"))).alias("micros"),
        )
        .join(products.select("product_id", "category"), "product_id"),
        "product-months",
    )
    top_products_df = top_per_key(
        sales_df, group_keys, [desc("micros"), "product_id"], limit
    )
    totals_df = sales_df.groupBy(*group_keys).agg(
        from_micros(F.sum("micros")).alias("total")
    )
    revenue = from_micros(col("micros"))
    return lookup(top_products_df, totals_df, group_keys, match_nulls=True).select(
        *group_keys,
        "place",
        "product_id",
        "units",
        revenue.alias("revenue"),
        try_divide(revenue, "total").alias("revenue_share"),
    )


def abc_classes(
    facts: DataFrame, products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products, sold or not, by revenue and assign ABC classes by the share of higher-ranked products."""
    sales_df = facts.groupBy("product_id").agg(
        F.sum(to_micros(col("line_total"))).alias("micros")
    )
    product_revenue_df = products.join(sales_df, "product_id", "left").select(
        "product_id", zeroifnull("micros").alias("micros")
    )
    ranked_df = sort_into_slices(product_revenue_df, [], [desc("micros"), "product_id"])

    micros = col("micros")
    preceding_micros = col("micros_ahead")
    total_micros = ranked_df.agg(F.sum(micros)).scalar()
    return scan(
        ranked_df,
        [],
        products_ahead=sum_before(lit(1)),
        micros_ahead=sum_before(micros),
    ).select(
        "product_id",
        from_micros(micros).alias("revenue"),
        (col("products_ahead") + 1).alias("place"),
        try_divide(
            from_micros(preceding_micros + micros), from_micros(total_micros)
        ).alias("cumulative_share"),
        when(preceding_micros * 100 < total_micros * a_percent, "A")
        .when(preceding_micros * 100 < total_micros * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def price_paid_versus_list(
    facts: DataFrame, dates: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare actual revenue with revenue at current list prices, by month and category."""
    paid_price = col("unit_price_at_order")
    list_price = col("unit_price")
    quantity = col("quantity")
    list_prices_df = products.filter(is_finite(list_price) & (list_price > 0)).select(
        "product_id", "category", list_price
    )
    return (
        lookup(
            with_calendar(facts.filter(paid_price.isNotNull()), dates, "year", "month"),
            list_prices_df,
            ["product_id"],
        )
        .groupBy("year", "month", "category")
        .agg(
            count("*").alias("order_count"),
            count_if(paid_price < list_price).alias("below_list"),
            F.sum(quantity * paid_price).alias("paid_revenue"),
            F.sum(quantity * list_price).alias("list_revenue"),
        )
        .withColumn("price_index", try_divide("paid_revenue", "list_revenue"))
    )


def price_elasticity(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the least-squares slope of log quantity on log price per category, with product fixed effects.

    Each product's centered sums of squares are computed in one aggregation, which avoids joining the means
    back to the facts. Imputed quantities are excluded because they do not reflect demand.
    """
    price = col("unit_price_at_order")
    observed_df = facts.filter(
        ~col("quantity_was_imputed")
        & (col("quantity") > 0)
        & (price > 0)
        & is_finite(price)
    )
    log_price = log(price)
    log_quantity = log("quantity")
    has_price_variation = F.min(price) < F.max(price)
    slope = try_divide(F.sum("xy"), F.sum("xx"))
    return (
        observed_df.groupBy("product_id")
        .agg(
            count("*").alias("orders"),
            when(has_price_variation, regr_sxy(log_quantity, log_price)).alias("xy"),
            when(has_price_variation, regr_sxx(log_quantity, log_price)).alias("xx"),
        )
        .join(products, "product_id")
        .groupBy("category")
        .agg(
            F.sum("orders").alias("order_count"),
            count("*").alias("product_count"),
            when(F.abs(slope) <= 1e-9, 0.0).otherwise(slope).alias("elasticity"),
        )
    )


def imputation_revenue_impact(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the revenue of imputed orders per category, using each product's most frequent observed quantity."""
    is_imputed = col("quantity_was_imputed")
    quantity = col("quantity")
    order_count = col("orders")
    quantity_mode = F.min(when(~is_imputed, struct(-order_count, quantity))).over(
        Window.partitionBy("product_id")
    )
    return (
        facts.groupBy("product_id", quantity, is_imputed)
        .agg(
            count("*").alias("orders"),
            F.sum("line_total").alias("booked"),
            F.sum("unit_price_at_order").alias("prices"),
        )
        .withColumn("usual", coalesce(quantity_mode["quantity"], lit(1)))
        .filter(is_imputed)
        .join(products, "product_id")
        .groupBy("category")
        .agg(
            F.sum(order_count).alias("imputed_orders"),
            sum_or_zero(when(col("usual") > quantity, order_count)).alias(
                "understated_orders"
            ),
            sum_or_zero("booked").alias("booked_revenue"),
            sum_or_zero(col("usual") * col("prices")).alias("likely_revenue"),
        )
    )
