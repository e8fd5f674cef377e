"""The four standard reports. Each excludes facts with no matching row in a dimension it needs.

``order_id`` is the fact table's primary key, so row counts equal distinct order counts and are additive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last

from tillstar.functions.money import (
    MICROS_PER_UNIT,
    from_micros,
    ratio_to_cents,
    sum_or_zero,
    to_micros,
)
from tillstar.operators.joins import with_calendar
from tillstar.schema import STAR_TABLES, Tables


def build_standard_reports(
    star: Tables, customer_spend: DataFrame | None = None
) -> Tables:
    """Return all four reports, keyed by name. Three of them reuse a cached ``spend_per_customer`` result if given."""
    customers, products, dates, facts = (star[spec.name] for spec in STAR_TABLES)
    return {
        "monthly_revenue_by_category": monthly_revenue_by_category(
            facts, dates, products
        ),
        "revenue_by_state": revenue_by_state(facts, customers),
        "top_customers_by_lifetime_value": top_customers_by_lifetime_value(
            facts, customers
        ),
        "imputation_rate": imputation_rate(facts, customer_spend),
    }


def monthly_revenue_by_category(
    facts: DataFrame, dates: DataFrame, products: DataFrame
) -> DataFrame:
    """Return revenue and order count per month and category, sorted by descending revenue within each month."""
    return sum_by_category(monthly_product_sales(facts, dates), products)


def monthly_product_sales(
    facts: DataFrame, dates: DataFrame, *extra_group_columns: str
) -> DataFrame:
    """Aggregate ``revenue`` and ``orders`` by product, year, month and any ``extra_group_columns``."""
    return (
        with_calendar(facts, dates, "year", "month")
        .groupBy("product_id", "year", "month", *extra_group_columns)
        .agg(F.sum("line_total").alias("revenue"), count("*").alias("orders"))
    )


def sum_by_category(product_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up ``monthly_product_sales`` into the monthly report, using each product's current category."""
    return (
        product_sales.join(products, "product_id")
        .groupBy("year", "month", "category")
        .agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("order_count"))
        .orderBy("year", "month", desc_nulls_last("revenue"), "category")
    )


def revenue_by_state(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each state's order count, revenue and revenue per buyer, sorted by descending revenue."""
    return (
        spend_per_customer(facts)
        .join(customers, "customer_id")
        .groupBy("state")
        .agg(
            F.sum("orders").alias("order_count"),
            from_micros(F.sum("spend")).alias("revenue"),
            ratio_to_cents(F.sum("spend"), count("*") * MICROS_PER_UNIT).alias(
                "revenue_per_customer"
            ),
        )
        .orderBy(desc_nulls_last("revenue"), "state")
    )


def top_customers_by_lifetime_value(
    facts: DataFrame, customers: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the top customers by spend, with order count and average order value. Ties go to the smaller id."""
    spend = col("spend")
    return (
        spend_per_customer(facts)
        .join(customers, "customer_id")
        .orderBy(spend.desc_nulls_last(), "customer_id")
        .limit(limit)
        .select(
            "customer_id",
            "first_name",
            "last_name",
            "state",
            from_micros(spend).alias("lifetime_value"),
            col("orders").alias("total_orders"),
            ratio_to_cents(spend, col("orders") * MICROS_PER_UNIT).alias(
                "avg_order_value"
            ),
        )
    )


def imputation_rate(
    facts: DataFrame, customer_spend: DataFrame | None = None
) -> DataFrame:
    """Return one row with the count and percentage of facts with an imputed quantity; both are null for an empty table.

    If a ``spend_per_customer`` result is given, its counts are summed to avoid rescanning the fact table.
    """
    if customer_spend is None:
        df = facts
        total_count = count("*")
        imputed_count = _count_imputed_orders()
    else:
        df = customer_spend
        total_count = sum_or_zero("orders")
        imputed_count = F.sum("imputed")
    return df.agg(
        total_count.alias("total_rows"),
        imputed_count.alias("imputed_rows"),
        ratio_to_cents(imputed_count * 100, total_count).alias("imputed_pct"),
    )


def spend_per_customer(facts: DataFrame) -> DataFrame:
    """Aggregate ``orders`` and exact ``spend`` in micros per customer. Orders with a null customer form one group.

    If the facts have a ``quantity_was_imputed`` column, ``imputed`` counts the flagged orders.
    """
    imputed_aggs = (
        [_count_imputed_orders().alias("imputed")]
        if "quantity_was_imputed" in facts.columns
        else []
    )
    return facts.groupBy("customer_id").agg(
        F.sum(to_micros(col("line_total"))).alias("spend"),
        count("*").alias("orders"),
        *imputed_aggs,
    )


def _count_imputed_orders() -> Column:
    return F.sum(col("quantity_was_imputed").eqNullSafe(True).cast("long"))
