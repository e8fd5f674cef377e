"""Rebuild the list price history that upserts overwrite from dated extracts, and summarise sales at each price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from tillstar.functions.money import sum_or_zero
from tillstar.operators.cleaning import clean_products
from tillstar.operators.conform import is_rejected
from tillstar.operators.joins import with_calendar
from tillstar.operators.ordered import last_before, sort_into_slices, scan
from tillstar.schema import DIM_PRODUCTS
from tillstar.settings import CleaningSettings

_PRODUCT_KEY = ["product_id"]
_VERSION_COLUMNS = ["version", "list_price", "valid_from", "valid_to"]


def build_price_history(
    products: DataFrame,
    extracts: DataFrame,
    cleaning: CleaningSettings = CleaningSettings(),
) -> DataFrame:
    """Build an SCD Type 2 list price history, with one row per product and price version.

    ``extracts`` holds raw products with an ``extract_date``, which sets ``valid_from`` and ``valid_to``. Each extract
    is cleaned independently, and rows that a load would reject are excluded. The warehouse's ``products`` are the
    baseline that precedes all extracts. A product missing from an extract keeps its previous price.
    """
    cleaned = clean_products(extracts, cleaning, within=["extract_date"])
    accepted = cleaned.filter(~is_rejected(cleaned, DIM_PRODUCTS))
    price_snapshots = accepted.selectExpr(
        "product_id", "unit_price AS list_price", "extract_date AS valid_from"
    ).unionByName(
        products.selectExpr("product_id", "unit_price AS list_price"),
        allowMissingColumns=True,
    )
    # A product has at most one row per day, so window partitions stay small.
    product_window = Window.partitionBy(_PRODUCT_KEY).orderBy(
        asc_nulls_first("valid_from")
    )
    price = struct("list_price")
    return (
        price_snapshots.withColumn(
            "is_change", ~price.eqNullSafe(lag(price).over(product_window))
        )
        .filter("is_change")
        .withColumns(
            {
                "version": row_number().over(product_window),
                "valid_to": lead("valid_from").over(product_window),
            }
        )
        .select(*_PRODUCT_KEY, *_VERSION_COLUMNS)
    )


def sales_at_list_prices(
    price_history: DataFrame, facts: DataFrame, dates: DataFrame
) -> DataFrame:
    """Add sales metrics to each price version from ``build_price_history``.

    The metrics are the number of priced orders, the number sold below list price, and revenue at paid and list prices.
    Orders and price changes are unioned into one sorted timeline. This spreads a skewed product's orders across tasks
    and avoids joining each order to every price version of its product.
    """
    sales = (
        with_calendar(facts.dropna(subset="unit_price_at_order"), dates, "date")
        .groupBy("product_id", "date", col("unit_price_at_order").alias("paid"))
        .agg(count("*").alias("orders"), F.sum("quantity").alias("units"))
    )
    price_changes = price_history.select(
        "product_id",
        col("valid_from").alias("date"),
        struct(*_VERSION_COLUMNS).alias("change"),
    )
    timeline = sort_into_slices(
        price_changes.unionByName(sales, allowMissingColumns=True),
        _PRODUCT_KEY,
        [asc_nulls_first(c) for c in ("date", "paid")],
    )
    orders, units, paid_price, list_price = map(
        col, ("orders", "units", "paid", "list_price")
    )
    return (
        scan(timeline, _PRODUCT_KEY, last_change=last_before(col("change")))
        .withColumn("change", coalesce("change", "last_change"))
        .filter(col("change").isNotNull())
        .select("product_id", "change.*", orders, units, paid_price)
        .groupBy(*_PRODUCT_KEY, *_VERSION_COLUMNS)
        .agg(
            sum_or_zero(orders).alias("order_count"),
            sum_or_zero(when(paid_price < list_price, orders)).alias("below_list"),
            sum_or_zero(units * paid_price).alias("paid_revenue"),
            sum_or_zero(units * list_price).alias("list_revenue"),
        )
    )
