"""Star schema construction from cleaned data. Tables use natural keys, so building them requires no joins."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    dayofmonth,
    month,
    quarter,
    year,
)

from tillstar.functions.dates import date_key, day_of_key
from tillstar.operators.cleaning import clean_customers, clean_orders, clean_products
from tillstar.operators.frames import kept, union_with_labels
from tillstar.schema import DIM_CUSTOMERS, DIM_DATE, DIM_PRODUCTS, FACT_ORDERS, Tables
from tillstar.settings import CleaningSettings
from tillstar.sources.scratch import materialize


def select_order_facts(orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the fact columns from cleaned orders, followed by ``extra_columns``."""
    return orders.withColumn("date_key", date_key(col("order_date"))).select(
        *FACT_ORDERS.columns, *extra_columns
    )


def build_date_dimension(facts: DataFrame) -> DataFrame:
    """Build the date dimension with one row per distinct date in ``facts``. Gaps between dates are not filled."""
    day = col("date")
    return (
        facts.select("date_key")
        .distinct()
        .withColumn("date", day_of_key(col("date_key")))
        .select(
            "date_key",
            day,
            year(day).alias("year"),
            month(day).alias("month"),
            dayofmonth(day).alias("day"),
            quarter(day).alias("quarter"),
            date_format(day, "EEEE").alias("day_of_week"),
        )
    )


def build_star(
    extracts: Tables,
    cleaning: CleaningSettings = CleaningSettings(),
    sift: bool = False,
) -> Tables:
    """Build the four star schema tables, in load order, from the raw ``customers``, ``products`` and ``orders``.

    ``sift`` enables Bloom filter pre-filtering to avoid shuffling most orders; see ``clean_orders``.
    """
    return _build_star_from_facts(
        select_order_facts(clean_orders(extracts["orders"], cleaning, sift=sift)),
        extracts,
        cleaning,
    )


def build_materialized_star(
    extracts: Tables, cleaning: CleaningSettings = CleaningSettings()
) -> Tables:
    """Like ``build_star``, but materialize the facts to scratch storage so lazy evaluation does not clean them twice."""
    facts = materialize(
        select_order_facts(clean_orders(extracts["orders"], cleaning)), "facts"
    )
    return _build_star_from_facts(facts, extracts, cleaning)


@contextmanager
def kept_star(
    extracts: Tables,
    cleaning: CleaningSettings = CleaningSettings(),
    sift: bool = False,
) -> Iterator[Tables]:
    """Yield cached ``build_star`` tables, so parsing and cleaning run once for all checks and writes in the block.

    Cleaning is deterministic, so a partition recomputed after executor loss contains the same rows that were
    validated. Facts are cached first so that the date dimension is derived from the cached copy.
    """
    star = build_star(extracts, cleaning, sift)
    with ExitStack() as stack:
        for df in reversed(star.values()):
            stack.enter_context(kept(df))
        yield star


def row_counts(tables: Tables) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, computed in a single Spark action."""
    return union_with_labels(
        {name: df.agg(count("*").alias("row_count")) for name, df in tables.items()}
    )


def _build_star_from_facts(
    facts: DataFrame, extracts: Tables, cleaning: CleaningSettings
) -> Tables:
    return {
        DIM_CUSTOMERS.name: clean_customers(extracts["customers"], cleaning),
        DIM_PRODUCTS.name: clean_products(extracts["products"], cleaning),
        DIM_DATE.name: build_date_dimension(facts),
        FACT_ORDERS.name: facts,
    }
