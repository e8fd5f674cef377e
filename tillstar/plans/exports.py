"""Warehouse exports: a denormalized table for dashboards and a sampled star schema for development."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillstar.functions.draws import random_uniform
from tillstar.operators.frames import union_all
from tillstar.operators.joins import lookup, with_calendar
from tillstar.operators.quality import ReconciliationError, measure_orphans
from tillstar.schema import (
    DIM_CUSTOMERS,
    DIM_DATE,
    DIM_PRODUCTS,
    DIMENSIONS,
    FACT_ORDERS,
    Tables,
    TableSpec,
)
from tillstar.session import map_concurrently
from tillstar.sources import files
from tillstar.sources.parquet import overwrite_table


def wide_orders(star: Tables) -> DataFrame:
    """Return one row per fact with date, customer and product attributes; ``complete`` means all three matched."""
    matched = lit(True)
    date_columns = (
        col("date").alias("order_date"),
        "year",
        "month",
        "day_of_week",
        matched.alias("has_date"),
    )
    customers = star[DIM_CUSTOMERS.name].select(
        "customer_id", "state", matched.alias("has_customer")
    )
    products = star[DIM_PRODUCTS.name].select(
        "product_id",
        "product_name",
        "category",
        col("unit_price").alias("list_price"),
        matched.alias("has_product"),
    )
    return (
        with_calendar(
            star[FACT_ORDERS.name], star[DIM_DATE.name], *date_columns, how="left"
        )
        .transform(lookup, customers, ["customer_id"], "left")
        .transform(lookup, products, ["product_id"], "left")
        .select(
            *(
                "order_id",
                "customer_id",
                "product_id",
                "quantity",
                "line_total",
                "quantity_was_imputed",
            ),
            *(
                "order_date",
                "year",
                "month",
                "day_of_week",
                "state",
                "product_name",
                "category",
                "list_price",
            ),
            (col("has_date") & col("has_customer") & col("has_product"))
            .isNotNull()
            .alias("complete"),
        )
    )


def export_wide_orders(star: Tables, folder: str) -> DataFrame:
    """Overwrite ``wide_orders`` in ``folder``, partitioned by year and month, and return the written table."""
    return overwrite_table(
        wide_orders(star), files.join(folder, "wide_orders"), split_by=["year", "month"]
    )


def export_sample(
    star: Tables, folder: str, fraction: float = 0.1, seed: int = 42
) -> Tables:
    """Write a star schema with all orders for a ``fraction`` of customers and the dimension rows they reference.

    Sampling depends only on the seed and customer ID, so later runs select the same customers.
    """
    facts = star[FACT_ORDERS.name]
    in_sample = random_uniform(seed, "sample", col("customer_id")) < fraction
    sampled_facts = overwrite_table(
        facts.filter(in_sample), files.join(folder, FACT_ORDERS.name)
    )

    def export_dimension(spec: TableSpec) -> tuple[str, DataFrame]:
        dimension = star[spec.name]
        referenced = dimension.join(
            sampled_facts.select(spec.key).distinct(), spec.key, "left_semi"
        )
        exported = overwrite_table(referenced, files.join(folder, spec.name))
        before, after = union_all(
            measure_orphans(sampled_facts, spec.key, df, spec.key)
            for df in (dimension, exported)
        ).collect()
        if before.orphan_rows != after.orphan_rows:
            raise ReconciliationError(
                f"sampling left facts without their {spec.name} row"
            )
        return spec.name, exported

    return {
        **dict(map_concurrently(facts.sparkSession, export_dimension, DIMENSIONS)),
        FACT_ORDERS.name: sampled_facts,
    }
