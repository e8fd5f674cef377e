"""Synthetic retail data of any size for load tests, either clean or with realistic data quality defects.

Every value is a deterministic function of the seed and the row number or key. Each order can therefore derive its
product's price directly, so generation requires no joins or shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, date_add, explode, lit, sequence, when

from tillstar.functions.draws import random_int, random_uniform, random_choice
from tillstar.operators.joins import with_calendar
from tillstar.schema import RAW_COLUMNS, Tables
from tillstar.settings import DATE_FORMATS

# Sample values for generated customers and products.
_FIRST_NAMES = (
    "Ada",
    "Bruno",
    "Carmen",
    "Dev",
    "Elif",
    "Farid",
    "Greta",
    "Hugo",
    "Imani",
    "Jun",
    "Kai",
    "Lena",
)
_LAST_NAMES = (
    "Abara",
    "Berg",
    "Costa",
    "Dubois",
    "Eze",
    "Fischer",
    "Gupta",
    "Haddad",
    "Ito",
    "Jansen",
    "Novak",
)
_STATES = ("CA", "CO", "MA", "MI", "MN", "NY", "OR", "PA", "TN", "TX", "UT", "VA")
_CATEGORIES = (
    "Audio",
    "Bath",
    "Garden",
    "Lighting",
    "Luggage",
    "Stationery",
    "Tools",
    "Toys",
)

_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class DefectConfig:
    """The null rate, duplicate rate and date formats used to inject defects."""

    missing_rate: float = 0.01
    repeat_rate: float = 0.01
    date_formats: tuple[str, ...] = DATE_FORMATS


def generate_tables(
    spark: SparkSession, customers: int, products: int, orders: int, seed: int = 42
) -> Tables:
    """Generate clean, typed ``customers``, ``products`` and ``orders`` with the raw columns and valid foreign keys."""
    if min(customers, products, orders) < 1:
        raise ValueError("each table needs at least one row")
    row_id = col("id")

    def sample_int(limit: int, salt: str) -> Column:
        return random_int(limit, seed, salt, row_id)

    def sample_date(start_date: date, max_offset_days: int, salt: str) -> Column:
        return date_add(
            lit(start_date), sample_int(max_offset_days + 1, salt).cast("int")
        )

    def get_unit_price(product_index: Column) -> Column:
        return (500 + random_int(24_501, seed, "price in cents", product_index)) / 100

    category = random_choice(_CATEGORIES, seed, "category", row_id)
    return {
        "customers": _generate_range(spark, customers).select(
            _customer_id(row_id),
            random_choice(_FIRST_NAMES, seed, "first name", row_id).alias("first_name"),
            random_choice(_LAST_NAMES, seed, "last name", row_id).alias("last_name"),
            concat(lit("shopper"), row_id, lit("@shop.example")).alias("email"),
            random_choice(_STATES, seed, "state", row_id).alias("state"),
            sample_date(date(2023, 1, 1), 900, "signup").alias("signup_date"),
        ),
        "products": _generate_range(spark, products).select(
            _product_id(row_id),
            concat(category, lit(" article "), row_id).alias("product_name"),
            category.alias("category"),
            get_unit_price(row_id).alias("unit_price"),
        ),
        "orders": _generate_range(spark, orders).select(
            concat(lit("O"), row_id + 100_000).alias("order_id"),
            _customer_id(sample_int(customers, "customer")),
            _product_id(sample_int(products, "product")),
            (sample_int(5, "quantity") + 1).cast("int").alias("quantity"),
            sample_date(date(2024, 1, 1), 500, "order date").alias("order_date"),
            get_unit_price(sample_int(products, "product")).alias(
                "unit_price_at_order"
            ),
        ),
    }


def inject_defects(
    rows: DataFrame,
    key: str,
    nullable_col: str,
    date_col: str,
    defects: DefectConfig = DefectConfig(),
    seed: int = 42,
) -> DataFrame:
    """Inject nulls into ``nullable_col``, mix date formats in ``date_col``, and duplicate some rows."""
    row_key = col(key)
    formatted_dates = [
        F.date_format(date_col, date_format) for date_format in defects.date_formats
    ]
    keep_value = random_uniform(seed, "missing", row_key) >= defects.missing_rate
    num_copies = when(
        random_uniform(seed, "repeat", row_key) < defects.repeat_rate, 2
    ).otherwise(1)
    return (
        rows.withColumn(nullable_col, when(keep_value, col(nullable_col)))
        .withColumn(date_col, random_choice(formatted_dates, seed, "spelling", row_key))
        .withColumn("_copy", explode(sequence(lit(1), num_copies)))
        .drop("_copy")
    )


def dirty_orders(
    facts: DataFrame,
    dim_date: DataFrame,
    defects: DefectConfig = DefectConfig(),
    seed: int = 42,
) -> DataFrame:
    """Convert facts that match the date dimension back into a raw orders extract with injected defects."""
    orders = with_calendar(facts, dim_date, col("date").alias("order_date")).select(
        *RAW_COLUMNS["orders"]
    )
    return inject_defects(orders, "order_id", "quantity", "order_date", defects, seed)


def as_dirty_extracts(tables: Tables, seed: int = 42) -> Tables:
    """Simulate source extracts by injecting null emails and quantities, mixed date formats and duplicate rows."""
    customer_defects = DefectConfig(missing_rate=0.03, repeat_rate=0.025)
    return {
        "customers": inject_defects(
            tables["customers"],
            "customer_id",
            "email",
            "signup_date",
            customer_defects,
            seed,
        ),
        "products": tables["products"],
        "orders": inject_defects(
            tables["orders"], "order_id", "quantity", "order_date", DefectConfig(), seed
        ),
    }


def _generate_range(spark: SparkSession, count: int) -> DataFrame:
    return spark.range(
        count,
        numPartitions=max(
            spark.sparkContext.defaultParallelism, count // _ROWS_PER_TASK
        ),
    )


def _customer_id(number: Column) -> Column:
    return concat(lit("C"), number + 1000).alias("customer_id")


def _product_id(number: Column) -> Column:
    return concat(lit("P"), number + 500).alias("product_id")
