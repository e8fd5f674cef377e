"""The retail data model: the raw extracts and the four star schema tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

Tables = Mapping[str, DataFrame]

# Columns of each raw dataset. All are strings, and the first is the key.
RAW_COLUMNS = {
    "customers": (
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "state",
        "signup_date",
    ),
    "products": ("product_id", "product_name", "category", "unit_price"),
    "orders": (
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        "order_date",
        "unit_price_at_order",
    ),
}

LOADED_AT = "loaded_at"


def raw_schema(dataset: str) -> str:
    """Return the DDL schema of a raw dataset."""
    return ", ".join(f"{name} string" for name in RAW_COLUMNS[dataset])


def feed_schema(dataset: str) -> str:
    """Return the DDL schema of a feed with one raw record per message."""
    return f"feed_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz, {raw_schema(dataset)}"


@dataclass(frozen=True)
class Field:
    """A warehouse column. ``max_length`` is in code points; ``refers_to`` names a foreign key's dimension table."""

    name: str
    type: DataType
    max_length: int | None = None
    refers_to: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """Specification of a star schema table, used for its DDL, load-time casts and merge.

    The first field is the primary key. An ``audited`` table records when each row was first loaded. A table
    that is not ``updatable`` is insert-only.
    """

    name: str
    fields: tuple[Field, ...]
    audited: bool = True
    updatable: bool = True

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        """The columns supplied by the source."""
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        """The non-key columns that a merge may update."""
        return self.columns[1:]

    @property
    def schema(self) -> StructType:
        """The stored schema, including the load timestamp for audited tables."""
        base_schema = StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )
        return (
            base_schema.add(LOADED_AT, TimestampNTZType())
            if self.audited
            else base_schema
        )


DIM_CUSTOMERS = TableSpec(
    "dim_customers",
    (
        Field("customer_id", StringType(), 20),
        Field("first_name", StringType(), 100),
        Field("last_name", StringType(), 100),
        Field("email", StringType(), 255),
        Field("state", StringType(), 2),
        Field("signup_date", DateType()),
        Field("has_valid_email", BooleanType()),
    ),
)

DIM_PRODUCTS = TableSpec(
    "dim_products",
    (
        Field("product_id", StringType(), 20),
        Field("product_name", StringType(), 255),
        Field("category", StringType(), 100),
        Field("unit_price", DoubleType()),
    ),
)

DIM_DATE = TableSpec(
    "dim_date",
    (
        Field("date_key", LongType()),
        Field("date", DateType()),
        Field("year", IntegerType()),
        Field("month", IntegerType()),
        Field("day", IntegerType()),
        Field("quarter", IntegerType()),
        Field("day_of_week", StringType(), 10),
    ),
    audited=False,
    updatable=False,
)

FACT_ORDERS = TableSpec(
    "fact_orders",
    (
        Field("order_id", StringType(), 20),
        Field("customer_id", StringType(), 20, refers_to=DIM_CUSTOMERS.name),
        Field("product_id", StringType(), 20, refers_to=DIM_PRODUCTS.name),
        Field("date_key", LongType(), refers_to=DIM_DATE.name),
        Field("quantity", IntegerType()),
        Field("unit_price_at_order", DoubleType()),
        Field("line_total", DoubleType()),
        Field("quantity_was_imputed", BooleanType()),
    ),
)

DIMENSIONS = (DIM_CUSTOMERS, DIM_PRODUCTS, DIM_DATE)

# In load order: facts come last so that the dimension rows they reference already exist.
STAR_TABLES = (*DIMENSIONS, FACT_ORDERS)
