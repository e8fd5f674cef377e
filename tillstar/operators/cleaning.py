"""Clean raw customers, products and orders.

Empty strings become null; nothing is trimmed or case-folded. Deduplication keeps the highest-quality row per key
without merging rows, and breaks ties by ascending raw values, so the result never depends on input order.
Each cleaner requires only the columns it converts, accepts them typed or as strings, and passes others through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from tillstar.functions.parsing import parse_date, parse_decimal, parse_whole
from tillstar.functions.text import first_matching_name, named
from tillstar.operators.dedup import keep_first_per_key, flag_first_per_key
from tillstar.operators.sifting import mark, repeated_keys
from tillstar.settings import DATE_FORMATS, CleaningSettings


def blanks_to_null(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    return rows.replace("", None)


def parse_dates(
    rows: DataFrame, column: str, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Parse a column of mixed-format dates. Values that match none of the formats become null."""
    return rows.withColumn(column, parse_date(_as_string(column), formats))


def parse_numbers(rows: DataFrame, column: str) -> DataFrame:
    """Parse a column of decimal numbers as doubles. Unparseable and non-finite values become null."""
    return rows.withColumn(column, parse_decimal(_as_string(column)))


def flag_present(rows: DataFrame, column: str, flag_column: str) -> DataFrame:
    """Add ``flag_column``, true where ``column`` is not null, so rows with missing values can be retained."""
    return rows.withColumn(flag_column, col(column).isNotNull())


def impute_and_flag(rows: DataFrame, column: str, value: object) -> DataFrame:
    """Fill nulls in ``column`` with ``value`` and flag those rows in ``<column>_was_imputed``."""
    original = col(column)
    return rows.withColumns(
        {
            f"{column}_was_imputed": original.isNull(),
            column: coalesce(original, lit(value)),
        }
    )


def add_line_total(orders: DataFrame) -> DataFrame:
    """Add ``line_total``: quantity times the price paid, unrounded, or null if the price is missing."""
    return orders.withColumn("line_total", col("quantity") * col("unit_price_at_order"))


def deduplicate(
    rows: DataFrame, key: str, *defect_flags: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per key, preferring rows whose ``defect_flags``, given in priority order, are false.

    With ``within``, each distinct value of those columns is deduplicated as a separate batch.
    """
    return keep_first_per_key(
        rows, [key, *within], _dedup_ordering(rows.columns, defect_flags)
    )


def clean_customers(
    raw_df: DataFrame,
    settings: CleaningSettings = CleaningSettings(),
    within: Sequence[str] = (),
) -> DataFrame:
    """Build the customer dimension. Customers without a parseable signup date or an email are retained."""
    is_date_invalid = parse_date(
        _as_string("signup_date"), settings.date_formats
    ).isNull()
    return cast_customers(
        deduplicate(
            blanks_to_null(raw_df), "customer_id", is_date_invalid, within=within
        ),
        settings,
    )


def cast_customers(
    customers: DataFrame, settings: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Parse the signup date and flag non-null emails, without deduplicating."""
    return flag_present(
        parse_dates(customers, "signup_date", settings.date_formats),
        "email",
        "has_valid_email",
    )


def clean_products(
    raw_df: DataFrame,
    settings: CleaningSettings = CleaningSettings(),
    within: Sequence[str] = (),
) -> DataFrame:
    """Build the product dimension. Products without a parseable price are retained to avoid orphaning orders."""
    products = blanks_to_null(raw_df)
    is_price_invalid = parse_decimal(_as_string("unit_price")).isNull()
    if settings.strict:
        products = _fail_on_malformed(
            products,
            col("unit_price").isNotNull() & is_price_invalid,
            "product_id",
            "unit_price",
        )
    return parse_numbers(
        deduplicate(products, "product_id", is_price_invalid, within=within),
        "unit_price",
    )


def parse_orders(
    raw_df: DataFrame, settings: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Parse each order's date and numbers, preserving the raw columns. Supports streaming DataFrames.

    Adds ``parsed_date``, ``parsed_quantity`` and ``parsed_price``; ``malformed``, true if a number is present
    but unparseable; and ``defect``, which is null for a valid row and otherwise the first of ``missing_date``,
    ``bad_date``, ``bad_quantity`` and ``bad_price`` that applies. A missing number is not a defect.
    """
    parsed_df = blanks_to_null(raw_df).withColumns(
        {
            "parsed_date": parse_date(_as_string("order_date"), settings.date_formats),
            "parsed_quantity": parse_whole(_as_string("quantity")),
            "parsed_price": parse_decimal(_as_string("unit_price_at_order")),
        }
    )
    defects = {
        "missing_date": col("order_date").isNull(),
        "bad_date": col("parsed_date").isNull(),
        "bad_quantity": col("quantity").isNotNull() & col("parsed_quantity").isNull(),
        "bad_price": col("unit_price_at_order").isNotNull()
        & col("parsed_price").isNull(),
    }
    flagged_df = parsed_df.withColumns(
        {
            "malformed": defects["bad_quantity"] | defects["bad_price"],
            "defect": first_matching_name(defects),
        }
    )
    if settings.strict:
        return _fail_on_malformed(
            flagged_df, col("malformed"), "order_id", "quantity", "unit_price_at_order"
        )
    return flagged_df


def cast_orders(
    parsed_df: DataFrame, settings: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Return valid ``parse_orders`` rows with typed columns, imputed and flagged quantities, and a line total."""
    column_mapping = {
        "order_date": "parsed_date",
        "quantity": "parsed_quantity",
        "unit_price_at_order": "parsed_price",
    }
    typed_df = (
        parsed_df.filter(col("defect").isNull())
        .withColumns({column: col(source) for column, source in column_mapping.items()})
        .drop(*column_mapping.values(), "malformed", "defect")
    )
    return add_line_total(
        impute_and_flag(typed_df, "quantity", settings.default_quantity)
    )


def clean_orders(
    raw_df: DataFrame,
    settings: CleaningSettings = CleaningSettings(),
    within: Sequence[str] = (),
    sift: bool = False,
) -> DataFrame:
    """Return one valid, typed row per order, or per order and distinct value of the ``within`` columns.

    Deduplication prefers valid rows first, then rows that have a quantity.

    With ``sift``, order IDs are prefiltered so that only potential duplicates are sorted and shuffled. The result
    is the same, but ``raw_df`` is scanned three times, so this is intended for materialized tables.
    """
    if sift:
        orders = blanks_to_null(raw_df)
        fingerprint = mark("order_id", lit(0))
        candidates_df, unique_df = repeated_keys(orders, fingerprint).sift(
            orders, fingerprint
        )
        cleaned_unique_df = cast_orders(parse_orders(unique_df, settings), settings)
        return cleaned_unique_df.unionByName(
            clean_orders(candidates_df, settings, within)
        )
    deduped_df = keep_first_per_key(
        parse_orders(raw_df, settings),
        ["order_id", *within],
        _order_dedup_ordering(raw_df),
    )
    return cast_orders(deduped_df, settings)


def flag_order_defects(
    raw_df: DataFrame, settings: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Run ``parse_orders`` and set ``defect`` to ``duplicate`` on valid rows that deduplication would drop.

    The rows left without a defect are exactly those that ``clean_orders`` keeps.
    """
    flagged_df = flag_first_per_key(
        parse_orders(raw_df, settings),
        ["order_id"],
        _order_dedup_ordering(raw_df),
        "is_best",
    )
    return flagged_df.withColumn(
        "defect", coalesce("defect", when(~col("is_best"), "duplicate"))
    ).drop("is_best")


def _order_dedup_ordering(raw_df: DataFrame) -> list[Column]:
    return _dedup_ordering(
        raw_df.columns, [col("defect").isNotNull(), col("quantity").isNull()]
    )


def _dedup_ordering(
    columns: Sequence[str], defect_flags: Sequence[Column]
) -> list[Column]:
    return [*defect_flags, *(named(name).asc_nulls_last() for name in columns)]


def _as_string(column: str) -> Column:
    return col(column).cast("string")


def _fail_on_malformed(
    rows: DataFrame, is_malformed: Column, *context_columns: str
) -> DataFrame:
    message = concat(lit("malformed number in "), to_json(struct(*context_columns)))
    return rows.filter(when(is_malformed, raise_error(message)).otherwise(True))
