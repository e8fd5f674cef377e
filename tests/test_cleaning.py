"""Test parsing, deduplication and star schema construction. The corrupt values are synthetic."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.compare import assert_rows
from tillstar.functions.dates import day_of_key, hour_start, time_bucket_index
from tillstar.functions.money import from_micros, ratio_to_cents, to_micros
from tillstar.functions.parsing import parse_date, parse_decimal, parse_whole
from tillstar.operators.cleaning import (
    clean_customers,
    clean_orders,
    clean_products,
    flag_order_defects,
    cast_orders,
)
from tillstar.operators.recovery import recover_orders
from tillstar.operators.star import build_date_dimension, select_order_facts
from tillstar.queries.inputs import table
from tillstar.schema import raw_schema
from tillstar.settings import CleaningSettings


@pytest.fixture
def check(frame):
    """Return ``check(column_fn, {input: expected})``, which asserts a column function's output for each input."""

    def assert_outputs(column_fn, cases, input_type="string"):
        input_df = frame([(value,) for value in cases], f"given {input_type}")
        assert (
            dict(input_df.select("given", column_fn(col("given"))).collect()) == cases
        )

    return assert_outputs


def test_date_separator_determines_day_month_order(check):
    check(
        parse_date,
        {
            "2023-03-07": date(2023, 3, 7),
            "07/03/2023": date(2023, 7, 3),
            "07-03-2023": date(2023, 3, 7),
        },
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_malformed_or_invalid_dates_parse_to_null(check, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    invalid_dates = [
        "2023-3-7",
        "3/7/2023",
        "2023-02-30",
        "2023-03-07 08:00:00",
        " 2023-03-07",
        "2023-03-07\n",
        "0000-01-01",
        "+12023-03-07",
        "",
        None,
    ]
    check(parse_date, dict.fromkeys(invalid_dates))


def test_date_formats_are_configurable(check):
    check(
        lambda text: parse_date(text, ["d.M.yyyy", "dd MMM yyyy"]),
        {
            "7.3.2023": date(2023, 3, 7),
            "07 Mar 2023": date(2023, 3, 7),
            "7x3x2023": None,
        },
    )
    with pytest.raises(ValueError, match="may only use"):
        parse_date(lit(""), ["yy-MM-dd"])


def test_only_valid_date_keys_convert_to_dates(check):
    invalid_keys = [20230229, 20241301, 20240100, 0, -20240101, 10**12, None]
    check(
        day_of_key,
        {
            20240229: date(2024, 2, 29),
            1_01_01: date(1, 1, 1),
            **dict.fromkeys(invalid_keys),
        },
        "bigint",
    )


def test_parses_integers(check):
    check(
        parse_whole,
        {
            " +007 ": 7,
            "-2147483648": -(2**31),
            **dict.fromkeys(["2147483648", "2.0", "\t2", "٢", ""]),
        },
    )


def test_parses_decimals(check):
    invalid_decimals = ["$4.5", "4,5", "NaN", "1e999", "1d", ".", "1.2.3", ".e1"]
    check(
        parse_decimal,
        {" .5": 0.5, "5.": 5.0, "-1E2": -100.0, **dict.fromkeys(invalid_decimals)},
    )


def test_amounts_round_to_six_decimals_at_any_magnitude(check):
    cases = {0.1 + 0.2: 0.3, -0.0000016: -0.000002, 1e15: 1e15, None: None}
    check(lambda amount: from_micros(to_micros(amount)), cases, "double")


def test_ratio_to_cents_rounds_half_away_from_zero(check):
    cases = {
        1_005_000_000: 1.01,
        1_004_999_999: 1.0,
        -1_005_000_000: -1.01,
        0: 0.0,
        None: None,
    }
    check(lambda numerator: ratio_to_cents(numerator, lit(10**9)), cases, "bigint")


def test_hour_start_and_time_buckets_ignore_session_time_zone(check):
    in_dst_gap = datetime(2025, 3, 9, 2, 59, 59, 999_999)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000)
    check(
        hour_start,
        {in_dst_gap: datetime(2025, 3, 9, 2), before_epoch: datetime(1969, 12, 31, 23)},
        "timestamp_ntz",
    )
    check(
        lambda timestamp: time_bucket_index(timestamp, timedelta(hours=1)),
        {datetime(1970, 1, 2, 1): 25, before_epoch: -1},
        "timestamp_ntz",
    )


def test_keeps_customers_with_missing_email_or_invalid_date(frame):
    raw_df = frame(
        [
            ("C1", "not an email", "soon"),
            ("C2", None, "2024-01-02"),
            ("C2", "", "2024-01-02"),
        ],
        "customer_id string, email string, signup_date string",
    )
    assert_rows(
        clean_customers(raw_df),
        [("C1", "not an email", None, True), ("C2", None, date(2024, 1, 2), False)],
    )


def test_deduplication_does_not_mix_values_across_rows(frame):
    raw_df = frame(
        [("P1", "a", "x", "free"), ("P1", "c", None, "2"), ("P1", None, "y", "1")],
        raw_schema("products"),
    )
    assert_rows(clean_products(raw_df), [("P1", "c", None, 2.0)])


def test_deduplication_prefers_valid_rows_then_non_null_quantity(frame):
    raw_df = frame(
        [
            ("O1", "A", "P", "1", "draft", "2"),
            ("O1", "B", "P", None, "2024-02-29", "2"),
            ("O1", "C", "P", "3", "2024-02-29", "2"),
        ],
        raw_schema("orders"),
    )
    assert_rows(
        select_order_facts(clean_orders(raw_df)),
        [("O1", "C", "P", 20240229, 3, 2.0, 6.0, False)],
    )


def test_accepts_typed_input_and_preserves_extra_columns(frame):
    raw_df = frame(
        [
            ("O1", None, date(2024, 1, 1), 10.0, "gift"),
            ("O2", 2, date(2024, 1, 1), None, None),
        ],
        "order_id string, quantity int, order_date date, unit_price_at_order double, `a.note` string",
    )
    cleaned_df = clean_orders(raw_df).select(
        "order_id", "quantity", "quantity_was_imputed", "line_total", "`a.note`"
    )
    assert_rows(
        cleaned_df, [("O1", 1, True, 10.0, "gift"), ("O2", 2, False, None, None)]
    )
    assert (
        clean_orders(raw_df, CleaningSettings(default_quantity=3))
        .agg(F.sum("line_total"))
        .first()[0]
        == 30.0
    )


def test_strict_mode_raises_even_on_rows_dropped_by_deduplication(frame):
    orders_df = frame(
        [
            ("O1", "C", "P", "1", "2024-01-01", "2"),
            ("O1", "C", "P", "2.5", "2024-01-01", "2"),
        ],
        raw_schema("orders"),
    )
    products_df = frame(
        [("P1", "a", "x", "1"), ("P1", "a", "x", "$1"), ("P2", "b", "x", "")],
        raw_schema("products"),
    )
    strict_settings = CleaningSettings(strict=True)
    with pytest.raises(SparkRuntimeException, match=r"malformed number.*2\.5"):
        clean_orders(orders_df, strict_settings).count()
    with pytest.raises(SparkRuntimeException, match="malformed number.*P1"):
        clean_products(products_df, strict_settings).count()
    assert (
        clean_products(products_df.filter("product_id = 'P2'"), strict_settings).count()
        == 1
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_defect_flagging_and_cleaning_accept_same_rows(
    spark, awkward_shop, many_tasks, partitions
):
    raw_df = table(spark, awkward_shop, "raw_orders")
    flagged_df = flag_order_defects(raw_df.repartition(partitions))
    assert flagged_df.count() == raw_df.count()
    assert_rows(cast_orders(flagged_df), clean_orders(raw_df.union(raw_df)))


def test_date_dimension_has_only_days_with_facts(frame):
    dates_df = build_date_dimension(
        frame([(20240229,), (20240229,), (20241231,)], "date_key int")
    )
    assert_rows(
        dates_df,
        [
            (20240229, date(2024, 2, 29), 2024, 2, 29, 1, "Thursday"),
            (20241231, date(2024, 12, 31), 2024, 12, 31, 4, "Tuesday"),
        ],
    )


def test_recovers_only_unambiguous_formatting_errors(frame):
    orders = [
        ("timed", "2", " 3/7/2024 09:15:00", "5"),
        ("compact", "2.0", "20240307", "$5"),
        ("comma", None, "7-3-2024", "4,5"),
        ("thousands", "2", "2024-03-07", "1,000"),
        ("fraction", "2.5", "2024-03-07", "5"),
        ("blank", " ", "2024-03-07", "5"),
        ("draft", "2", "draft", "5"),
        ("resent", "2", "2024-03-07", "$5"),
        ("resent", "2", "2024-03-07", "5"),
        (None, "2", "2024-03-07", "$5"),
    ]
    raw_df = frame(
        [(order_id, "C", "P", *values) for order_id, *values in orders],
        raw_schema("orders"),
    )
    assert_rows(
        recover_orders(raw_df).select(
            "order_id", "date_key", "line_total", "quantity_was_imputed"
        ),
        [
            ("timed", 20240307, 10.0, False),
            ("compact", 20240307, 10.0, False),
            ("comma", 20240307, 4.5, True),
        ],
    )
