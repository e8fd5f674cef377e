"""Test data generation, defect injection and sampling for correct distributions and determinism across clusters."""

import math
import re
from collections import Counter
from datetime import date

from pyspark.sql.functions import col

from tests.compare import assert_rows
from tests.shop import read_orders_with_dates, read_rows
from tillstar.functions.parsing import parse_date
from tillstar.operators import synthetic
from tillstar.operators.quality import QualityReport, standard_checks
from tillstar.operators.star import build_star
from tillstar.plans.exports import export_sample
from tillstar.queries import files as queries
from tillstar.queries.inputs import load_warehouse_star
from tillstar.schema import DIMENSIONS, FACT_ORDERS


def assert_within_binomial_bounds(successes, trials, probability):
    assert abs(successes - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def test_generated_orders_match_warehouse_row_count_and_are_uniform(spark, medium_shop):
    orders = queries.generate_raw_tables(spark, medium_shop).toPandas()
    num_customers, num_products, num_orders = (
        len(read_rows(medium_shop, f"wh_{name}"))
        for name in ("customers", "products", "orders")
    )
    assert sorted(orders.order_id) == [f"O{100_000 + i}" for i in range(num_orders)]
    assert set(orders.customer_id) == {f"C{1000 + i}" for i in range(num_customers)}
    assert set(orders.product_id) == {f"P{500 + i}" for i in range(num_products)}
    assert (orders.order_date.min(), orders.order_date.max()) == (
        date(2024, 1, 1),
        date(2025, 5, 15),
    )
    assert orders.unit_price_at_order.between(5, 250).all()
    assert set(orders.quantity) == {1, 2, 3, 4, 5}
    for count in Counter(orders.quantity).values():
        assert_within_binomial_bounds(count, num_orders, 1 / 5)


def test_generates_one_order_for_empty_warehouse(spark, empty_shop):
    assert [
        row[:3] for row in queries.generate_raw_tables(spark, empty_shop).collect()
    ] == [("O100000", "C1000", "P500")]


def test_generated_orders_use_product_price_and_depend_only_on_seed(spark, monkeypatch):
    tables = synthetic.generate_tables(spark, 20, 10, 300)
    joined_df = tables["orders"].join(tables["products"], "product_id")
    assert (
        joined_df.where(
            "unit_price = unit_price_at_order AND unit_price = round(unit_price, 2)"
        ).count()
        == 300
    )

    monkeypatch.setattr(synthetic, "_ROWS_PER_TASK", 7)
    assert_rows(
        synthetic.generate_tables(spark, 20, 10, 300)["orders"], tables["orders"]
    )
    assert (
        synthetic.generate_tables(spark, 20, 10, 300, seed=1)["orders"]
        .intersect(tables["orders"])
        .isEmpty()
    )


def test_star_schema_built_from_dirty_extracts_passes_quality_checks(spark):
    dirty = synthetic.as_dirty_extracts(synthetic.generate_tables(spark, 200, 80, 3000))
    assert (
        dirty["orders"].count() > 3000
        and dirty["customers"].where("email IS NULL").count() > 0
    )
    report = QualityReport.of(build_star(dirty), standard_checks())
    assert report.first_failure is None
    assert [result.row_count for result in report.results[:3]] == [200, 80, 3000]


def test_injected_defects_match_expected_rates_and_preserve_other_values(
    spark, medium_shop
):
    dirty = (
        queries.inject_defects(spark, medium_shop)
        .withColumn("day", parse_date(col("order_date")))
        .toPandas()
    )
    dirty, clean = (
        pdf.set_index("order_id").sort_index()
        for pdf in (dirty, read_orders_with_dates(medium_shop))
    )
    unchanged_columns = ["customer_id", "product_id", "unit_price_at_order"]
    assert dirty[unchanged_columns].equals(
        clean[unchanged_columns]
    ) and dirty.day.equals(clean.date)
    assert (
        dirty.quantity.isna() | (dirty.quantity == clean.quantity.astype(str))
    ).all()
    assert set(dirty.copies) == {1, 2}
    assert_within_binomial_bounds(dirty.quantity.isna().sum(), len(clean), 0.01)
    assert_within_binomial_bounds((dirty.copies == 2).sum(), len(clean), 0.01)
    for count in Counter(
        re.sub("[0-9]", "9", date_str) for date_str in dirty.order_date
    ).values():
        assert_within_binomial_bounds(count, len(clean), 1 / 3)


def test_sample_includes_ten_percent_of_customers_with_all_their_orders(
    spark, any_shop
):
    sample = queries.consistent_star_sample(spark, any_shop).collect()
    orders = read_rows(any_shop, "wh_orders")
    sampled_customer_ids = {row.customer_id for row in sample}
    assert_rows(
        sample,
        [
            order.values()
            for order in orders
            if order["customer_id"] in sampled_customer_ids
        ],
    )
    assert_within_binomial_bounds(
        len(sampled_customer_ids), len({order["customer_id"] for order in orders}), 0.1
    )


def test_sample_includes_exactly_the_referenced_dimension_rows(
    spark, awkward_shop, folder
):
    star = load_warehouse_star(spark, awkward_shop)
    sample = export_sample(star, folder("sample"), fraction=0.3)
    for spec in DIMENSIONS:
        referenced_keys = {row[spec.key] for row in sample[FACT_ORDERS.name].collect()}
        assert referenced_keys
        assert_rows(
            spark.read.parquet(folder(f"sample/{spec.name}")),
            [row for row in star[spec.name].collect() if row[0] in referenced_keys],
        )
