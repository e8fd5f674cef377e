"""Tests that each model beats a baseline on held-out orders, avoids data leakage and is reproducible."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, lower

from tests import shop
from tests.compare import assert_rows
from tests.shop import read_orders_with_dates, read_rows
from tillstar.models.categories import CategoryModel
from tillstar.models.outliers import score_orders
from tillstar.models.recommendations import recommend
from tillstar.models.rules import as_checks, suggest_rules
from tillstar.models.segments import SegmentModel
from tillstar.operators.quality import QualityReport
from tillstar.queries import predictions
from tillstar.queries.inputs import SCHEMAS, load_warehouse_star
from tillstar.queries.predictions import LAST_FOUR_WEEKS, LAST_QUARTER
from tillstar.queries.registry import all_queries
from tillstar.schema import FACT_ORDERS

MODELS = [
    query
    for query in all_queries().values()
    if query.__module__ == predictions.__name__
]


def roc_auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.mark.parametrize("query", MODELS)
def test_empty_input_returns_no_predictions(spark, empty_shop, query):
    assert query(spark, empty_shop).collect() == []


@pytest.mark.parametrize("query", MODELS)
def test_predictions_are_independent_of_row_order_and_partitioning(
    spark, awkward_shop, tmp_path, configure, query
):
    expected = query(spark, awkward_shop).collect()
    assert expected
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    reversed_dir = shop.write(
        {name: rows[::-1] for name, rows in shop.generate_edge_case_tables().items()},
        tmp_path,
    )
    assert sorted(query(spark, reversed_dir).collect(), key=repr) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize(
    ("query", "cut_off", "columns"),
    [
        (
            predictions.learned_quantity_fill,
            LAST_QUARTER,
            ["order_id", "predicted_quantity"],
        ),
        (
            predictions.repeat_purchase_model,
            LAST_QUARTER,
            ["customer_id", "probability"],
        ),
        (
            predictions.customer_value_forecast,
            LAST_QUARTER,
            ["customer_id", "predicted_spend"],
        ),
        (
            predictions.product_recommendations,
            LAST_QUARTER,
            ["customer_id", "place", "product_id"],
        ),
        (
            predictions.category_demand_forecast,
            LAST_FOUR_WEEKS,
            ["category", "forecast_date", "forecast_units"],
        ),
    ],
)
def test_holdout_orders_do_not_leak_into_predictions(
    spark, small_shop, tmp_path, query, cut_off, columns
):
    tables = {name: read_rows(small_shop, name) for name in SCHEMAS}
    train_orders = [
        order
        for order in tables["wh_orders"]
        if order["date_key"] < int(f"{cut_off:%Y%m%d}")
    ]
    test_orders = [
        order
        for order in tables["wh_orders"]
        if order["date_key"] >= int(f"{cut_off:%Y%m%d}")
    ]
    tables["wh_orders"] = train_orders + [
        {**order, "quantity": 77, "line_total": 7777.0} for order in test_orders[::4]
    ]
    perturbed_dir = shop.write(
        {name: [tuple(row.values()) for row in rows] for name, rows in tables.items()},
        tmp_path,
    )
    predicted = set(query(spark, perturbed_dir).select(*columns).collect())
    assert predicted and predicted <= set(
        query(spark, small_shop).select(*columns).collect()
    )


def test_quantity_imputation_beats_product_median_baseline(spark, medium_shop):
    predicted = (
        predictions.learned_quantity_fill(spark, medium_shop)
        .toPandas()
        .set_index("order_id")
    )
    observed = (
        read_orders_with_dates(medium_shop)
        .query("not quantity_was_imputed")
        .set_index("order_id")
    )
    train = observed[observed.date < LAST_QUARTER]
    test = observed[observed.date >= LAST_QUARTER]
    imputed_ids = [
        order["order_id"]
        for order in read_rows(medium_shop, "wh_orders")
        if order["quantity_was_imputed"]
    ]
    assert predicted.role.to_dict() == {
        **dict.fromkeys(imputed_ids, "fill"),
        **dict.fromkeys(test.index, "test"),
    }
    assert predicted.predicted_quantity.between(1, 100).all()

    medians = test.product_id.map(
        train.groupby("product_id").quantity.quantile(0.5, interpolation="lower")
    ).fillna(1)
    assert (predicted.predicted_quantity - test.quantity).abs().mean() < 0.9 * (
        medians - test.quantity
    ).abs().mean()


def test_repeat_purchase_model_beats_recency_and_constant_baselines(spark, medium_shop):
    predicted = (
        predictions.repeat_purchase_model(spark, medium_shop)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    orders = read_orders_with_dates(medium_shop)
    last_order_date = (
        orders[orders.date < LAST_QUARTER].groupby("customer_id").date_key.max()
    )
    repurchased = last_order_date.index.to_series().isin(
        orders[orders.date >= LAST_QUARTER].customer_id
    )
    assert predicted.bought_again.equals(repurchased)
    assert roc_auc(predicted.probability, repurchased) > roc_auc(
        last_order_date, repurchased
    )
    assert ((predicted.probability - repurchased) ** 2).mean() < 0.7 * repurchased.var(
        ddof=0
    )


def test_spend_forecast_beats_previous_quarter_and_zero_baselines(spark, medium_shop):
    predicted = (
        predictions.customer_value_forecast(spark, medium_shop)
        .toPandas()
        .set_index("customer_id")
    )
    orders = read_orders_with_dates(medium_shop)
    for column, start_key, end_key in (
        ("previous_spend", 20240701, 20240930),
        ("actual_spend", 20241001, 20241231),
    ):
        spend = (
            orders[orders.date_key.between(start_key, end_key)]
            .groupby("customer_id")
            .line_total.sum()
        )
        assert np.allclose(
            predicted[column], spend.reindex(predicted.index, fill_value=0)
        )
    mean_absolute_errors = [
        (forecast - predicted.actual_spend).abs().mean()
        for forecast in (predicted.predicted_spend, predicted.previous_spend, 0)
    ]
    assert (predicted.predicted_spend >= 0).all()
    assert mean_absolute_errors[0] < 0.95 * min(mean_absolute_errors[1:])


def test_recommendation_hit_rate_beats_popularity_baseline(spark, medium_shop):
    recommendations = (
        predictions.product_recommendations(spark, medium_shop)
        .toPandas()
        .groupby("customer_id")
        .product_id.agg(set)
    )
    orders = read_orders_with_dates(medium_shop)
    train = orders[orders.date < LAST_QUARTER]
    purchases = train.groupby("customer_id").product_id.agg(set)
    popular = (
        train.groupby("product_id")
        .customer_id.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    holdout = (
        orders[(orders.date >= LAST_QUARTER) & orders.customer_id.isin(purchases.index)]
        .groupby("customer_id")
        .product_id.agg(set)
    )
    hits = sum(
        bool(bought & recommendations[customer]) for customer, bought in holdout.items()
    )
    baseline_hits = sum(
        bool(bought.intersection([p for p in popular if p not in purchases[c]][:10]))
        for c, bought in holdout.items()
    )
    assert hits > 1.2 * baseline_hits


def test_recommendations_match_brute_force_scoring(frame):
    # Synthetic data: most customers have a weaker affinity for a small category whose products have high shares in it.
    rng = random.Random(6)
    category = {
        f"P{n:03}": "small" if n < 12 else "large" if n < 290 else None
        for n in range(300)
    }
    niche_ids = list(category)[:12]
    other_ids = list(category)[12:]
    purchases = {
        f"C{n}": {rng.choice(niche_ids), *rng.sample(other_ids, rng.randrange(12))}
        for n in range(80)
    }
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )
    category_counts = Counter(category[product] for product in buyer_counts.elements())

    expected = []
    for customer, products in purchases.items():
        affinity = Counter(map(category.get, products))
        scores = {
            product: affinity[category[product]]
            * (n / category_counts[category[product]])
            + 5 * n / buyer_counts.total()
            for product, n in buyer_counts.items()
            if product not in products
        }
        top_products = sorted(scores, key=lambda product: (-scores[product], product))[
            :10
        ]
        expected += [
            (customer, rank, product) for rank, product in enumerate(top_products, 1)
        ]
    orders_df = frame(
        [(c, p) for c, products in purchases.items() for p in products],
        "customer_id string, product_id string",
    )
    assert_rows(
        recommend(
            orders_df, frame(category.items(), "product_id string, category string")
        ),
        expected,
    )


def test_recommends_up_to_ten_unpurchased_products_per_customer(spark, awkward_shop):
    recs = predictions.product_recommendations(spark, awkward_shop).toPandas()
    orders = read_orders_with_dates(awkward_shop)
    train = orders[orders.date < LAST_QUARTER]
    for customer, purchased in train.groupby("customer_id").product_id.agg(set).items():
        customer_recs = recs[recs.customer_id == customer]
        candidates = set(train.product_id) - purchased
        assert sorted(customer_recs.place) == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert (
            customer_recs.product_id.is_unique
            and set(customer_recs.product_id) <= candidates
        )


def test_demand_forecast_beats_four_week_mean_baseline(spark, large_shop):
    forecast = predictions.category_demand_forecast(spark, large_shop).toPandas()
    orders = read_orders_with_dates(large_shop).merge(
        pd.read_parquet(f"{large_shop}/wh_products.parquet"), on="product_id"
    )
    train = orders[orders.date < LAST_FOUR_WEEKS].dropna(subset="category")
    units_sold = orders.groupby(["category", "date"]).quantity.sum()
    forecast_keys = [
        (category, date(2024, 12, day))
        for category in set(train.category)
        for day in range(4, 32)
    ]
    assert_rows(
        forecast.iloc[:, :3].values.tolist(),
        [(*key, int(units_sold.get(key, 0))) for key in forecast_keys],
    )

    trailing_mean = (
        train[train.date >= LAST_FOUR_WEEKS - timedelta(days=28)]
        .groupby("category")
        .quantity.sum()
        / 28
    )
    baseline = forecast.category.map(trailing_mean).fillna(0)
    assert (forecast.forecast_units >= 0).all()
    assert (forecast.forecast_units - forecast.actual_units).abs().sum() < 0.8 * (
        baseline - forecast.actual_units
    ).abs().sum()


def test_segments_converge_with_low_within_cluster_variance(spark, medium_shop):
    customers = predictions.customer_segments(spark, medium_shop).toPandas()
    features = np.log1p(customers[["recency_days", "order_count", "spend"]])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.spend.is_monotonic_increasing
    )
    squared_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.99
    assert (
        squared_distances[customers.index, customers.segment].sum()
        <= 0.3 * (features.values**2).sum()
    )


def test_saved_model_assigns_new_customers_when_fit_on_fewer_points_than_segments(
    spark, frame, folder
):
    schema = "customer_id string, recency_days int, order_count bigint, spend double"
    SegmentModel.fit(
        frame([("A", 5, 1, 1.0), ("B", 5, 1, 1.0), ("C", 5, 90, 900.0)], schema)
    ).save(folder("model"))
    segments_df = SegmentModel.load(spark, folder("model")).predict(
        frame([("D", 9, 2, -3.0), ("E", 1, 70, 800.0)], schema)
    )
    assert_rows(segments_df.select("customer_id", "segment"), [("D", 0), ("E", 1)])


def test_category_model_meets_accuracy_threshold_on_new_products(spark, large_shop):
    predicted = predictions.product_category_model(spark, large_shop).toPandas()
    labeled = predicted.dropna(subset="given_category")
    assert predicted.product_id.is_unique and predicted.predicted_category.notna().all()
    assert (
        len(labeled) >= 1000
        and (labeled.given_category == labeled.predicted_category).mean() >= 0.85
    )


def test_category_model_is_case_insensitive_and_handles_unseen_names(frame):
    schema = "product_name string, category string"
    train_df = frame(
        [
            ("red kettle", "Tea"),
            ("red hose", "Garden"),
            ("red rake", "Garden"),
            ("kettle", None),
        ],
        schema,
    )
    test_df = frame(
        [
            ("Red KETTLE 3", "Tea"),
            ("unheard of", "Garden"),
            ("", "Garden"),
            (None, "Garden"),
        ],
        schema,
    )
    assert_rows(
        CategoryModel.fit(train_df).predict(test_df.select("product_name")), test_df
    )
    assert_rows(
        CategoryModel.fit(train_df.limit(0))
        .predict(test_df)
        .select("predicted_category"),
        [(None,)] * 4,
    )


def test_injected_outliers_are_flagged_with_review_reason(frame):
    def build_orders(*rows):
        schema = "order_id string, customer_id string, product_id string, quantity int, unit_price_at_order double"
        return frame(rows, schema).withColumn(
            "line_total", col("quantity") * col("unit_price_at_order")
        )

    history_df = build_orders(
        *(("H", "thrifty", "pen", 1 + n % 2, 2.0) for n in range(30)),
        *(("H", "lavish", "bike", 1 + n % 2, 500.0) for n in range(30)),
    )
    products_df = frame(
        [("pen", 2.0), ("bike", 500.0), ("unsold", 40.0)],
        "product_id string, unit_price double",
    )
    new_orders_df = build_orders(
        ("ordinary", "thrifty", "pen", 2, 2.0),
        ("unpriced", "thrifty", "pen", 1, None),
        ("strangers", "new", "unknown", 1, 30.0),
        ("slipped point", "new", "bike", 1, 5.0),
        ("off the list", "new", "unsold", 1, 400.0),
        ("bulk", "new", "pen", 90, 2.0),
        ("splurge", "thrifty", "bike", 1, 500.0),
        ("out of range", "thrifty", "pen", 101, 2.0),
    )
    reasons = dict(
        score_orders(new_orders_df, history_df, products_df)
        .select("order_id", "review_reason")
        .collect()
    )
    expected_outliers = {
        "slipped point": "price",
        "off the list": "price",
        "bulk": "quantity",
        "splurge": "spend",
    }
    assert reasons == {
        **dict.fromkeys(["ordinary", "unpriced", "strangers"]),
        **expected_outliers,
    }


@pytest.mark.parametrize("tables", ["medium_shop", "awkward_shop"])
def test_suggested_rules_pass_on_historical_data_and_detect_corrupt_batch(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    star = load_warehouse_star(spark, input_dir)
    checks = as_checks(predictions.suggest_quality_rules(spark, input_dir).collect())
    assert QualityReport.of(star, checks).first_failure is None

    # Inject defects: lowercase IDs, prices in cents and null totals.
    defects = {
        "order_id": lower("order_id"),
        "unit_price_at_order": col("unit_price_at_order") * 100,
        "line_total": lit(None),
    }
    results = QualityReport.of(
        {**star, FACT_ORDERS.name: star[FACT_ORDERS.name].withColumns(defects)}, checks
    ).results
    assert [result.check_name for result in results if not result.passed] == [
        "fact_orders_order_id_pattern",
        "fact_orders_unit_price_at_order_range",
        "fact_orders_line_total_nulls",
    ]


@pytest.mark.parametrize("shapes", [7, 60])
def test_suggests_pattern_rule_for_column_with_many_common_formats(frame, shapes):
    codes_df = frame([("X" + "-1" * (i % shapes),) for i in range(840)], "code string")
    (rule,) = suggest_rules({"parts": codes_df}).where("rule = 'pattern'").collect()
    assert rule.pattern.count("|") == shapes - 1 and rule.observed_fraction == 0
