"""Test analytics that have no SQL equivalent against brute-force results or their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from string import ascii_lowercase, ascii_uppercase

import pytest

from tests import brute_force
from tests.compare import assert_rows
from tests.shop import read_rows
from tillstar.queries import reports


@pytest.fixture(params=["medium_shop", "awkward_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def descending_sort_key(amount, name):
    return amount is None, -(amount or 0), name is not None, (name or "").encode()


def normalize_text(text):
    return (
        (text or "")
        .strip(" ")
        .translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def read_orders_with_categories(data_dir):
    categories = {
        product["product_id"]: product["category"]
        for product in read_rows(data_dir, "wh_products")
    }
    return [
        (categories[o["product_id"]], o)
        for o in read_rows(data_dir, "wh_orders")
        if o["product_id"] in categories
    ]


def test_suspected_duplicate_customers_match_brute_force(spark, shop):
    customers = sorted(
        (
            c["customer_id"],
            (c["state"], c["signup_date"]),
            f"{normalize_text(c['first_name'])} {normalize_text(c['last_name'])}",
        )
        for c in read_rows(shop, "wh_customers")
        if None not in (c["first_name"], c["last_name"], c["state"], c["signup_date"])
    )
    pairs = [
        (a[0], b[0], brute_force.edit_distance(a[2], b[2]))
        for a, b in combinations(customers, 2)
        if a[1] == b[1]
    ]
    assert_rows(
        reports.suspected_duplicate_customers(spark, shop),
        [pair for pair in pairs if pair[2] <= 2],
    )


def test_identity_clusters_match_brute_force(spark, shop):
    ids_by_match_key = defaultdict(list)
    for customer in read_rows(shop, "wh_customers"):
        email = normalize_text(customer["email"])
        names = normalize_text(customer["first_name"]), normalize_text(
            customer["last_name"]
        )
        signup_key = (*names, customer["state"], customer["signup_date"])
        for match_key in (
            [("id", customer["customer_id"])]
            + [("email", email)] * ("@" in email)
            + [signup_key] * all(signup_key)
        ):
            ids_by_match_key[match_key].append(customer["customer_id"])
    cluster_by_customer = brute_force.components(
        (ids[0], other_id) for ids in ids_by_match_key.values() for other_id in ids
    )
    sizes = Counter(cluster_by_customer.values())
    revenues = defaultdict(float)
    for order in read_rows(shop, "wh_orders"):
        revenues[cluster_by_customer.get(order["customer_id"])] += (
            order["line_total"] or 0
        )
    expected = [
        (customer_id, cluster, sizes[cluster], revenues[cluster])
        for customer_id, cluster in cluster_by_customer.items()
    ]
    assert_rows(reports.customer_identity_clusters(spark, shop), expected)


def test_product_journey_rank_matches_reference_pagerank(spark, shop):
    orders = sorted(
        (o["customer_id"], o["date_key"], o["order_id"], o["product_id"])
        for o in read_rows(shop, "wh_orders")
    )
    transitions = [
        (a[3], b[3]) for a, b in pairwise(orders) if a[0] == b[0] and a[3] != b[3]
    ]
    scores = brute_force.page_rank({order[3] for order in orders}, Counter(transitions))
    incoming_counts = Counter(target for _, target in transitions)
    actual = reports.product_journey_rank(spark, shop).collect()
    assert_rows(
        [row[:2] for row in actual],
        [(product, incoming_counts[product]) for product in scores],
    )
    assert {row.product_id: row.score for row in actual} == pytest.approx(
        scores, rel=1e-8
    )


def test_buyer_estimates_are_within_five_percent(spark, shop):
    dates = {date_row["date_key"]: date_row for date_row in read_rows(shop, "wh_dates")}
    buyers = defaultdict(list)
    for category, order in read_orders_with_categories(shop):
        if date_row := dates.get(order["date_key"]):
            for month in (date_row["month"], None):
                buyers[category, date_row["year"], month].append(order["customer_id"])
    estimates = reports.approx_distinct_buyers(spark, shop).collect()
    assert_rows(
        [row[:4] for row in estimates],
        [(*group_key, len(ids)) for group_key, ids in buyers.items()],
    )
    for row in estimates:
        assert row.buyers == pytest.approx(len(set(buyers[row[:3]])), rel=0.05, abs=2)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, shop):
    totals = defaultdict(list)
    for category, order in read_orders_with_categories(shop):
        if order["line_total"] is not None:
            totals[category].append(order["line_total"])
    estimates = reports.approx_order_value_quantiles(spark, shop).collect()
    assert_rows(
        [row[:3] for row in estimates],
        [(c, p, len(totals[c])) for c in totals for p in (25, 50, 90, 99)],
    )
    for category, percentile, count, estimate in estimates:
        values = sorted(totals[category])
        tolerance = 0.002 * count + 1
        assert estimate in values
        assert (
            bisect_left(values, estimate) - tolerance
            <= percentile / 100 * count
            <= bisect_right(values, estimate) + tolerance
        )


@pytest.mark.parametrize(
    ("report", "order"),
    [
        (
            reports.monthly_revenue_by_category,
            lambda row: (*row[:2], *descending_sort_key(row.revenue, row.category)),
        ),
        (
            reports.revenue_by_state,
            lambda row: descending_sort_key(row.revenue, row.state),
        ),
        (
            reports.top_customers_by_lifetime_value,
            lambda row: descending_sort_key(row.lifetime_value, row.customer_id),
        ),
    ],
)
def test_reports_sort_descending_with_nulls_last_and_break_ties_by_name(
    spark, shop, many_tasks, report, order
):
    rows = report(spark, shop).collect()
    assert rows == sorted(rows, key=order)
