"""Compare every query that has a SQL equivalent with DuckDB on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql, assert_rows
from tillstar.queries.registry import all_queries
from tillstar.queries.statements import list_sql_queries, statement

SHOP_FIXTURES = ("small_shop", "awkward_shop", "empty_shop")


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield a future per selected case. Cases run concurrently because queries on tiny tables mostly wait."""
    data_dirs = {shop: request.getfixturevalue(shop) for shop in SHOP_FIXTURES}
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]

    def compare(name, shop):
        assert_matches_sql(
            all_queries()[name](spark, data_dirs[shop]),
            statement(name),
            data_dirs[shop],
        )

    pool = ThreadPoolExecutor(6)
    yield {(case["name"], case["shop"]): pool.submit(compare, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("shop", SHOP_FIXTURES)
@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(comparisons, name, shop):
    comparisons[name, shop].result()


@pytest.mark.parametrize(
    "other", [[], [("a", 1.0)] * 2, [("a", 1.000001)], [("a", None)], [("A", 1.0)]]
)
def test_assert_rows_detects_mismatch(other):
    with pytest.raises(AssertionError):
        assert_rows([("a", 1.0)], other)
