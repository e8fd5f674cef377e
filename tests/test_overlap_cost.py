"""Test the shuffle volume of the overlap search on synthetic purchases."""

from pyspark.sql.functions import ceil

from tests.compare import assert_rows
from tests.metrics import rows_moved
from tillstar.operators.overlap import find_overlapping_pairs


def test_popular_items_with_random_overlap_skip_per_group_comparison(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    purchases = spark.range(60_000).selectExpr(
        "id % 100 AS product", "pmod(xxhash64(id), 20000) AS buyer"
    )
    clone_df = (
        purchases.filter("product = 0")
        .selectExpr("100L AS product", "buyer")
        .distinct()
    )
    with rows_moved(spark) as metrics:
        pairs = find_overlapping_pairs(
            purchases.union(clone_df),
            "product",
            ["buyer"],
            lambda a, b: ceil((a + b) / 6),
            5,
            True,
            small_group=1,
        ).collect()
    assert_rows(pairs, [(0, 100, *[clone_df.count()] * 3)])
    assert metrics["shuffled"] < 20 * 60_000
