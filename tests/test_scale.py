"""Scalability tests for column pruning, shuffle cost and data skew handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from tests import brute_force
from tests.metrics import rows_moved
from tillstar.operators import overlap
from tillstar.operators.dedup import keep_first_per_key, flag_first_per_key
from tillstar.operators.graph import page_rank
from tillstar.operators.joins import chunked_join, lookup
from tillstar.operators.ordered import sort_into_slices, scan, sum_before
from tillstar.plans.load import load_table
from tillstar.queries.inputs import LOAD_TIME, new_monthly_warehouse, table
from tillstar.queries.registry import all_queries
from tillstar.schema import FACT_ORDERS
from tillstar.sources.scratch import materialize
from tillstar.streaming.job import foreach_batch_sink

NUM_ROWS = 120_000


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame with a third of its rows on key 0, and scale Spark's size thresholds down to match."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    row_id = col("id")
    return spark.range(NUM_ROWS, numPartitions=32).withColumn(
        "key", when(row_id % 3 == 0, 0).otherwise(row_id)
    )


def max_partition_fraction(df):
    partition_sizes = dict(df.groupBy(spark_partition_id()).count().collect()).values()
    return max(partition_sizes) / sum(partition_sizes)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_avoids_partition_skew_of_plain_join(skewed):
    totals = skewed.groupBy("key").agg(F.sum("id").alias("total"))
    both_sides_filter = col("total") >= col("id")
    assert (
        max_partition_fraction(skewed.join(totals, "key").filter(both_sides_filter))
        > 0.33
    )
    assert (
        max_partition_fraction(
            lookup(skewed, totals, ["key"]).filter(both_sides_filter)
        )
        < 0.1
    )


def test_flag_first_per_key_distributes_hot_key(skewed):
    flagged_df = flag_first_per_key(skewed, ["key"], ["id"], "is_best")
    assert max_partition_fraction(flagged_df.filter("is_best OR key = 0")) < 0.1


def test_running_sum_distributes_hot_key(skewed):
    running_sums = scan(
        sort_into_slices(skewed, ["key"], ["id"]), ["key"], earlier=sum_before(lit(1))
    )
    assert max_partition_fraction(running_sums.filter("earlier >= 0")) < 0.2


def test_chunked_join_distributes_key_skewed_on_both_sides(skewed):
    members = skewed.filter("id < 900 AND key = 0").withColumn("size", lit(300))
    pairs = chunked_join(
        members.withColumnRenamed("id", "probe"),
        members,
        ["key"],
        "size",
        col("id"),
        chunk_rows=4,
    )
    assert max_partition_fraction(pairs) < 0.2


def test_page_rank_distributes_high_degree_source_and_shuffles_edges_only_during_setup(
    spark, skewed, configure
):
    nodes = spark.range(NUM_ROWS // 3).toDF("node")
    edges = skewed.selectExpr(
        "if(key = 0, 0, 1 + key % 997) AS source", "id DIV 3 AS target", "1 AS weight"
    )
    with rows_moved(spark) as metrics:
        scores = page_rank(nodes, edges, tolerance=1, task_links=NUM_ROWS // 16)
    assert metrics["most_in_a_task"] < NUM_ROWS / 6
    assert scores.groupBy().sum("score").first()[0] == pytest.approx(1)

    configure({"spark.sql.shuffle.partitions": "2"})
    dense_edges = spark.range(10_000).selectExpr(
        "id % 100 AS source", "id DIV 100 AS target", "1 + id % 7 AS weight"
    )
    with rows_moved(spark) as metrics:
        page_rank(spark.range(100).toDF("node"), dense_edges, task_links=4000)
    assert metrics["shuffled"] < 3 * 10_000


def test_extra_page_rank_iterations_do_not_shuffle_a_row_per_edge_or_node(spark):
    nodes = spark.range(3000).toDF("node")
    endpoints = (
        pmod(xxhash64("id", lit(name)), lit(3000)).alias(name)
        for name in ("source", "target")
    )
    edges = spark.range(30_000).groupBy(*endpoints).agg(count("*").alias("weight"))
    shuffled_rows = []
    for tolerance in (1, 1e-4):
        with rows_moved(spark) as metrics:
            scores = page_rank(nodes, edges, tolerance=tolerance, task_links=8000)
        shuffled_rows.append(metrics["shuffled"])
    assert 0 < shuffled_rows[1] - shuffled_rows[0] < 3000
    expected = brute_force.page_rank(
        range(3000), {(source, target): n for source, target, n in edges.collect()}
    )
    assert dict(scores.collect()) == pytest.approx(expected, rel=1e-3)


def test_pair_comparisons_scale_roughly_linearly_with_purchases(
    spark, medium_shop, large_shop, monkeypatch
):
    comparisons_per_purchase = []
    for shop in (medium_shop, large_shop):
        num_purchases = (
            table(spark, shop, "wh_orders")
            .select("product_id", "customer_id")
            .distinct()
            .count()
        )

        def spy_chunked_join(*args, num_purchases=num_purchases):
            comparisons_per_purchase.append(chunked_join(*args).count() / num_purchases)
            return chunked_join(*args)

        monkeypatch.setattr(overlap, "chunked_join", spy_chunked_join)
        all_queries()["similar_products_by_buyers"](spark, shop)
    assert comparisons_per_purchase[1] < min(1.25 * comparisons_per_purchase[0], 8)


def test_incremental_load_shuffles_and_writes_only_affected_partition(
    spark, large_shop
):
    warehouse = new_monthly_warehouse(spark, large_shop)
    facts = warehouse.table(FACT_ORDERS)
    corrections = materialize(
        facts.read([202406]).limit(100).withColumn("quantity", lit(101)), "corrections"
    )
    with rows_moved(spark) as metrics:
        load_table(warehouse, FACT_ORDERS, corrections, LOAD_TIME)
    assert (
        max(metrics["written"], metrics["shuffled"])
        < facts.read([202406]).count() + 1000
        < facts.read().count() / 10
    )


def test_deduplication_prunes_rows_before_its_single_shuffle(skewed):
    post_shuffle, pre_shuffle = get_executed_plan(
        keep_first_per_key(skewed, ["key"], ["id"])
    ).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle and "WindowGroupLimit" in post_shuffle


@pytest.mark.parametrize(
    ("name", "most_shuffles", "order_columns"),
    [
        ("build_fact_orders", 1, 6),
        ("monthly_revenue_by_category", 5, 3),
        ("revenue_by_state", 4, 2),
        ("top_customers_by_lifetime_value", 2, 2),
        ("imputation_rate", 1, 1),
    ],
)
def test_core_queries_prune_columns_and_shuffle_orders_once(
    spark, small_shop, many_tasks, configure, name, most_shuffles, order_columns
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(all_queries()[name](spark, small_shop))
    (read_schema,) = re.findall(r"_orders\.parquet.*ReadSchema: struct<(.*)>", plan)
    assert len(read_schema.split(",")) == order_columns
    assert len(re.findall(r"\bExchange", plan)) <= most_shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_small_micro_batch_uses_broadcast_join(spark, folder):
    spark.range(10).write.parquet(folder("inbox"))
    counts = (
        spark.readStream.schema("id bigint")
        .parquet(folder("inbox"))
        .groupBy("id")
        .count()
    )
    target_df, plans = spark.range(10**12), []
    writer = foreach_batch_sink(
        counts,
        lambda batch, _: plans.append(
            get_executed_plan(target_df.join(batch, "id", "left_semi"))
        ),
    )
    writer.outputMode("update").trigger(availableNow=True).start(
        checkpointLocation=folder("job")
    ).awaitTermination()
    assert "BroadcastHashJoin" in plans[0]
