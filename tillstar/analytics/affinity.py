"""Market basket and purchase sequence analysis. Shared accounts are treated like any other account."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    greatest,
    least,
    lit,
    size,
    sort_array,
    try_divide,
    when,
)

from tillstar.operators.graph import page_rank
from tillstar.operators.joins import lookup
from tillstar.operators.ordered import last_before, sort_into_slices, scan
from tillstar.operators.overlap import find_overlapping_pairs
from tillstar.sources.scratch import materialize, materialize_with_metrics


def bought_together(
    facts: DataFrame, min_baskets: int = 5, min_confidence: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Return association rules, with confidence and lift, for products a customer orders on the same day."""
    basket_keys = ["customer_id", "date_key"]
    pairs_df = find_overlapping_pairs(
        facts,
        "product_id",
        basket_keys,
        needed=lambda basket_count, _: greatest(
            _min_count_for_fraction(min_confidence, basket_count), lit(min_baskets)
        ),
        min_groups=min_baskets,
        symmetric=False,
    )
    total_baskets = facts.select(*basket_keys).distinct().agg(F.count("*")).scalar()
    confidence = col("shared") / col("groups_a")
    return pairs_df.select(
        col("item_a").alias("product_id"),
        col("item_b").alias("other_product_id"),
        col("shared").alias("both_baskets"),
        confidence.alias("confidence"),
        (confidence / (col("groups_b") / total_baskets)).alias("lift"),
    )


def similar_products(
    facts: DataFrame, min_buyers: int = 5, min_similarity: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Return all product pairs whose buyer sets have a Jaccard similarity of at least ``min_similarity``."""
    pairs_df = find_overlapping_pairs(
        facts,
        "product_id",
        ["customer_id"],
        needed=lambda a, b: _min_count_for_fraction(
            min_similarity / (1 + min_similarity), a + b
        ),
        min_groups=min_buyers,
        symmetric=True,
    )
    shared_buyers = col("shared")
    return pairs_df.select(
        least("item_a", "item_b").alias("product_a"),
        greatest("item_a", "item_b").alias("product_b"),
        shared_buyers.alias("shared_buyers"),
        (shared_buyers / (col("groups_a") + col("groups_b") - shared_buyers)).alias(
            "similarity"
        ),
    )


def frequent_category_sets(
    facts: DataFrame,
    products: DataFrame,
    min_share: Fraction = Fraction(1, 20),
    min_customers: int = 10,
) -> DataFrame:
    """Mine frequent itemsets of any size from the categories each customer has purchased.

    Categories below minimum support cannot appear in a frequent itemset, so they are pruned before aggregation.
    This bounds each customer's list by the result's row count, even for an account that has bought everything.
    """
    product_categories_df = products.filter(col("category").isNotNull()).select(
        "product_id", "category"
    )
    purchases_df = lookup(facts, product_categories_df, ["product_id"]).select(
        "customer_id", "category"
    )
    customer_categories_df = materialize(purchases_df.distinct(), "tastes")
    buyer_count = customer_categories_df.select("customer_id").distinct().count()
    min_support_count = max(min_customers, math.ceil(min_share * buyer_count))

    frequent_df = (
        customer_categories_df.groupBy("category")
        .count()
        .filter(col("count") >= min_support_count)
    )
    baskets_df = (
        lookup(customer_categories_df, frequent_df, ["category"])
        .groupBy("customer_id")
        .agg(collect_list("category").alias("items"))
    )
    baskets_df, metrics = materialize_with_metrics(
        baskets_df.select("items"), "category-lists", count=F.count("*")
    )
    if metrics["count"]:
        # FP-Growth rounds minimum support up to an integer count; subtract 0.5 to avoid floating-point error.
        itemsets_df = (
            FPGrowth(minSupport=(min_support_count - 0.5) / metrics["count"])
            .fit(baskets_df)
            .freqItemsets
        )
    else:
        itemsets_df = baskets_df.withColumn("freq", lit(0).cast("long"))
    return itemsets_df.select(
        sort_array("items").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("customers"),
        try_divide("freq", lit(buyer_count)).alias("support"),
    )


def journey_rank(facts: DataFrame) -> DataFrame:
    """Compute product PageRank, using each customer's consecutive orders of different products as edges."""
    orders_df = facts.select(
        "customer_id", "date_key", "order_id", col("product_id").alias("target")
    )
    sorted_orders_df = sort_into_slices(
        orders_df, ["customer_id"], ["date_key", "order_id"]
    )
    transitions_df = materialize(
        scan(sorted_orders_df, ["customer_id"], source=last_before(col("target")))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight")),
        "steps",
    )
    is_edge = col("source") != col("target")
    nodes_df = transitions_df.groupBy(col("target").alias("node")).agg(
        F.sum(when(is_edge, col("weight")).otherwise(0)).alias("in_weight")
    )
    scores_df = page_rank(nodes_df.select("node"), transitions_df.filter(is_edge))
    return nodes_df.join(scores_df, "node").withColumnRenamed("node", "product_id")


def _min_count_for_fraction(fraction: Fraction, count: Column) -> Column:
    """Return the ceiling of ``fraction * count``."""
    return ceil(count * fraction.numerator / fraction.denominator)
