"""Recommend products that a customer has not bought yet.

A product's score for a customer is its share of its category's buyers times the customer's affinity for that
category. Products are ranked by popularity, both per category and globally. Candidate generation reads only the
positions in each ranking that could reach the customer's top N, so the cost scales with the number of purchases
rather than with the customer-product cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    sequence,
    when,
)

from tillstar.operators.dedup import top_per_key
from tillstar.operators.frames import records
from tillstar.operators.joins import lookup
from tillstar.operators.ordered import sort_into_slices, scan, sum_before
from tillstar.sources.scratch import materialize, materialize_with_metrics

_RANKING_KEYS = ["whole_shop", "category"]
_STRIDE = 4096


def recommend(
    orders: DataFrame, products: DataFrame, limit: int = 10, prior_purchases: float = 5
) -> DataFrame:
    """Return each customer's top ``limit`` products among those only others have ordered, ranked by ``place``.

    A customer gets fewer only if there are not enough eligible products. Affinities are smoothed with
    ``prior_purchases`` pseudo-purchases of average affinity, which favors global best sellers for new customers.
    """
    purchases, metrics = materialize_with_metrics(
        lookup(
            orders.select("customer_id", "product_id").distinct(),
            products.select("product_id", "category"),
            ["product_id"],
            "left",
        ),
        "purchases",
        count=count("*"),
    )
    score = (
        col("taste") * col("shelf_share")
        + prior_purchases * col("buyers") / metrics["count"]
    )
    retrieved_df = lookup(
        _candidate_positions(purchases, limit),
        _rank_products(purchases),
        [*_RANKING_KEYS, "position"],
        match_nulls=True,
    )
    candidates_df = (
        retrieved_df.select("customer_id", "product_id", score.alias("score"))
        .unionByName(
            purchases.select("customer_id", "product_id", lit(True).alias("owned")),
            allowMissingColumns=True,
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"), F.max("owned").alias("owned"))
        .filter(col("owned").isNull())
    )
    top_df = top_per_key(
        candidates_df, ["customer_id"], [desc("score"), "product_id"], limit
    )
    return top_df.select("customer_id", "place", "product_id")


def _rank_products(purchases: DataFrame) -> DataFrame:
    """Return each product's zero-based ``position`` and buyer share in its category and global rankings."""
    popularity_df = purchases.groupBy("product_id", "category").agg(
        count("*").alias("buyers")
    )
    sorted_df = sort_into_slices(
        _explode_ranking_scopes(popularity_df),
        _RANKING_KEYS,
        [desc("buyers"), "product_id"],
    )
    totals_df = sorted_df.groupBy(*_RANKING_KEYS).agg(
        F.sum("buyers").alias("shelf_buyers")
    )
    ranked_df = lookup(
        scan(sorted_df, _RANKING_KEYS, position=sum_before(lit(1))),
        totals_df,
        _RANKING_KEYS,
        match_nulls=True,
    )
    share = col("buyers") / col("shelf_buyers")
    return materialize(
        ranked_df.select(
            *_RANKING_KEYS,
            "position",
            "product_id",
            "buyers",
            share.alias("shelf_share"),
        ),
        "shelves",
    )


def _candidate_positions(purchases: DataFrame, limit: int) -> DataFrame:
    """Return the ranking positions to score for each customer.

    Scores decrease down a category ranking, and the customer-independent term decreases down the global ranking.
    A product ranked below ``limit`` others that the customer has not bought can therefore be pruned.
    """
    purchase_count = col("bought")
    depth = col("depth")
    start = col("start")
    return (
        _explode_ranking_scopes(purchases.select("customer_id", "category"))
        .groupBy("customer_id", *_RANKING_KEYS)
        .agg(count("*").alias("bought"))
        .withColumn("depth", purchase_count + limit)
        .withColumn("taste", when(col("whole_shop"), 0).otherwise(purchase_count))
        # A customer who has bought most of the catalog has many positions, so repartition in chunks to avoid skew.
        .withColumn("start", explode(sequence(lit(0), depth - 1, lit(_STRIDE))))
        .repartition("customer_id", "start")
        .withColumn(
            "position", explode(sequence(start, least(start + _STRIDE, depth) - 1))
        )
        .select("customer_id", *_RANKING_KEYS, "position", "taste")
    )


def _explode_ranking_scopes(df: DataFrame) -> DataFrame:
    scopes = records(
        [
            {"whole_shop": False, "category": col("category")},
            {"whole_shop": True, "category": lit(None).cast("string")},
        ]
    )
    return df.select(
        *(name for name in df.columns if name != "category"), inline(scopes)
    )
