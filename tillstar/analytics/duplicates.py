"""Detect duplicate orders and customers stored under different IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    greatest,
    least,
    lit,
    struct,
)

from tillstar.functions.money import sum_or_zero
from tillstar.functions.text import normalize_text
from tillstar.operators.dedup import possible_repeats
from tillstar.operators.fuzzy import find_fuzzy_pairs
from tillstar.operators.graph import connected_components
from tillstar.operators.joins import chunked_join, lookup
from tillstar.sources.scratch import materialize


def suspected_double_orders(facts: DataFrame) -> DataFrame:
    """Return orders that match an order with a lower ID on customer, product, date, quantity and price."""
    match_keys = [
        "customer_id",
        "product_id",
        "date_key",
        "quantity",
        "unit_price_at_order",
    ]
    candidates_df = materialize(
        possible_repeats(
            facts.select("order_id", *match_keys, "line_total"), match_keys
        ),
        "suspects",
    )
    duplicate_groups_df = (
        candidates_df.groupBy(*match_keys)
        .agg(
            F.min("order_id").alias("original_order_id"), count("*").alias("group_size")
        )
        .filter(col("group_size") > 1)
    )
    return (
        lookup(candidates_df, duplicate_groups_df, match_keys, match_nulls=True)
        .filter(col("order_id") != col("original_order_id"))
        .select(
            "order_id", "original_order_id", "customer_id", "line_total", "group_size"
        )
    )


def look_alike_customers(customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return customer pairs with the same state and signup date and a name edit distance of at most ``max_edits``.

    Fuzzy matching runs on distinct names, and the matches are then joined back to the accounts.
    """
    blocking_keys = ["state", "signup_date"]
    join_keys = [*blocking_keys, "name"]
    full_name = concat(
        normalize_text(col("first_name")), lit(" "), normalize_text(col("last_name"))
    )
    accounts_df = customers.dropna(
        subset=["first_name", "last_name", *blocking_keys]
    ).select("customer_id", *blocking_keys, full_name.alias("name"))
    names_df = accounts_df.groupBy(*join_keys).agg(count("*").alias("bearers"))
    accounts_df = materialize(lookup(accounts_df, names_df, join_keys), "accounts")

    names_df = accounts_df.drop("customer_id").distinct()
    name_struct = struct(*names_df.columns)
    exact_matches_df = names_df.filter(col("bearers") > 1).select(
        name_struct.alias("a"), name_struct.alias("b"), lit(0).alias("distance")
    )
    name_pairs_df = find_fuzzy_pairs(
        names_df, blocking_keys, "name", max_edits
    ).unionByName(exact_matches_df)

    left_matches_df = lookup(
        name_pairs_df.select("a.*", "b", "distance").drop("bearers"),
        accounts_df,
        join_keys,
    )
    probe_df = left_matches_df.select(
        col("customer_id").alias("other_id"), "b.*", "distance"
    )
    return (
        chunked_join(probe_df, accounts_df, join_keys, "bearers", col("customer_id"))
        .filter((col("distance") > 0) | (col("other_id") < col("customer_id")))
        .select(
            least("customer_id", "other_id").alias("customer_a"),
            greatest("customer_id", "other_id").alias("customer_b"),
            "distance",
        )
    )


def identity_clusters(customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Cluster accounts transitively by matching email or signup details, and compute each cluster's total spend."""
    normalized_df = customers.withColumns(
        {
            name: normalize_text(col(name))
            for name in ("email", "first_name", "last_name")
        }
    )
    valid_signups_df = normalized_df.filter(
        (col("first_name") != "") & (col("last_name") != "") & (col("state") != "")
    )
    edges_df = _build_match_edges(
        normalized_df.filter(col("email").contains("@")), ["email"]
    ).unionByName(
        _build_match_edges(
            valid_signups_df, ["first_name", "last_name", "state", "signup_date"]
        )
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "customer_id"
    )

    spend_df = facts.groupBy("customer_id").agg(F.sum("line_total").alias("spend"))
    members_df = customers.join(components_df, "customer_id", "left").select(
        "customer_id", coalesce("component", "customer_id").alias("cluster_id")
    )
    clusters_df = (
        members_df.join(spend_df, "customer_id", "left")
        .groupBy("cluster_id")
        .agg(
            count("*").alias("cluster_size"),
            sum_or_zero("spend").alias("cluster_value"),
        )
    )
    return lookup(members_df, clusters_df, ["cluster_id"])


def _build_match_edges(accounts_df: DataFrame, match_keys: list[str]) -> DataFrame:
    """Link accounts with matching non-null keys to their group's lowest ID, avoiding an edge for every pair."""
    groups_df = accounts_df.groupBy(*match_keys).agg(
        F.min("customer_id").alias("first_id"), count("*").alias("accounts")
    )
    return lookup(
        accounts_df, groups_df.filter(col("accounts") > 1), match_keys
    ).select("customer_id", "first_id")
