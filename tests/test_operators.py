"""Test the skew-tolerant operators against brute-force results on data with a hot key."""

import math
import random
from collections import defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, first, last, zeroifnull

from tests import brute_force
from tests.compare import assert_rows
from tillstar.operators.dedup import possible_repeats
from tillstar.operators.fuzzy import find_fuzzy_pairs
from tillstar.operators.graph import connected_components, page_rank
from tillstar.operators.joins import chunked_join, lookup
from tillstar.operators.ordered import (
    first_after,
    last_before,
    sort_into_slices,
    scan,
    sum_before,
)
from tillstar.operators.overlap import find_overlapping_pairs


def test_lookup_matches_null_keys_only_when_enabled(frame):
    df = frame([("a",), (None,)], "key string")
    lookup_df = frame([("a", 1), (None, 2)], "key string, value int")
    assert_rows(lookup(df, lookup_df, ["key"], "left"), [("a", 1), (None, None)])
    assert_rows(lookup(df, lookup_df, ["key"], "left_anti"), [(None,)])
    assert_rows(lookup(df, lookup_df, ["key"], match_nulls=True), [("a", 1), (None, 2)])


def test_duplicate_candidates_include_null_keys_signed_zeros_and_nan(frame):
    duplicates = [
        ("a", None),
        ("a", None),
        ("b", 0.0),
        ("b", -0.0),
        (None, math.nan),
        (None, math.nan),
    ]
    df = frame([*duplicates, ("a", 1.0), ("c", 0.0)], "key string, price double")
    assert_rows(possible_repeats(df, ["key", "price"]), duplicates)


def test_chunked_join_matches_inner_join(frame):
    members = frame(
        [("big", 50, n) for n in range(50)] + [("small", 1, 0)],
        "key string, size int, member int",
    )
    probes = members.withColumnRenamed("member", "probe")
    joined = chunked_join(probes, members, ["key"], "size", col("member"), chunk_rows=4)
    assert_rows(joined, probes.join(members.drop("size"), "key"))


@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_matches_window_functions_when_group_spans_many_slices(
    frame, many_tasks, keys
):
    rng = random.Random(1)
    df = frame(
        [
            (
                rng.choice(["hot"] * 6 + ["a", "z", None]),
                n,
                n if rng.random() < 0.02 else None,
            )
            for n in range(400)
        ],
        "key string, time int, value int",
    )
    value = col("value")
    window = Window.partitionBy(*keys).orderBy("time")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    sorted_df = sort_into_slices(df, keys, ["time"])
    assert len(sorted_df.inputFiles()) > 4
    scanned_df = scan(
        sorted_df,
        keys,
        total=sum_before(value),
        last=last_before(value),
        next=first_after(value),
    )
    assert_rows(
        scanned_df.select("time", "total", "last", "next"),
        df.select(
            "time",
            zeroifnull(F.sum(value).over(preceding)),
            last(value, True).over(preceding),
            first(value, True).over(following),
        ),
    )


@pytest.mark.parametrize(
    ("small_group", "own_bits"),
    [(1, 0), (4, 0), (100, 0), (1, 5), (1, 1000), (4, 1000)],
)
@pytest.mark.parametrize("symmetric", [True, False])
def test_overlap_filters_have_no_false_negatives(
    frame, symmetric, small_group, own_bits
):
    rng = random.Random(2)
    items = range(60)
    weights = [1 / (1 + n) for n in range(60)]
    memberships = [
        (item, group)
        for group in range(900)
        for item in rng.choices(items, weights, k=rng.choice([1, 2, 3, 8]))
    ]
    memberships += [
        (item, group) for group in (-1, -2, -3) for item in items if rng.random() < 0.8
    ]
    groups_by_item = defaultdict(set)
    for item, group in memberships:
        groups_by_item[item].add(group)

    expected = []
    for a, b in permutations(groups_by_item, 2):
        size_a = len(groups_by_item[a])
        size_b = len(groups_by_item[b])
        overlap = len(groups_by_item[a] & groups_by_item[b])
        min_overlap = math.ceil((size_a + size_b) / 9 if symmetric else size_a / 5)
        if (
            min(size_a, size_b) >= 12
            and overlap >= min_overlap
            and (not symmetric or (size_a, a) < (size_b, b))
        ):
            expected.append((a, b, size_a, size_b, overlap))
    actual = find_overlapping_pairs(
        frame(memberships, "product int, basket int"),
        "product",
        ["basket"],
        needed=lambda a, b: ceil((a + b) / 9 if symmetric else a / 5),
        min_groups=12,
        symmetric=symmetric,
        small_group=small_group,
        own_bits=own_bits,
    )
    assert len(expected) > 20
    assert_rows(actual, expected)


@pytest.mark.parametrize(
    ("max_edits", "small_bucket"), [(2, 1), (2, 20), (1, 2), (3, 10)]
)
def test_fuzzy_matching_finds_all_pairs_when_large_buckets_are_split(
    frame, max_edits, small_bucket
):
    rng = random.Random(3)
    rows = {
        (
            rng.choice(["hot", "hot", "hot", None]),
            "".join(rng.choices("abé😀", k=rng.randrange(7)))
            + rng.choice(["", " smith"]),
        )
        for _ in range(300)
    }
    pairs = combinations(sorted(rows, key=lambda row: (len(row[1]), row[1])), 2)
    distances = [
        (a, b, brute_force.edit_distance(a[1], b[1])) for a, b in pairs if a[0] == b[0]
    ]
    actual = find_fuzzy_pairs(
        frame(rows, "block string, name string"),
        ["block"],
        "name",
        max_edits,
        small_bucket,
    )
    assert_rows(
        [(tuple(a), tuple(b), edits) for a, b, edits in actual.collect()],
        [d for d in distances if d[2] <= max_edits],
    )


def test_connected_components_on_shuffled_chain_star_and_random_graph(frame):
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    edges = (
        list(zip(chain, chain[1:]))
        + [(999, leaf) for leaf in range(400, 700)]
        + [(2000, 2000)]
    )
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(130)
    ]
    expected = [
        (node, root)
        for node, root in brute_force.components(edges).items()
        if node != root
    ]
    assert_rows(connected_components(frame(edges, "a int, b int")), expected)


def test_page_rank_handles_cycles_and_dangling_and_isolated_nodes(frame):
    weights = {(0, 1): 3, (1, 0): 1, (2, 0): 1, (2, 3): 4, (4, 2): 2}
    edges = frame(
        [(*edge, weight) for edge, weight in weights.items()],
        "source int, target int, weight bigint",
    )
    scores = dict(
        page_rank(frame([(node,) for node in range(6)], "node int"), edges).collect()
    )
    assert scores == pytest.approx(brute_force.page_rank(range(6), weights), abs=1e-8)
