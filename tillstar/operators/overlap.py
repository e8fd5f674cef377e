"""Exact set similarity join: find item pairs that share enough groups, without enumerating all pairs in large groups.

For example, items are products and groups are their buyers or baskets. Co-occurrences in small groups are cheap to
count directly. For large groups, three filters prune the candidate pairs with no false negatives:

* Prefix filter (Chaudhuri et al., 2006). Order an item's groups by ascending size. If two items must share ``t``
  groups, each has at least ``t`` remaining at the first one they share. An item's largest groups, such as a guest
  account, are therefore never searched.
* Length filter. The threshold ``t`` grows with both items' group counts, so an item's remaining groups also bound the
  other item's group count. A symmetric search enforces this by adding compatible size classes to the join key.
* Count filter (Wang et al., 2012). If the prefix is extended by ``k`` groups, a qualifying pair co-occurs at least
  ``k + 1`` times within it. With ``k`` about ``t / 8``, chance co-occurrences rarely suffice, even for popular items.

The largest groups each get a dedicated bit in a per-item bitmap, which gives their exact co-occurrence count. Only if
there are also medium-sized groups are the few remaining candidates recounted with an additional join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    row_number,
    sequence,
    shiftright,
    when,
    zeroifnull,
)

from tillstar.operators.joins import chunked_join, lookup
from tillstar.sources.scratch import discard, materialize, materialize_with_metrics

SMALL_GROUP_SIZE = 16
DEDICATED_BITS = 2048

_SIZE_CLASS_RATIO = 1.5
_MAX_SIZE_CLASSES = 128
_PAIR_COLUMNS = ["item_a", "item_b", "groups_a", "groups_b"]


@dataclass(frozen=True)
class _BitmapLayout:
    """Layout of a bitmap of ``words`` 64-bit words, with one bit per group of more than ``own_above`` members."""

    own_above: float
    words: int

    def union(self) -> Column:
        """Return an aggregate expression that builds a bitmap from the ``bit`` column."""
        words = (
            f"bit_or(IF(bit DIV 64 = {word}, shiftleft(1L, bit % 64), 0))"
            for word in range(self.words)
        )
        return array(*map(expr, words))

    def common(self) -> Column:
        """Count the bits set in both ``bits_a`` and ``bits_b``. A null bitmap is treated as empty."""
        counts = (
            f"bit_count(bits_a[{word}] & bits_b[{word}])" for word in range(self.words)
        )
        return zeroifnull(expr(" + ".join(counts)))


def find_overlapping_pairs(
    memberships: DataFrame,
    item_col: str,
    group_keys: Sequence[str],
    needed: Callable[[Column, Column], Column],
    min_groups: int,
    symmetric: bool,
    small_group: int = SMALL_GROUP_SIZE,
    own_bits: int = DEDICATED_BITS,
) -> DataFrame:
    """Return pairs (``item_a``, ``item_b``) with group counts (``groups_a``, ``groups_b``) and overlap (``shared``).

    Only items in at least ``min_groups`` groups are considered. A pair is returned if it shares at least
    ``needed(groups_a, groups_b)`` groups, which must be positive and non-decreasing in both arguments. If
    ``symmetric``, each pair appears once, with the item in fewer groups first; otherwise each direction is evaluated
    separately. Duplicate memberships count once. ``small_group`` and ``own_bits`` only affect performance.
    """
    deduplicated = materialize(
        memberships.select(col(item_col).alias("item"), *group_keys).distinct(),
        "memberships",
    )
    groups, layout = _build_group_stats(deduplicated, group_keys, small_group, own_bits)
    entries, bitmaps, max_groups = _build_entries(
        lookup(deduplicated, groups, group_keys), layout, min_groups, small_group
    )
    discard(deduplicated)
    has_bit = col("size") > layout.own_above
    min_count = lit(min_groups)
    groups_a = col("groups_a")
    groups_b = col("groups_b")
    required = needed(groups_a, groups_b)

    def min_remaining(a: Column, b: Column) -> Column:
        return needed(a, b) - when(has_bit, 0).otherwise(
            _prefix_extension(needed(a, b))
        )

    probes = _with_side_suffix(entries, group_keys, "a").filter(
        col("remaining_a")
        >= min_remaining(groups_a, groups_a if symmetric else min_count)
    )
    members = _with_side_suffix(entries, group_keys, "b").filter(
        col("remaining_b") >= min_remaining(min_count, groups_b)
    )
    if symmetric:
        is_small = col("size") <= small_group
        probes, members = _explode_size_classes(
            probes, members, is_small, needed, min_remaining, min_groups, max_groups
        )
        is_pair = (groups_a < groups_b) | (
            (groups_a == groups_b) & (col("item_a") < col("item_b"))
        )
    else:
        is_pair = col("item_a") != col("item_b")
    is_candidate = (_pair_min("remaining") >= min_remaining(groups_a, groups_b)) & (
        when(has_bit, layout.common()).otherwise(_pair_min("groups")) >= required
    )

    join_overlap = col("met")
    bitmap_overlap = col("in_own")
    passes_count_filter = (join_overlap > _prefix_extension(required)) | (
        join_overlap + bitmap_overlap >= required
    )
    # Most pairs fail the count filter even with an upper bound for ``in_own``, so apply it before joining the bitmaps.
    candidates = (
        chunked_join(
            probes,
            members,
            [*group_keys, *["classes"] * symmetric],
            "size",
            col("item_b"),
        )
        .filter(is_pair & is_candidate)
        .groupBy(*_PAIR_COLUMNS)
        .agg(count_if(~has_bit).alias("met"), F.max(_pair_min("own")).alias("in_own"))
        .filter(passes_count_filter)
        .transform(lookup, _with_side_suffix(bitmaps, [], "a"), ["item_a"], "left")
        .transform(lookup, _with_side_suffix(bitmaps, [], "b"), ["item_b"], "left")
        .select(*_PAIR_COLUMNS, join_overlap, layout.common().alias("in_own"))
        .filter(passes_count_filter)
    )
    if layout.own_above > small_group:
        candidates = _count_shared_groups(
            candidates, entries.filter(~has_bit), group_keys
        )
    return candidates.select(
        *_PAIR_COLUMNS, (join_overlap + bitmap_overlap).alias("shared")
    ).filter(col("shared") >= required)


def _prefix_extension(required: Column) -> Column:
    """Return how many groups to search beyond the prefix. This reaches an item's last group only if the prefix does."""
    return shiftright(ceil(required).cast("long") + 5, 3)


def _explode_size_classes(
    probes: DataFrame,
    members: DataFrame,
    is_small: Column,
    needed: Callable[[Column, Column], Column],
    min_remaining: Callable[[Column, Column], Column],
    min_groups: int,
    max_groups: int,
) -> tuple[DataFrame, DataFrame]:
    """Replicate both sides per compatible size class, encoding each pair of classes in the ``classes`` join key.

    The probe is the item in fewer groups. Two items match in a group if both have ``min_remaining`` groups left there.
    Small groups use a single class, since comparing their members is cheaper than replicating them.
    """

    def get_size_class(group_count: Column) -> Column:
        return when(is_small, 0).otherwise(floor(log(_SIZE_CLASS_RATIO, group_count)))

    def get_lower_bound(size_class: Column) -> Column:
        return ceil(F.pow(_SIZE_CLASS_RATIO, size_class))

    def can_match_larger(size_class: Column) -> Column:
        lower = greatest(a, get_lower_bound(size_class))
        return is_small | (
            (needed(a, lower) <= a) & (min_remaining(a, lower) <= col("remaining_a"))
        )

    def can_match_smaller(size_class: Column) -> Column:
        lower = get_lower_bound(size_class)
        upper = get_lower_bound(size_class + 1)
        return is_small | (
            (needed(lower, b) < upper) & (min_remaining(lower, b) <= col("remaining_b"))
        )

    a = col("groups_a")
    b = col("groups_b")
    other_class = col("classes")
    larger = F.filter(
        sequence(get_size_class(a), get_size_class(lit(max_groups))), can_match_larger
    )
    smaller = F.filter(
        sequence(get_size_class(lit(max(min_groups, 1))), get_size_class(b)),
        can_match_smaller,
    )
    return (
        probes.withColumn("classes", explode(larger)).withColumn(
            "classes", get_size_class(a) * _MAX_SIZE_CLASSES + other_class
        ),
        members.withColumn("classes", explode(smaller)).withColumn(
            "classes", other_class * _MAX_SIZE_CLASSES + get_size_class(b)
        ),
    )


def _build_group_stats(
    memberships: DataFrame, group_keys: Sequence[str], small_group: int, own_bits: int
) -> tuple[DataFrame, _BitmapLayout]:
    """Return each group's ``size`` and ``bit`` index (null except for the largest groups), and the bitmap layout."""
    size = col("size")
    thresholds = [*(small_group * 2**exponent for exponent in range(10)), math.inf]
    group_sizes, metrics = materialize_with_metrics(
        memberships.groupBy(*group_keys).agg(count("*").alias("size")),
        "groups",
        above=array(*(count_if(size > threshold) for threshold in thresholds)),
    )
    counts_above = dict(zip(thresholds, metrics["above"]))
    bitmap_threshold = min(
        threshold for threshold in thresholds if counts_above[threshold] <= own_bits
    )
    layout = _BitmapLayout(
        bitmap_threshold, max(math.ceil(counts_above[bitmap_threshold] / 64), 1)
    )

    has_bit = size > bitmap_threshold
    bit_index = row_number().over(Window.partitionBy(has_bit).orderBy(*group_keys)) - 1
    bitmap_groups = group_sizes.filter(has_bit).withColumn("bit", bit_index)
    return (
        bitmap_groups.unionByName(
            group_sizes.filter(~has_bit), allowMissingColumns=True
        ),
        layout,
    )


def _build_entries(
    memberships: DataFrame, layout: _BitmapLayout, min_groups: int, small_group: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the memberships with their filter statistics, the item bitmaps, and the maximum group count per item.

    ``own`` counts the item's groups that have a bit. ``remaining`` counts its groups at least as large as this one,
    treating all small groups as equal in size. Only memberships of groups with a bit include the item's ``bits``.
    """
    size = col("size")
    with_level = materialize(
        memberships.withColumn("level", greatest(size, lit(small_group))),
        "sized-memberships",
    )
    has_bit = col("level") > layout.own_above
    bitmaps = materialize(
        with_level.filter(has_bit).groupBy("item").agg(layout.union().alias("bits")),
        "bitmaps",
    )

    running_window = Window.partitionBy("item").orderBy(desc("level"))
    item_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Window partitions stay small: an item has one row per distinct group size, at most sqrt(2 * membership count).
    level_stats = (
        with_level.groupBy("item", "level")
        .agg(count("*").alias("at_level"))
        .select(
            "item",
            "level",
            F.sum("at_level").over(item_window).alias("groups"),
            F.sum(when(has_bit, col("at_level")).otherwise(0))
            .over(item_window)
            .alias("own"),
            F.sum("at_level").over(running_window).alias("remaining"),
        )
        .filter(col("groups") >= min_groups)
    )
    entries = lookup(with_level.filter(size > 1), level_stats, ["item", "level"])
    materialized, metrics = materialize_with_metrics(
        entries.drop("level", "bit"), "entries", most=F.max("groups")
    )
    discard(with_level)
    with_bits = lookup(materialized.filter(size > layout.own_above), bitmaps, ["item"])
    without_bits = materialized.filter(size <= layout.own_above)
    return (
        with_bits.unionByName(without_bits, allowMissingColumns=True),
        bitmaps,
        metrics["most"] or 1,
    )


def _count_shared_groups(
    pairs: DataFrame, entries: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Recompute each pair's ``met`` as the number of groups in ``entries`` that contain both items."""
    return (
        pairs.transform(
            lookup,
            entries.select(col("item").alias("item_a"), *group_keys),
            ["item_a"],
            "left",
        )
        .transform(
            lookup,
            entries.select(col("item").alias("item_b"), *group_keys, "size"),
            ["item_b", *group_keys],
            "left",
        )
        .groupBy(*_PAIR_COLUMNS, "in_own")
        .agg(count("size").alias("met"))
    )


def _with_side_suffix(
    df: DataFrame, group_keys: Sequence[str], suffix: str
) -> DataFrame:
    return df.toDF(
        *(
            name if name in (*group_keys, "size") else f"{name}_{suffix}"
            for name in df.columns
        )
    )


def _pair_min(name: str) -> Column:
    return least(f"{name}_a", f"{name}_b")
