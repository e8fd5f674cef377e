"""Running sums and previous/next values over groups of any size.

A window function processes a whole group in one task, which fails when ranking the entire catalog or when one
account has a third of all orders. Instead, rows are range-partitioned into evenly sized slices regardless of
group boundaries. Windows run within each slice, and the values carried across slice boundaries are computed
from per-slice aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    zeroifnull,
)
from pyspark.sql.window import WindowSpec

from tillstar.operators.joins import lookup
from tillstar.sources.scratch import materialize

_SLICE = "_slice"
_POSITION = "_position"
_GLOBAL_KEY = "_everything"


@dataclass(frozen=True)
class Scan:
    """An exclusive prefix scan: an aggregate over the preceding rows or, if ``backward``, the following rows.

    ``fold`` is the window aggregate, ``summary`` is the same aggregate over a whole slice, and ``combine`` merges
    the slice-local result with the value carried over from other slices.
    """

    value: Column
    fold: Callable[[Column], Column]
    summary: Column
    combine: Callable[[Column, Column], Column]
    backward: bool = False


def sum_before(value: Column) -> Scan:
    """Build a scan that sums ``value`` over the group's preceding rows, giving 0 for the first row."""
    return Scan(
        value,
        F.sum,
        F.sum(value),
        lambda local, carry: zeroifnull(local) + zeroifnull(carry),
    )


def last_before(value: Column) -> Scan:
    """Build a scan that finds the last non-null ``value`` among the group's preceding rows."""
    return Scan(value, _last_non_null, max_by(value, _position_of(value)), coalesce)


def first_after(value: Column) -> Scan:
    """Build a scan that finds the first non-null ``value`` among the group's following rows."""
    return Scan(
        value,
        _last_non_null,
        min_by(value, _position_of(value)),
        coalesce,
        backward=True,
    )


def sort_into_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort by ``keys`` and ``order_by`` and range-partition into slices. The ordering should have no large ties.

    The result is materialized because recomputing the sort would produce different slice boundaries. It can be
    filtered and scanned any number of times.
    """
    helpers = {
        _GLOBAL_KEY: lit(True),
        _SLICE: spark_partition_id(),
        _POSITION: monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*keys, *order_by).withColumns(helpers), "lined-up")


def scan(sorted_df: DataFrame, keys: Sequence[str], **scans: Scan) -> DataFrame:
    """Add one column per named scan. ``sorted_df`` must come from ``sort_into_slices`` with the same ``keys``."""
    group_keys = list(keys) or [_GLOBAL_KEY]
    slice_keys = [*group_keys, _SLICE]
    aliases = {name: f"_carried_{name}" for name in scans}

    summaries = sorted_df.groupBy(*slice_keys).agg(
        *(spec.summary.alias(aliases[name]) for name, spec in scans.items())
    )
    carries = summaries.withColumns(
        {
            aliases[name]: spec.fold(col(aliases[name])).over(
                _preceding_window(group_keys, _SLICE, spec.backward)
            )
            for name, spec in scans.items()
        }
    ).dropna(how="all", subset=list(aliases.values()))

    # Only a slice's first and last groups can cross its boundaries, so the broadcast has at most two rows per slice.
    with_carries = lookup(
        sorted_df, broadcast(carries), slice_keys, "left", match_nulls=True
    )
    return with_carries.withColumns(
        {
            name: spec.combine(
                spec.fold(spec.value).over(
                    _preceding_window(slice_keys, _POSITION, spec.backward)
                ),
                col(aliases[name]),
            )
            for name, spec in scans.items()
        }
    ).drop(*aliases.values())


def _preceding_window(
    partition_by: Sequence[str], order_by: str, backward: bool
) -> WindowSpec:
    sort_order = desc(order_by) if backward else asc(order_by)
    return (
        Window.partitionBy(*partition_by)
        .orderBy(sort_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _position_of(value: Column) -> Column:
    return when(value.isNotNull(), col(_POSITION))
