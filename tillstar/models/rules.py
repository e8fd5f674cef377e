"""Suggest data quality checks by profiling historical warehouse data."""

from __future__ import annotations

import math
import re
from collections.abc import Collection, Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_replace, when
from pyspark.sql.types import IntegralType, NumericType, StringType

from tillstar.functions.parsing import is_finite
from tillstar.operators import quality
from tillstar.operators.frames import small_frame, summarise
from tillstar.operators.joins import lookup
from tillstar.schema import Tables
from tillstar.session import map_concurrently, run_concurrently

# A string's format mask replaces each run of a character class with that class's symbol.
_CHAR_CLASS_PATTERNS = {"A": r"\p{Lu}+", "a": r"[\p{L}&&[^\p{Lu}]]+", "9": "[0-9]+"}

_MIN_PATTERN_FRACTION = 0.01
_MIN_COVERAGE = 0.9
_RANGE_MARGIN = 0.25


class RuleSuggestion(NamedTuple):
    """A suggested check. ``rule`` is ``null_limit``, ``range`` (``low`` to ``high``) or ``pattern``.

    ``observed_fraction`` is the historical violation rate, and ``allowed_fraction`` is the maximum for a batch.
    """

    table_name: str
    column_name: str
    rule: str
    observed_fraction: float = 0.0
    allowed_fraction: float = 0.0
    low: float | None = None
    high: float | None = None
    pattern: str | None = None


_SCHEMA = (
    "table_name string, column_name string, rule string, observed_fraction double, allowed_fraction double, "
    "low double, high double, pattern string"
)


def suggest_rules(
    tables: Tables, growing: Collection[str] = ("date_key", "year")
) -> DataFrame:
    """Return one ``RuleSuggestion`` per row. The input tables pass every suggested rule.

    Every column gets a null rate limit. Numeric columns get a range, except those in ``growing``, which increase
    over time. String columns get a pattern if at least 90% of their non-null values have a common format (such as
    an ID format), meaning one shared by at least 1% of the values.
    """
    spark = next(iter(tables.values())).sparkSession
    per_table = map_concurrently(
        spark,
        lambda name: list(_suggest_table_rules(name, tables[name], growing)),
        tables,
    )
    return small_frame(
        spark,
        [suggestion for suggestions in per_table for suggestion in suggestions],
        _SCHEMA,
    )


def as_checks(suggestions: Iterable[RuleSuggestion | Row]) -> list[quality.Check]:
    """Convert accepted suggestions to checks for ``run_checks``."""
    builders = {
        "null_limit": lambda s: quality.filled(
            s.table_name, s.column_name, s.allowed_fraction
        ),
        "range": lambda s: quality.in_range(
            s.table_name, s.column_name, s.low, s.high, s.allowed_fraction
        ),
        "pattern": lambda s: quality.matches(
            s.table_name, s.column_name, s.pattern, s.allowed_fraction
        ),
    }
    return [builders[suggestion.rule](suggestion) for suggestion in suggestions]


def _suggest_table_rules(
    table: str, df: DataFrame, growing: Collection[str]
) -> Iterator[RuleSuggestion]:
    column_stats, masks = run_concurrently(
        df.sparkSession, _column_summary(df).collect, lambda: _find_common_patterns(df)
    )
    for stats in column_stats:
        if not stats.rows:
            return
        yield RuleSuggestion(
            table,
            stats.name,
            "null_limit",
            *_violation_fractions(stats.rows - stats.filled, stats.rows),
        )
        if stats.low is not None and stats.name not in growing:
            range_fractions = _violation_fractions(
                stats.filled - stats.finite, stats.rows
            )
            yield RuleSuggestion(
                table, stats.name, "range", *range_fractions, *_widen_range(stats)
            )
        column_masks = [mask for mask in masks if mask.name == stats.name]
        match_count = sum(mask.copies for mask in column_masks)
        if column_masks and match_count >= _MIN_COVERAGE * stats.filled:
            pattern = "|".join(
                "".join(
                    _CHAR_CLASS_PATTERNS.get(symbol, re.escape(symbol))
                    for symbol in mask.shape
                )
                for mask in column_masks
            )
            yield RuleSuggestion(
                table,
                stats.name,
                "pattern",
                *_violation_fractions(stats.filled - match_count, stats.rows),
                pattern=pattern,
            )


def _column_summary(df: DataFrame) -> DataFrame:
    def build_metrics(name: str) -> dict:
        data_type = df.schema[name].dataType
        numeric_value = (
            col(name) if isinstance(data_type, NumericType) else lit(None)
        ).cast("double")
        finite_value = when(is_finite(numeric_value), numeric_value)
        return {
            "name": name,
            "rows": count("*"),
            "filled": count(name),
            "finite": count(finite_value),
            "low": F.min(finite_value),
            "high": F.max(finite_value),
            "is_whole": isinstance(data_type, IntegralType),
        }

    return summarise(df, map(build_metrics, df.columns))


def _find_common_patterns(df: DataFrame) -> list[Row]:
    """Collect each string column's common format masks. The frequency threshold caps them at 100 per column."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    if not string_columns:
        return []
    mask = col("text")
    for symbol, regex in _CHAR_CLASS_PATTERNS.items():
        mask = regexp_replace(mask, regex, symbol)
    counts_df = (
        df.unpivot([], string_columns, "name", "text")
        .dropna()
        .groupBy("name", mask.alias("shape"))
        .agg(count("*").alias("copies"))
    )
    totals_df = counts_df.groupBy("name").agg(F.sum("copies").alias("filled"))
    common_df = lookup(counts_df, totals_df, ["name"]).filter(
        col("copies") >= _MIN_PATTERN_FRACTION * col("filled")
    )
    return sorted(common_df.collect(), key=lambda row: (-row.copies, row.shape))


def _widen_range(stats: Row) -> tuple[float, float]:
    """Pad the observed range, keeping it non-negative if it was. Integers are often codes, so they get no margin."""
    margin = 0 if stats.is_whole else (stats.high - stats.low) * _RANGE_MARGIN
    lower = stats.low - margin if stats.low < 0 else max(stats.low - margin, 0)
    return float(math.floor(lower)), float(math.ceil(stats.high + margin))


def _violation_fractions(violation_count: int, row_count: int) -> tuple[float, float]:
    """Return the observed violation rate and a limit of 1.5 times that rate plus three standard errors."""
    observed = violation_count / row_count
    allowed = 1.5 * observed + 3 * math.sqrt(observed * (1 - observed) / row_count)
    return observed, min(math.ceil(allowed * 1000) / 1000, 1.0)
