"""Data profiling for raw string tables before cleaning. All rows are included, and empty strings count as null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    dayofmonth,
    get,
    inline,
    length,
    lit,
    month,
    octet_length,
    posexplode,
    struct,
    when,
)

from tillstar.functions.money import sum_or_zero
from tillstar.functions.parsing import parse_date, parse_decimal, parse_whole
from tillstar.functions.text import (
    empty_to_null,
    first_matching_name,
    named,
    concat_matching_names,
)
from tillstar.operators.cleaning import blanks_to_null
from tillstar.operators.dedup import possible_repeats
from tillstar.operators.frames import records
from tillstar.settings import DATE_FORMATS

# The value types that each column type can hold, narrowest column type first.
_COMPATIBLE_TYPES = {
    "int": ("int",),
    "bigint": ("int", "bigint"),
    "double": ("int", "bigint", "double"),
    "date": ("date",),
    "boolean": ("boolean",),
}


def discover_types(raw: DataFrame) -> DataFrame:
    """Return one row per column with the narrowest type that fits all its values, using one scan and no sampling."""
    dtype = col("kind")
    non_null_count = col("filled")
    type_counts = [
        sum_or_zero(when(dtype.isin(*types), col("cells"))).alias(name)
        for name, types in _COMPATIBLE_TYPES.items()
    ]
    narrowest = when(
        non_null_count > 0,
        first_matching_name(
            {name: col(name) == non_null_count for name in _COMPATIBLE_TYPES}
        ),
    )
    return (
        _explode_cells(raw)
        .groupBy("position", _infer_type(col("value")).alias("kind"))
        .agg(count("value").alias("cells"))
        .groupBy("position")
        .agg(F.sum("cells").alias("filled"), *type_counts)
        .select(
            _column_name(raw),
            (col("position") + 1).alias("position"),
            non_null_count,
            col("bigint").alias("whole_values"),
            col("double").alias("numeric_values"),
            col("date").alias("iso_dates"),
            coalesce(narrowest, lit("string")).alias("inferred_type"),
        )
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Return one row per column with its non-null, distinct, padded and non-ASCII counts, length range and mode.

    Values are pre-aggregated, so each distinct value is measured once and a skewed value is shuffled once per task.
    """
    value, frequency = col("value"), col("copies")
    value_counts = (
        _explode_cells(raw)
        .groupBy("position", "value")
        .agg(count(value).alias("copies"))
    )
    metrics = [
        F.sum(frequency).alias("filled"),
        count(value).alias("distinct_values"),
        F.min(length(value)).alias("min_length"),
        F.max(length(value)).alias("max_length"),
        sum_or_zero(when(value.startswith(" ") | value.endswith(" "), frequency)).alias(
            "padded"
        ),
        sum_or_zero(when(octet_length(value) > length(value), frequency)).alias(
            "non_ascii"
        ),
        F.min(struct(-frequency, value))["value"].alias("top_value"),
        F.max(frequency).alias("top_count"),
    ]
    profile = value_counts.groupBy("position").agg(*metrics)
    return profile.select(_column_name(raw), *profile.columns[1:])


def profile_date_formats(
    raw: DataFrame, column: str, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Return one row per date format found in ``column``, including ``missing`` and ``unreadable``.

    ``swappable_rows`` counts ambiguous year-last dates, where swapping day and month gives a different valid date.
    """
    text = empty_to_null(col(column))
    day = col("day")
    matches = {fmt: parse_date(text, [fmt]).isNotNull() for fmt in formats}
    is_year_last = col("spelling").isin(
        [fmt for fmt in formats if fmt.endswith("yyyy")]
    )
    is_ambiguous = (
        is_year_last & (dayofmonth(day) <= 12) & (dayofmonth(day) != month(day))
    )
    return (
        raw.groupBy(column)
        .agg(count("*").alias("copies"))
        .withColumn("day", parse_date(text, formats))
        .withColumn(
            "spelling",
            first_matching_name(
                {"missing": text.isNull(), **matches, "unreadable": lit(True)}
            ),
        )
        .groupBy("spelling")
        .agg(
            F.sum("copies").alias("row_count"),
            F.min(day).alias("earliest"),
            F.max(day).alias("latest"),
            sum_or_zero(when(is_ambiguous, col("copies"))).alias("swappable_rows"),
        )
    )


def find_conflicting_keys(raw: DataFrame, key: str) -> DataFrame:
    """Return one row per non-null key with conflicting values, where deduplication would lose information."""
    value_columns = [name for name in raw.columns if name != key]

    def has_conflict(name: str) -> Column:
        text = coalesce(named(name), lit(""))
        return F.min(text) != F.max(text)

    return (
        blanks_to_null(raw)
        .filter(col(key).isNotNull())
        .transform(possible_repeats, [key])
        .groupBy(key, *map(named, value_columns))
        .agg(count("*").alias("_copies"))
        .groupBy(col(key).alias("row_key"))
        .agg(
            F.sum("_copies").alias("copies"),
            count("*").alias("versions"),
            concat_matching_names(
                {name: has_conflict(name) for name in value_columns}
            ).alias("differing_columns"),
        )
        .filter(col("versions") > 1)
    )


def find_heavy_hitters(
    raw: DataFrame, columns: Sequence[str], min_support: float = 0.005
) -> DataFrame:
    """Return each column's non-null values that occur in at least a ``min_support`` fraction of rows, with row counts.

    The first scan finds candidates using a sketch of at most ``2 / min_support`` values per column, and the second
    counts only those candidates. Neither scan shuffles the long tail of infrequent values.
    """
    keys = blanks_to_null(raw.select(*columns))
    frequent_items = keys.freqItems(list(columns), min_support / 2).first()
    candidates = records(
        {
            "column_name": name,
            "key_value": when(col(name).isin([v for v in values if v]), col(name)),
        }
        for name, values in zip(columns, frequent_items)
    )
    return (
        keys.select(inline(candidates))
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("estimated_rows"))
        .withColumn(
            "total_rows",
            F.sum("estimated_rows").over(Window.partitionBy("column_name")),
        )
        .filter(
            col("key_value").isNotNull()
            & (col("estimated_rows") / col("total_rows") >= min_support)
        )
    )


def _explode_cells(raw: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with its zero-based column ``position`` and ``value``.

    An all-null row is appended so that every column appears even if the table is empty.
    """
    null_row = raw.sparkSession.range(1, numPartitions=1).select()
    return (
        raw.unionByName(null_row, allowMissingColumns=True)
        .select(posexplode(array(*map(named, raw.columns))).alias("position", "value"))
        .withColumn("value", empty_to_null(col("value")))
    )


def _column_name(raw: DataFrame) -> Column:
    return get(lit(raw.columns), "position").alias("column_name")


def _infer_type(text: Column) -> Column:
    checks = {
        "int": parse_whole(text).isNotNull(),
        "bigint": (octet_length(text) >= len(str(2**31)))
        & parse_whole(text, "bigint").isNotNull(),
        "double": parse_decimal(text).isNotNull(),
        "date": parse_date(text, ["yyyy-MM-dd"]).isNotNull(),
    }
    is_boolean = octet_length(text).between(4, 5) & text.rlike(r"(?i)^(true|false)\z")
    # Spaces, signs, decimal points and digits all sort before ":", so one comparison skips parsing alphabetic text.
    return coalesce(
        when(text < ":", first_matching_name(checks)).when(is_boolean, "boolean"),
        when(text.isNotNull(), "string"),
    )
