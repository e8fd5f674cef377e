"""Data quality checks: detailed metrics for individual rules, and check suites with a pass/fail result per rule."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from tillstar.functions.money import sum_or_zero
from tillstar.operators.frames import small_frame, summarise, union_all
from tillstar.schema import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_ORDERS, Tables
from tillstar.settings import QualityThresholds


def measure_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row of uniqueness metrics for ``key``. Null counts as a single key value."""
    totals = _count_by_value(df, key).agg(
        sum_or_zero("copies").alias("row_count"),
        count("*").alias("distinct_keys"),
        sum_or_zero(col("copies") - 1).alias("surplus_rows"),
        coalesce(F.max("copies"), lit(0)).alias("max_copies"),
    )
    return totals.withColumn("passed", col("surplus_rows") == 0)


def measure_orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return one row of metrics on child rows whose ``foreign_key`` is null or has no matching parent.

    Child rows are aggregated by key before the join to avoid skew from hot keys.
    """
    parent_keys = (
        parent_df.select(col(parent_key).alias("value"))
        .distinct()
        .withColumn("known", lit(True))
    )
    is_orphan = col("known").isNull()
    totals = (
        _count_by_value(child_df, foreign_key)
        .join(parent_keys, "value", "left")
        .agg(
            sum_or_zero("copies").alias("child_rows"),
            sum_or_zero(when(is_orphan, col("copies"))).alias("orphan_rows"),
            sum_or_zero(when(col("value").isNull(), col("copies"))).alias("null_rows"),
            count(when(is_orphan, col("value"))).alias("orphan_keys"),
        )
    )
    return totals.withColumn("passed", col("orphan_rows") == 0)


def measure_nulls(df: DataFrame, allowed_fractions: Mapping[str, float]) -> DataFrame:
    """Return one row of null metrics per specified column, computed in a single scan. An empty table passes."""

    def build_metrics(column: str, allowed_fraction: float) -> dict:
        null_count = count_if(col(column).isNull())
        null_fraction = _fraction(null_count, count("*"))
        return {
            "column_name": column,
            "row_count": count("*"),
            "null_rows": null_count,
            "null_fraction": null_fraction,
            "allowed_fraction": float(allowed_fraction),
            "passed": null_fraction <= allowed_fraction,
        }

    return summarise(
        df,
        [
            build_metrics(column, threshold)
            for column, threshold in allowed_fractions.items()
        ],
    )


def measure_ranges(
    df: DataFrame, ranges: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Return one row of range metrics per specified column, computed in a single scan. Bounds are inclusive."""

    def build_metrics(column: str, low: float, high: float) -> dict:
        value = col(column)
        below_count = count_if(value < low)
        above_count = count_if(value > high)
        return {
            "measure": column,
            "unchecked": count_if(value.isNull()),
            "below": below_count,
            "inside": count(value) - below_count - above_count,
            "above": above_count,
            "min_value": F.min(value).cast("double"),
            "max_value": F.max(value).cast("double"),
            "passed": below_count + above_count == 0,
        }

    return summarise(
        df, [build_metrics(column, *bounds) for column, bounds in ranges.items()]
    )


@dataclass(frozen=True)
class RowCheck:
    """A row-level check, where ``broken`` is true for violations. All row checks on a table share one scan."""

    name: str
    table: str
    broken: Column
    allowed_fraction: float = 0.0


@dataclass(frozen=True)
class TableCheck:
    """A check across multiple rows. ``measure`` returns one row with the row count and the violation count."""

    name: str
    measure: Callable[[Tables], DataFrame]
    allowed_fraction: float = 0.0


Check = RowCheck | TableCheck


def unique(table: str, key: str) -> Check:
    """Build a check that ``key`` has no duplicates."""
    return TableCheck(
        f"{table}_no_duplicates",
        lambda tables: measure_key(tables[table], key).select(
            "row_count", "surplus_rows"
        ),
    )


def refers_to(
    table: str, foreign_key: str, parent: str, parent_key: str | None = None
) -> Check:
    """Build a referential integrity check. A null foreign key counts as a violation."""

    def count_violations(tables: Tables) -> DataFrame:
        orphan_metrics = measure_orphans(
            tables[table], foreign_key, tables[parent], parent_key or foreign_key
        )
        return orphan_metrics.select("child_rows", "orphan_rows")

    return TableCheck(f"{table}_to_{parent}_referential_integrity", count_violations)


def filled(table: str, column: str, allowed_fraction: float = 0.0) -> Check:
    """Build a check that the fraction of nulls does not exceed ``allowed_fraction``."""
    return RowCheck(
        f"{table}_{column}_nulls", table, col(column).isNull(), allowed_fraction
    )


def in_range(
    table: str, column: str, low: float, high: float, allowed_fraction: float = 0.0
) -> Check:
    """Build a check that values are within inclusive bounds. Null passes; NaN does not."""
    return RowCheck(
        f"{table}_{column}_range",
        table,
        ~col(column).between(low, high),
        allowed_fraction,
    )


def matches(
    table: str, column: str, pattern: str, allowed_fraction: float = 0.0
) -> Check:
    """Build a check that values fully match a regular expression. Null passes."""
    is_violation = ~col(column).rlike(rf"^(?:{pattern})\z")
    return RowCheck(f"{table}_{column}_pattern", table, is_violation, allowed_fraction)


def standard_checks(thresholds: QualityThresholds = QualityThresholds()) -> list[Check]:
    """Return the nine checks that the star schema must pass before it is published."""
    fact_table = FACT_ORDERS.name
    dimensions = (DIM_CUSTOMERS, DIM_PRODUCTS)
    return [
        *(unique(spec.name, spec.key) for spec in (*dimensions, FACT_ORDERS)),
        *(
            filled(fact_table, column, thresholds.max_null_fraction)
            for column in ("quantity", "date_key")
        ),
        *(refers_to(fact_table, spec.key, spec.name) for spec in dimensions),
        in_range(fact_table, "quantity", *thresholds.quantity_range),
        in_range(fact_table, "line_total", *thresholds.line_total_range),
    ]


def run_checks(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return ``position``, ``check_name``, ``row_count``, ``violations`` and ``passed`` per check, as one query plan."""
    results, row_checks = [], defaultdict(list)
    for position, check in enumerate(checks, 1):
        metadata = {
            "position": position,
            "check_name": check.name,
            "allowed": float(check.allowed_fraction),
        }
        if isinstance(check, RowCheck):
            row_checks[check.table].append(
                {
                    **metadata,
                    "row_count": count("*"),
                    "violations": count_if(check.broken),
                }
            )
        else:
            counts = check.measure(tables).toDF("row_count", "violations")
            results.append(
                counts.withColumns(
                    {name: lit(value) for name, value in metadata.items()}
                )
            )
    results += [
        summarise(tables[table], metrics) for table, metrics in row_checks.items()
    ]
    passed = _fraction(col("violations"), col("row_count")) <= col("allowed")
    return union_all(results).select(
        "position", "check_name", "row_count", "violations", passed.alias("passed")
    )


@dataclass(frozen=True)
class QualityReport:
    """The collected results of ``run_checks``, in check order."""

    SCHEMA = "position int, check_name string, row_count bigint, violations bigint, passed boolean"

    results: tuple[Row, ...]

    @classmethod
    def of(cls, tables: Tables, checks: Sequence[Check]) -> QualityReport:
        """Run all checks without stopping at the first failure."""
        return cls(tuple(sorted(run_checks(tables, checks).collect())))

    @property
    def first_failure(self) -> Row | None:
        return next((result for result in self.results if not result.passed), None)

    def as_frame(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame."""
        return small_frame(spark, self.results, self.SCHEMA)

    def enforce(self) -> None:
        """Raise ``QualityError`` if any check failed."""
        if self.first_failure:
            raise QualityError(self)


class QualityError(RuntimeError):
    """Raised when a quality check fails. The message describes the first failure; ``report`` holds all results."""

    def __init__(self, report: QualityReport):
        failure = report.first_failure
        super().__init__(
            f"{failure.check_name} failed for {failure.violations} of {failure.row_count} rows"
        )
        self.report = report


class ReconciliationError(RuntimeError):
    """Raised when a job's output does not reconcile with its input."""


def _count_by_value(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(col(column).alias("value")).agg(count("*").alias("copies"))


def _fraction(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
