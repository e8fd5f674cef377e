"""Test each data quality check on valid and invalid rows, and the profiling of raw tables."""

import pytest
from pyspark.sql.functions import col, when

from tillstar.operators import quality
from tillstar.operators.profiling import discover_types, find_heavy_hitters
from tillstar.operators.quality import QualityError, QualityReport


@pytest.mark.parametrize(
    ("make_check", "values", "violations", "passed"),
    [
        (lambda: quality.unique("t", "x"), [1, 2, None], 0, True),
        (lambda: quality.unique("t", "x"), [1, 1, 1], 2, False),
        (lambda: quality.unique("t", "x"), [None, None], 1, False),
        (lambda: quality.filled("t", "x"), [], 0, True),
        (lambda: quality.filled("t", "x", 0.25), [1, 2, 3, None], 1, True),
        (lambda: quality.filled("t", "x", 0.25), [1, 2, None], 1, False),
        (lambda: quality.in_range("t", "x", 1, 100), [1, 100, None], 0, True),
        (
            lambda: quality.in_range("t", "x", 1, 100),
            [5, 500, 0.5, float("nan")],
            3,
            False,
        ),
        (lambda: quality.refers_to("t", "x", "parents", "id"), [1, 1], 0, True),
        (
            lambda: quality.refers_to("t", "x", "parents", "id"),
            [1, 9, 9, None],
            3,
            False,
        ),
        (lambda: quality.matches("t", "x", r"1\.0|2"), [1, 21, None], 1, False),
    ],
)
def test_check_counts_violations(frame, make_check, values, violations, passed):
    tables = {
        "t": frame([(value,) for value in values], "x double"),
        "parents": frame([(1,), (1,), (None,)], "id double"),
    }
    (result,) = QualityReport.of(tables, [make_check()]).results
    assert (result.row_count, result.violations, result.passed) == (
        len(values),
        violations,
        passed,
    )


def test_quality_error_reports_first_failure_and_includes_all_results(frame):
    checks = [
        quality.filled("t", "x"),
        quality.in_range("t", "x", 0, 1),
        quality.unique("t", "x"),
    ]
    with pytest.raises(
        QualityError, match="t_x_range failed for 2 of 2 rows"
    ) as exc_info:
        QualityReport.of({"t": frame([(5,), (5,)], "x int")}, checks).enforce()
    assert [result.passed for result in exc_info.value.report.results] == [
        True,
        False,
        False,
    ]


def test_type_inference_picks_narrowest_type_per_column(frame):
    columns = [
        ("int", [" 1", "-2", ""]),
        ("bigint", ["1", "2147483648", None]),
        ("double", ["1", "9" * 20, "1e3"]),
        ("date", ["2024-02-29", None, None]),
        ("boolean", ["TRUE", "false", None]),
        ("string", ["2024-02-29", "02/29/2024", None]),
        ("string", ["1", "true", None]),
        ("string", [None, "", None]),
    ]
    raw_df = frame(
        zip(*(values for _, values in columns)),
        ", ".join(f"`c.{n}` string" for n in range(len(columns))),
    )
    profiles = discover_types(raw_df).orderBy("position").collect()
    assert [profile.inferred_type for profile in profiles] == [
        expected for expected, _ in columns
    ]


def test_finds_heavy_hitters_within_and_across_partitions(spark):
    row_id = col("id")
    key = (
        when(row_id % 200 == 0, "spread")
        .when(row_id < 700, "bunched")
        .when(row_id % 7 == 0, "")
    )
    keys_df = spark.range(100_000, numPartitions=9).select(
        key.otherwise(row_id.cast("string")).alias("key")
    )
    actual = find_heavy_hitters(keys_df, ["key"]).collect()
    assert sorted(map(tuple, actual)) == [
        ("key", "bunched", 696, 100_000),
        ("key", "spread", 500, 100_000),
    ]
