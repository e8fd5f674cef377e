"""Refresh the processed zone: clean the raw data, build the star schema, and publish it if quality checks pass."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillstar.operators.frames import union_with_labels, small_frame
from tillstar.operators.profiling import discover_types
from tillstar.operators.quality import QualityReport, standard_checks, unique
from tillstar.operators.star import kept_star, row_counts
from tillstar.schema import DIMENSIONS, FACT_ORDERS, Tables
from tillstar.session import run_concurrently
from tillstar.settings import Settings
from tillstar.sources.drops import list_data_files
from tillstar.sources.extracts import read_extracts, write_extracts
from tillstar.sources.processed import publish_tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """Refresh result for one delivery. ``published`` holds the written tables, or is empty if a check failed."""

    built_rows: dict[str, int]
    report: QualityReport
    published: Tables


@dataclass(frozen=True)
class AuditedRefreshResult:
    """A refresh result with its run log (``stage``, ``item``, ``outcome``) and the data files written."""

    refresh: RefreshResult
    run_log: DataFrame
    written_files: DataFrame | None


def refresh(
    spark: SparkSession,
    raw_folder: str,
    processed_folder: str,
    settings: Settings = Settings(),
) -> RefreshResult:
    """Publish the delivery in ``raw_folder``, or raise ``QualityError`` and leave the processed zone unchanged."""
    result = attempt_refresh(spark, raw_folder, processed_folder, settings)
    result.report.enforce()
    return result


def attempt_refresh(
    spark: SparkSession,
    raw_folder: str,
    processed_folder: str,
    settings: Settings = Settings(),
) -> RefreshResult:
    """Like ``refresh``, but return quality check failures in the result instead of raising."""
    extracts = read_extracts(spark, raw_folder, settings.cleaning.quoted_line_breaks)
    return _check_and_publish(spark, extracts, processed_folder, settings)


def audited_refresh(
    spark: SparkSession,
    raw_folder: str,
    processed_folder: str,
    settings: Settings = Settings(),
    incoming: Tables | None = None,
) -> AuditedRefreshResult:
    """Write any ``incoming`` extracts to the raw zone, infer column types, run the refresh, and log every stage.

    Inferred types are used only in the log. Cleaning always starts from string columns.
    """
    if incoming:
        write_extracts(incoming, raw_folder)
    extracts = read_extracts(spark, raw_folder, settings.cleaning.quoted_line_breaks)
    inferred_types = union_with_labels(
        {f"raw_{dataset}": discover_types(df) for dataset, df in extracts.items()}
    )
    columns, result = run_concurrently(
        spark,
        inferred_types.collect,
        lambda: _check_and_publish(spark, extracts, processed_folder, settings),
    )

    log_entries = [
        ("discover", f"{c.table_name}.{c.column_name}", c.inferred_type)
        for c in columns
    ]
    log_entries += [
        ("transform", table, str(row_count))
        for table, row_count in result.built_rows.items()
    ]
    for check_result in result.report.results:
        log_entries.append(
            (
                "validate",
                check_result.check_name,
                "PASS" if check_result.passed else "FAIL",
            )
        )
        if not check_result.passed:
            break
    written_files = None
    if result.published:
        written_files = union_with_labels(
            {
                name: list_data_files(spark, processed_folder, name)
                for name in result.published
            }
        )
        file_stats = written_files.groupBy("table_name").agg(count("*"), F.sum("size"))
        counts, file_stats = run_concurrently(
            spark, row_counts(result.published).collect, file_stats.collect
        )
        log_entries += [("write", table, str(row_count)) for table, row_count in counts]
        for table_stats in sorted(file_stats):
            log.info("%s: wrote %d data files, %d bytes", *table_stats)
    return AuditedRefreshResult(
        result,
        small_frame(spark, log_entries, "stage string, item string, outcome string"),
        written_files,
    )


def _check_and_publish(
    spark: SparkSession, extracts: Tables, processed_folder: str, settings: Settings
) -> RefreshResult:
    with kept_star(extracts, settings.cleaning) as star:
        # Count the dimensions first to warm the caches, so the checks do not each recompute them. This also caches
        # the facts, from which the date dimension is derived. The checks already provide the fact row count.
        counts = dict(
            row_counts({spec.name: star[spec.name] for spec in DIMENSIONS}).collect()
        )
        report = QualityReport.of(star, standard_checks(settings.thresholds))
        counts_by_check = {
            result.check_name: result.row_count for result in report.results
        }
        counts[FACT_ORDERS.name] = counts_by_check[
            unique(FACT_ORDERS.name, FACT_ORDERS.key).name
        ]
        if report.first_failure:
            log.warning(
                "%s failed; %s stays as it was",
                report.first_failure.check_name,
                processed_folder,
            )
            return RefreshResult(counts, report, {})
        return RefreshResult(counts, report, publish_tables(star, processed_folder))
