"""Write the standard reports, either standalone or as the last stage of the pipeline."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tillstar.analytics.reports import spend_per_customer, build_standard_reports
from tillstar.operators.frames import kept
from tillstar.plans.load import TableLoadResult, load_warehouse
from tillstar.plans.refresh import RefreshResult, attempt_refresh
from tillstar.plans.summaries import MonthlySales
from tillstar.schema import FACT_ORDERS, Tables
from tillstar.session import map_concurrently
from tillstar.settings import Settings
from tillstar.sources import files
from tillstar.sources.parquet import overwrite_table
from tillstar.sources.warehouse import Warehouse


@dataclass(frozen=True)
class PipelineResult:
    """Results of each ``run_pipeline`` stage. ``loads`` is empty if the delivery failed validation."""

    refresh: RefreshResult
    loads: list[TableLoadResult]
    reports: Tables


def write_reports(warehouse: Warehouse, reports_folder: str) -> Tables:
    """Build the four standard reports from the warehouse and write each to its own Parquet folder.

    If the facts are partitioned by month, the monthly report reads only the months that changed since its last run.
    The other three share one scan of the facts.
    """
    star = warehouse.read()
    monthly_sales = MonthlySales(warehouse)
    customer_spend = spend_per_customer(star[FACT_ORDERS.name])
    reports = dict(build_standard_reports(star, customer_spend))
    if monthly_sales.is_usable():
        monthly_sales.update()
        reports["monthly_revenue_by_category"] = monthly_sales.report()

    def write_report(name: str) -> tuple[str, DataFrame]:
        return name, overwrite_table(reports[name], files.join(reports_folder, name))

    with kept(customer_spend):
        # Write one report first to warm the cache, so the concurrent reports do not each recompute it.
        first_report = write_report("imputation_rate")
        other_reports = map_concurrently(
            warehouse.spark,
            write_report,
            [name for name in reports if name != "imputation_rate"],
        )
    return dict([*other_reports, first_report])


def run_pipeline(
    raw_folder: str,
    processed_folder: str,
    warehouse: Warehouse,
    reports_folder: str,
    loaded_at: datetime,
    settings: Settings = Settings(),
) -> PipelineResult:
    """Refresh the processed zone, load the warehouse, and write the reports.

    A delivery that fails a quality check is neither published nor loaded. The reports then reflect the
    unchanged warehouse, and the result includes the failure.
    """
    refresh_result = attempt_refresh(
        warehouse.spark, raw_folder, processed_folder, settings
    )
    load_results = (
        load_warehouse(warehouse, processed_folder, loaded_at)
        if refresh_result.published
        else []
    )
    return PipelineResult(
        refresh_result, load_results, write_reports(warehouse, reports_folder)
    )
