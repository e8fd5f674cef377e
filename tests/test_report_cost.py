"""Test that the standard reports share fact table scans, using synthetic data."""

from datetime import date, datetime

import pytest

from tests.compare import assert_rows
from tests.metrics import rows_moved
from tillstar.analytics.reports import revenue_by_state, build_standard_reports
from tillstar.plans.load import initialize_warehouse
from tillstar.plans.reporting import write_reports
from tillstar.schema import STAR_TABLES
from tillstar.sources.warehouse import Warehouse

NOW = datetime(2025, 2, 1)


@pytest.fixture
def warehouse_with(spark, frame, folder):
    """Return a factory that builds a warehouse with the given facts, one customer, one product and one date."""

    def build_warehouse(facts):
        customers = [("C", "Ann", "Example", None, "OR", None, False, NOW)]
        products = [("P", "rake", "Garden", 2.0, NOW)]
        dates = [(20240229, date(2024, 2, 29), 2024, 2, 29, 1, "Thursday")]
        warehouse = Warehouse(spark, folder("warehouse"))
        tables = (customers, products, dates, facts)
        initialize_warehouse(
            warehouse,
            {
                spec.name: frame(rows, spec.schema)
                for spec, rows in zip(STAR_TABLES, tables)
            },
        )
        return warehouse

    return build_warehouse


def test_four_reports_share_two_fact_table_scans(spark, warehouse_with, folder):
    warehouse = warehouse_with(
        [
            (f"O{n}", "C", "P", 20240229, 1, 2.0, 2.0, n % 4 == 0, NOW)
            for n in range(1000)
        ]
    )
    with rows_moved(spark) as metrics:
        reports = write_reports(warehouse, folder("reports"))
    assert metrics["read"] < 2100
    assert_rows(reports["imputation_rate"], [(1000, 250, 25.0)])


def test_imputation_rate_includes_facts_excluded_from_other_reports(
    warehouse_with, folder, many_tasks
):
    duplicate = ("O1", "C", "P", 20240229, 1, 2.0, 2.0, True, NOW)
    edge_cases = [
        ("O2", None, None, None, 1, None, None, True, NOW),
        ("O3", "unknown", "P", 20240301, 1, 2.0, 2.0, True, NOW),
        (None, "unflagged", "P", 20240229, 1, 2.0, 2.0, None, NOW),
    ]
    warehouse = warehouse_with([duplicate, duplicate, *edge_cases])
    written = write_reports(warehouse, folder("reports"))
    expected = build_standard_reports(warehouse.read())
    assert_rows(written["imputation_rate"], [(5, 4, 80.0)])
    assert list(written) == list(expected)
    for name, expected_df in expected.items():
        assert written[name].dtypes == expected_df.dtypes
        assert_rows(written[name], expected_df)


def test_imputation_rate_is_null_for_empty_fact_table(warehouse_with, folder):
    assert_rows(
        write_reports(warehouse_with([]), folder("reports"))["imputation_rate"],
        [(0, None, None)],
    )


def test_revenue_by_state_does_not_require_imputation_flag(frame):
    facts = frame([("C", 2.0)], "customer_id string, line_total double")
    customers = frame([("C", "OR")], "customer_id string, state string")
    assert_rows(revenue_by_state(facts, customers), [("OR", 1, 2.0, 2.0)])
