"""Maintain the monthly revenue report incrementally, scanning only the fact partitions that changed.

Sales are pre-aggregated by product and month. Categories are joined at read time, so a recategorized product's
history moves to its new category without recomputing any month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, xxhash64

from tillstar.analytics.reports import monthly_product_sales, sum_by_category
from tillstar.schema import DIM_DATE, DIM_PRODUCTS, FACT_ORDERS
from tillstar.sources import files
from tillstar.sources.versioned import PartitionSpec, VersionedTable
from tillstar.sources.warehouse import Warehouse

_BY_MONTH = PartitionSpec.by_month()


class MonthlySales:
    """Materialized sales aggregates for a warehouse whose facts are partitioned by month."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.facts = warehouse.table(FACT_ORDERS)
        self.sums = VersionedTable(
            warehouse.spark,
            files.join(warehouse.folder, "summaries", "monthly_product_sales"),
            f"product_id string, year int, month int, {_BY_MONTH.name} bigint, revenue double, orders bigint",
        )

    def is_usable(self) -> bool:
        """Return whether the facts are partitioned by month. If not, every write invalidates all months."""
        return self.facts.manifest().split == _BY_MONTH

    def update(self) -> list[int]:
        """Recompute the months whose facts or date dimension rows changed, and return them as ``yyyyMM``.

        Each month's source fingerprint is stored with the aggregates, so changes made by any job are detected.
        """
        if not self.is_usable():
            raise ValueError(f"{FACT_ORDERS.name} is not kept by month")
        dates = self.warehouse.table(DIM_DATE).read()
        fingerprints = self._sources(dates)
        stored_fingerprints = self.sums.manifest().note
        stale_months = sorted(
            int(month)
            for month in {*fingerprints, *stored_fingerprints}
            if fingerprints.get(month) != stored_fingerprints.get(month)
        )

        facts = self.facts.read(stale_months).withColumn(
            _BY_MONTH.name, _BY_MONTH.column
        )
        sales = monthly_product_sales(facts, dates, _BY_MONTH.name)
        if not self.sums.exists():
            self.sums.replace(
                sales, PartitionSpec("part", _BY_MONTH.name), note=fingerprints
            )
        elif stale_months:
            self.sums.replace_parts(sales, stale_months, note=fingerprints)
        return stale_months

    def report(self) -> DataFrame:
        """Return ``monthly_revenue_by_category`` for the facts as of the last ``update``."""
        return sum_by_category(
            self.sums.read(), self.warehouse.table(DIM_PRODUCTS).read()
        )

    def _sources(self, dates: DataFrame) -> dict[str, dict]:
        """Fingerprint each month by its fact partition path, which changes on rewrite, and its date rows' checksum."""
        checksum = bit_xor(xxhash64("date_key", "year", "month"))
        checksums_by_month = dict(
            dates.groupBy(_BY_MONTH.column).agg(checksum).collect()
        )
        return {
            month: {"facts": folder, "calendar": checksums_by_month.get(int(month))}
            for month, folder in self.facts.manifest().folders.items()
        }
