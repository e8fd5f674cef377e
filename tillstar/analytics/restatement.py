"""Preview how a load would restate previously reported revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, inline, lit, struct, when

from tillstar.functions.money import sum_or_zero
from tillstar.operators.frames import records
from tillstar.operators.joins import lookup, with_calendar
from tillstar.operators.merge import join_old_and_new, upsert
from tillstar.schema import DIM_DATE, DIM_PRODUCTS, FACT_ORDERS, Tables

_FACT_COLUMNS = ("date_key", "product_id", "line_total")


def revenue_restatement(warehouse: Tables, sources: Tables) -> DataFrame:
    """Compare monthly revenue by category before and after merging ``sources``, for previously reported months.

    Late-arriving orders, corrected orders and recategorised products all move revenue between report groups
    (year, month, category). ``orders_gained`` and ``orders_lost`` count the orders that enter and leave each group.
    """
    merged_dims = {
        spec.name: upsert(warehouse[spec.name], sources[spec.name], spec)
        for spec in (DIM_PRODUCTS, DIM_DATE)
    }
    snapshots = {"before": warehouse, "after": merged_dims}
    order_changes = _aggregate_order_changes(
        warehouse[FACT_ORDERS.name], sources[FACT_ORDERS.name], snapshots
    )
    for side, tables in snapshots.items():
        order_changes = _with_report_key(order_changes, side, tables[DIM_PRODUCTS.name])

    side_records = records(
        {
            "is_after": side == "after",
            "cell": col(f"{side}_cell"),
            "amount": col(f"{side}_line_total"),
        }
        for side in snapshots
    )
    is_after = col("is_after")
    key_changed = col("moved")
    orders = col("orders")
    return (
        order_changes.select(
            inline(side_records),
            orders,
            (~col("before_cell").eqNullSafe(col("after_cell"))).alias("moved"),
        )
        .filter(col("cell").isNotNull())
        .groupBy("cell.year", "cell.month", "cell.category")
        .agg(
            sum_or_zero(when(~is_after, orders)).alias("orders_before"),
            sum_or_zero(when(is_after & key_changed, orders)).alias("orders_gained"),
            sum_or_zero(when(~is_after & key_changed, orders)).alias("orders_lost"),
            sum_or_zero(when(is_after, orders)).alias("orders_after"),
            sum_or_zero(when(~is_after, col("amount"))).alias("revenue_before"),
            sum_or_zero(when(is_after, col("amount"))).alias("revenue_after"),
        )
        .withColumn(
            "was_reported",
            F.max("orders_before").over(Window.partitionBy("year", "month")) > 0,
        )
        .filter("was_reported")
        .drop("was_reported")
    )


def _aggregate_order_changes(
    existing: DataFrame, incoming: DataFrame, snapshots: dict[str, Tables]
) -> DataFrame:
    """Pre-aggregate orders and amounts by product and month before and after the merge, to shrink the product join."""
    joined = join_old_and_new(
        *(
            facts.select(FACT_ORDERS.key, *_FACT_COLUMNS)
            for facts in (existing, incoming)
        ),
        FACT_ORDERS,
    )
    versions = {"before": col("old"), "after": coalesce("new", "old")}
    orders = joined.select(
        *(
            versions[side][name].alias(f"{side}_{name}")
            for side in snapshots
            for name in _FACT_COLUMNS
        )
    )
    for side, tables in snapshots.items():
        period_columns = (
            col(name).alias(f"{side}_{name}") for name in ("year", "month")
        )
        keyed_orders = orders.withColumnRenamed(f"{side}_date_key", "date_key")
        orders = with_calendar(
            keyed_orders, tables[DIM_DATE.name], *period_columns, how="left"
        ).drop("date_key")
    return orders.groupBy(
        *(
            f"{side}_{name}"
            for side in snapshots
            for name in ("product_id", "year", "month")
        )
    ).agg(
        count("*").alias("orders"),
        *(
            F.sum(f"{side}_line_total").alias(f"{side}_line_total")
            for side in snapshots
        ),
    )


def _with_report_key(
    order_changes: DataFrame, side: str, products: DataFrame
) -> DataFrame:
    """Add the (year, month, category) report key for ``side``; null if the date or product has no dimension row."""
    join_key = f"{side}_product_id"
    year = col(f"{side}_year")
    month = col(f"{side}_month")
    category_lookup = products.select(
        col("product_id").alias(join_key), "category", lit(True).alias("is_known")
    )
    report_key = when(
        col("is_known") & year.isNotNull(),
        struct(year.alias("year"), month.alias("month"), "category"),
    )
    return lookup(order_changes, category_lookup, [join_key], "left").select(
        *order_changes.columns, report_key.alias(f"{side}_cell")
    )
