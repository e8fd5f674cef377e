"""Backfill of raw CSV drops, equivalent to running one warehouse load per landing date.

Drops are not full extracts, so an order can arrive before its customer or product (a late-arriving dimension). The
order stays pending and is loaded on the first day both exist, unless a newer version has superseded it by then.

Loading each day in turn would rewrite the tables once per day. Instead, each row's load date is computed for the
whole backlog at once, and each table is merged only once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    first,
    greatest,
    inline,
    lead,
    least,
    lit,
    when,
)

from tillstar.operators.cleaning import clean_customers, clean_orders, clean_products
from tillstar.operators.conform import is_rejected, get_rejected_rows
from tillstar.operators.frames import records, cast_to_schema, small_frame, union_all
from tillstar.operators.joins import lookup
from tillstar.operators.star import build_date_dimension, select_order_facts
from tillstar.plans.compaction import LANDED_DATE, compact_drops
from tillstar.plans.merging import merge_into
from tillstar.schema import (
    DIM_CUSTOMERS,
    DIM_DATE,
    DIM_PRODUCTS,
    FACT_ORDERS,
    LOADED_AT,
    STAR_TABLES,
    Tables,
    TableSpec,
)
from tillstar.session import map_concurrently
from tillstar.settings import CleaningSettings
from tillstar.sources import files
from tillstar.sources.parquet import read_table, overwrite_table, overwrite_partitions
from tillstar.sources.scratch import materialize, new_scratch_path, scratch_scope
from tillstar.sources.versioned import VersionedTable
from tillstar.sources.warehouse import Warehouse

_EVENTS = ("staged", "refused", "inserted", "updated", "waiting")
_LOG_SCHEMA = (
    f"{LANDED_DATE} date, table_name string, staged bigint, refused bigint, inserted bigint, updated bigint, "
    "final_rows bigint, waiting bigint, revenue double"
)


class Backfill:
    """Loads each daily batch as if a job had run ``load_delay`` after the start of that day.

    A run first stages the rows to merge, then commits its last day as a checkpoint together with the pending facts.
    If it fails after that commit, the next run completes the merge and resumes from the checkpoint.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        cleaning: CleaningSettings = CleaningSettings(),
        load_delay: timedelta = timedelta(days=1, hours=2),
    ):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.cleaning = cleaning
        self.load_delay = load_delay
        self.waiting = VersionedTable(
            self.spark, self._path("waiting"), FACT_ORDERS.schema[:-1]
        )

    def run(
        self, root: str, last_day: date = date.max, arrivals: DataFrame | None = None
    ) -> None:
        """Load all unprocessed days through ``last_day``. See ``compact_drops`` for the other arguments."""
        self._merge()
        checkpoint = self.waiting.manifest().note.get("last_day", "")
        with scratch_scope(self.spark):
            raw_tables = compact_drops(
                self.spark, root, new_scratch_path(self.spark, "backlog"), arrivals
            )
            landing_dates = (
                union_all(df.select(LANDED_DATE) for df in raw_tables.values())
                .dropna()
                .distinct()
                .collect()
            )
            days = sorted(
                day
                for (day,) in landing_dates
                if day.isoformat() > checkpoint and day <= last_day
            )
            if days:
                in_date_range = col(LANDED_DATE).between(days[0], days[-1])
                self._prepare(
                    {
                        name: df.filter(in_date_range).drop("file_path")
                        for name, df in raw_tables.items()
                    },
                    days,
                )
        self._merge()

    def log(self) -> DataFrame:
        """Return load counts per landing date and table, plus the pending count and total revenue for facts."""
        log_df = read_table(self.spark, self._path("log"), _LOG_SCHEMA)
        return log_df.select(LANDED_DATE, *log_df.drop(LANDED_DATE).columns)

    def _prepare(self, raw_tables: Tables, days: Sequence[date]) -> None:
        spark = self.spark
        target_tables = self.warehouse.read()
        cleaned = _clean_by_day(raw_tables, self.cleaning)
        flagged = {
            spec: df.withColumn("is_refused", is_rejected(df, spec))
            for spec, df in cleaned.items()
        }
        load_date = when(~col("is_refused"), col(LANDED_DATE))
        scheduled = {
            spec: df.withColumn("loaded_on", load_date) for spec, df in flagged.items()
        }
        scheduled[FACT_ORDERS] = _schedule_facts(
            flagged[FACT_ORDERS], self.waiting.read(), scheduled, target_tables, days[0]
        )

        def stage_table(spec: TableSpec) -> list[tuple]:
            history_df = materialize(
                _with_version_history(scheduled[spec], target_tables[spec.name], spec),
                "backlog-rows",
            )
            load_time = col("first_loaded_on").cast("timestamp_ntz") + lit(
                self.load_delay
            )
            latest_df = history_df.filter(
                "loaded_on IS NOT NULL AND replaced_on IS NULL"
            ).withColumn(LOADED_AT, load_time)
            overwrite_table(
                cast_to_schema(latest_df, spec.schema),
                self._path("to_merge", spec.name),
            )
            overwrite_partitions(
                get_rejected_rows(cleaned[spec], spec),
                self._path("quarantine", spec.name),
                LANDED_DATE,
            )
            return list(
                _build_daily_log(history_df, target_tables[spec.name], spec, days)
            )

        log_entries = [
            entry
            for table_entries in map_concurrently(spark, stage_table, STAR_TABLES)
            for entry in table_entries
        ]
        overwrite_partitions(
            small_frame(spark, log_entries, _LOG_SCHEMA), self._path("log"), LANDED_DATE
        )
        pending_df = scheduled[FACT_ORDERS].filter(
            "NOT is_refused AND waits_until IS NULL"
        )
        self.waiting.replace(pending_df, note={"last_day": days[-1].isoformat()})

    def _merge(self) -> None:
        last_day = self.waiting.manifest().note.get("last_day")
        if last_day and not files.exists(self.spark, self._path("merged", last_day)):
            for spec in STAR_TABLES:
                staged_df = read_table(
                    self.spark, self._path("to_merge", spec.name), spec.schema
                )
                merge_into(self.warehouse.table(spec), staged_df, spec)
                self.warehouse.register(spec)
            files.write_text(self.spark, self._path("merged", last_day), "")

    def _path(self, *parts: str) -> str:
        return files.join(self.warehouse.folder, "backfill", *parts)


def _clean_by_day(
    raw_tables: Tables, cleaning: CleaningSettings
) -> dict[TableSpec, DataFrame]:
    facts = materialize(
        select_order_facts(
            clean_orders(raw_tables["orders"], cleaning, [LANDED_DATE]), LANDED_DATE
        ),
        "facts",
    )
    return {
        DIM_CUSTOMERS: clean_customers(
            raw_tables["customers"], cleaning, [LANDED_DATE]
        ),
        DIM_PRODUCTS: clean_products(raw_tables["products"], cleaning, [LANDED_DATE]),
        DIM_DATE: build_date_dimension(facts).join(
            facts.select("date_key", LANDED_DATE).distinct(), "date_key"
        ),
        FACT_ORDERS: facts,
    }


def _schedule_facts(
    incoming_df: DataFrame,
    pending_df: DataFrame,
    dimensions: dict[TableSpec, DataFrame],
    target_tables: Tables,
    first_day: date,
) -> DataFrame:
    """Add each fact's load date, if any, and the date on which it stops being pending.

    Pending facts from earlier runs have no landing date. An order has at most one version per day, so window
    partitions stay small.
    """
    facts = incoming_df.unionByName(
        pending_df.withColumn("is_refused", lit(False)), allowMissingColumns=True
    )
    for spec in (DIM_CUSTOMERS, DIM_PRODUCTS):
        existing_keys = target_tables[spec.name].select(
            spec.key, lit(first_day).alias("loaded_on")
        )
        all_keys = existing_keys.unionByName(
            dimensions[spec].select(existing_keys.columns)
        )
        facts = lookup(
            facts,
            all_keys.groupBy(spec.key).agg(F.min("loaded_on").alias(spec.name)),
            [spec.key],
            "left",
        )

    customer_load_date = col(DIM_CUSTOMERS.name)
    product_load_date = col(DIM_PRODUCTS.name)
    is_loadable = (
        ~col("is_refused")
        & customer_load_date.isNotNull()
        & product_load_date.isNotNull()
    )
    ready_date = when(
        is_loadable, greatest(LANDED_DATE, customer_load_date, product_load_date)
    )
    next_arrival = lead(LANDED_DATE).over(
        Window.partitionBy(FACT_ORDERS.key, "is_refused").orderBy(LANDED_DATE)
    )
    schedule = {
        "loaded_on": when(
            next_arrival.isNull() | (ready_date < next_arrival), ready_date
        ),
        "waits_until": least(ready_date, next_arrival),
    }
    return materialize(facts.withColumns(schedule), "scheduled-facts")


def _with_version_history(
    df: DataFrame, target_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Add whether each row's key exists in the target, the key's first load date, and the date the row is superseded."""
    window = Window.partitionBy(spec.key).orderBy(asc_nulls_last("loaded_on"))
    existing_keys = target_df.join(df.select(spec.key), spec.key, "left_semi").select(
        spec.key, lit(True).alias("is_stored")
    )
    return df.join(existing_keys, spec.key, "left").withColumns(
        {
            "first_loaded_on": first("loaded_on").over(window),
            "replaced_on": lead("loaded_on").over(window),
        }
    )


def _build_daily_log(
    history_df: DataFrame, target_df: DataFrame, spec: TableSpec, days: Sequence[date]
) -> Iterator[tuple]:
    """Yield one load log entry per day."""

    def build_event(date_col: str, **deltas: Column) -> dict:
        return {
            "day": col(date_col),
            **{name: lit(deltas.get(name, 0)).cast("long") for name in _EVENTS},
        }

    rejected = col("is_refused")
    inserted = col("is_stored").isNull() & (col("loaded_on") == col("first_loaded_on"))
    events = [
        build_event(LANDED_DATE, staged=lit(1), refused=rejected, waiting=~rejected),
        build_event("loaded_on", inserted=inserted, updated=~inserted & spec.updatable),
        build_event(
            "waits_until" if spec == FACT_ORDERS else "loaded_on",
            waiting=-(~rejected).cast("long"),
        ),
    ]
    daily_totals = (
        history_df.select(inline(records(events)))
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in _EVENTS))
    )
    counts_by_day = {row.day: row for row in daily_totals.collect()}
    revenue_periods = (
        _revenue_by_period(history_df, target_df) if spec == FACT_ORDERS else []
    )

    row_count = target_df.count()
    pending_count = history_df.filter(col(LANDED_DATE).isNull()).count()
    for day in days:
        counts = counts_by_day.get(day, dict.fromkeys(_EVENTS, 0))
        row_count = row_count + counts["inserted"]
        pending_count = pending_count + counts["waiting"]
        amounts = [
            amount
            for start, end, amount in revenue_periods
            if (start or day) <= day < (end or date.max)
        ]
        load_counts = (counts[name] for name in _EVENTS[:-1])
        yield day, spec.name, *load_counts, row_count, pending_count, (
            sum(amounts) if amounts else None
        )


def _revenue_by_period(
    history_df: DataFrame, target_df: DataFrame
) -> list[tuple[date | None, date | None, float]]:
    """Sum fact revenue by validity interval ``[loaded_on, replaced_on)``. A null bound is open-ended."""
    loaded_df = history_df.filter("loaded_on IS NOT NULL")
    replacement_dates = loaded_df.filter("loaded_on = first_loaded_on").selectExpr(
        "order_id", "loaded_on AS replaced_on"
    )
    facts = target_df.join(replacement_dates, "order_id", "left").unionByName(
        loaded_df, allowMissingColumns=True
    )
    return (
        facts.dropna(subset="line_total")
        .groupBy("loaded_on", "replaced_on")
        .agg(F.sum("line_total"))
        .collect()
    )
