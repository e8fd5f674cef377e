"""Erasure of PII (names and emails) for closed accounts. Rows and IDs are retained so their orders are still counted.

Quarantined records often lack an ID, so they are also matched by the account's email. IDs and emails must match
exactly, nulls never match, and placeholder emails without an ``@`` are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct, when, zeroifnull

from tillstar.operators.frames import union_with_labels, union_all
from tillstar.operators.joins import flag_known, lookup
from tillstar.schema import Tables
from tillstar.session import map_concurrently
from tillstar.sources.scratch import materialize, scratch_scope
from tillstar.sources.versioned import VersionedTable

# Replacement values for erased rows. Columns that a table does not have are skipped.
ERASED_VALUES = {
    "first_name": None,
    "last_name": None,
    "email": None,
    "has_valid_email": False,
    "erased": True,
}

_KEY = "customer_id"
_DUE, _SHARED = "_due", "_shares_email"


def create_erasable_table(df: DataFrame, folder: str) -> VersionedTable:
    """Write customer records to a versioned table with an ``erased`` flag."""
    flagged_df = _with_erased_flag(df)
    table = VersionedTable(df.sparkSession, folder, flagged_df.schema)
    table.replace(flagged_df)
    return table


def convert_to_erasable_table(
    spark: SparkSession, parquet_path: str, folder: str
) -> VersionedTable:
    """Return the erasable table in ``folder``, creating it if needed from existing Parquet files without copying them."""
    table = VersionedTable(
        spark, folder, _with_erased_flag(spark.read.parquet(parquet_path)).schema
    )
    if not table.exists():
        table.adopt(parquet_path)
    return table


def erase_customers(
    requests: DataFrame,
    account_tables: Sequence[VersionedTable],
    quarantine_tables: Sequence[VersionedTable] = (),
) -> list[str]:
    """Erase PII from rows whose ``customer_id`` is in ``requests``, and from quarantined rows with the same email.

    Returns the folders that may still contain PII and must be deleted by their owner: those written by earlier runs
    and adopted Parquet folders. Unused versions written through these same table objects are removed automatically.

    Rows matched by ID are redacted last, because their emails are needed to find the other rows. This makes reruns
    safe: a rerun completes an interrupted erasure and otherwise writes nothing.
    """
    spark = requests.sparkSession
    tables = [*account_tables, *quarantine_tables]
    with scratch_scope(spark):
        requested_ids = materialize(_requested_ids(requests), "closed-accounts")
        contacts = union_all(
            table.read().select(_KEY, "email") for table in tables
        ).filter(col("email").contains("@"))
        emails = materialize(
            lookup(contacts, requested_ids, [_KEY], "left_semi")
            .select("email")
            .distinct(),
            "emails",
        )

        def flag_by_id(df: DataFrame) -> DataFrame:
            return flag_known(df, requested_ids, _KEY, _DUE)

        def flag_by_email_only(df: DataFrame) -> DataFrame:
            return flag_known(flag_by_id(df), emails, "email", _SHARED).withColumn(
                _DUE, col(_SHARED) & ~col(_DUE)
            )

        map_concurrently(
            spark, partial(_redact_table, flag_by_email_only), quarantine_tables
        )
        map_concurrently(spark, partial(_redact_table, flag_by_id), tables)
    for table in tables:
        table.remove_own_unused_versions()
    return [
        folder
        for table in tables
        for folder in (*table.unused_versions(), *table.formerly_adopted())
    ]


def build_erasure_report(
    tables: Tables, requests: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return every row of the redacted ``tables`` with its ``erased`` status and its customer's ``order_count``.

    ``entry`` distinguishes a customer's rows: ``version`` for history rows, ``feed_id`` for feed messages, and 0
    otherwise. ``has_valid_email`` is null for rows that were never loaded.
    """

    def select_report_columns(df: DataFrame) -> DataFrame:
        entry = next(
            (col(name) for name in ("version", "feed_id") if name in df.columns), lit(0)
        )
        has_valid_email = (
            col("has_valid_email")
            if "loaded_at" in df.columns
            else lit(None).cast("boolean")
        )
        return _with_erased_flag(df).select(
            _KEY,
            entry.cast("long").alias("entry"),
            *("first_name", "last_name", "email", "state"),
            has_valid_email.alias("has_valid_email"),
            "erased",
        )

    combined_df = union_with_labels(
        {name: select_report_columns(df) for name, df in tables.items()}
    )
    flagged_df = flag_known(combined_df, _requested_ids(requests), _KEY, "requested")
    order_counts = facts.groupBy(_KEY).agg(count("*").alias("order_count"))
    return (
        lookup(flagged_df, order_counts, [_KEY], "left")
        .withColumn("erased", col("requested") | col("erased").eqNullSafe(True))
        .select(*combined_df.columns, zeroifnull("order_count").alias("order_count"))
    )


def _redact_table(
    mark: Callable[[DataFrame], DataFrame], table: VersionedTable
) -> None:
    """Redact the rows flagged by ``mark``. Even partitioned tables are fully rewritten, so no old version stays in use."""
    manifest = table.manifest()
    df = mark(table.read())
    should_erase = col(_DUE)
    replacements = {
        field.name: lit(ERASED_VALUES[field.name])
        .cast(field.dataType)
        .alias(field.name)
        for field in table.schema
        if field.name in ERASED_VALUES
    }
    if not df.filter(
        should_erase & ~struct(*replacements).eqNullSafe(struct(*replacements.values()))
    ).isEmpty():
        redacted_df = df.withColumns(
            {
                name: when(should_erase, value).otherwise(col(name))
                for name, value in replacements.items()
            }
        )
        table.replace(redacted_df, manifest.split, manifest.note, based_on=manifest)


def _requested_ids(requests: DataFrame) -> DataFrame:
    return requests.filter(col(_KEY) != "").select(_KEY).distinct()


def _with_erased_flag(df: DataFrame) -> DataFrame:
    return df if "erased" in df.columns else df.withColumn("erased", lit(False))
