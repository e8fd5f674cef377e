"""The warehouse: four star schema tables under one directory, optionally registered in the Spark catalog."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructField

from tillstar.operators.frames import summarise, union_all
from tillstar.schema import DIMENSIONS, FACT_ORDERS, STAR_TABLES, Tables, TableSpec
from tillstar.sources import files
from tillstar.sources.versioned import Manifest, PartitionSpec, VersionedTable

_KEY_PROPERTY = "tillstar.key"
_MAX_LENGTH_PREFIX = "tillstar.max_length."
_FOREIGN_KEY_PREFIX = "tillstar.refers_to."


class Warehouse:
    """Stores each table as a ``VersionedTable``, queryable in SQL as ``namespace.table`` if ``namespace`` is set."""

    def __init__(self, spark: SparkSession, folder: str, namespace: str | None = None):
        if namespace and not re.fullmatch(r"\w+(\.\w+)?", namespace):
            raise ValueError(f"{namespace!r} is not a plain namespace name")
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self.namespace = namespace

    def table(self, spec: TableSpec) -> VersionedTable:
        """Return the table for ``spec``. Facts are partitioned by month, so a load rewrites only affected months."""
        partition_spec = PartitionSpec.by_month() if spec == FACT_ORDERS else None
        return VersionedTable(
            self.spark, files.join(self.folder, spec.name), spec.schema, partition_spec
        )

    def read(self) -> Tables:
        """Return the current snapshots of all four tables, in load order."""
        # Snapshot the facts first, so that during a load they are never newer than their dimensions.
        facts_df = self.table(FACT_ORDERS).read()
        return {
            **{spec.name: self.table(spec).read() for spec in DIMENSIONS},
            FACT_ORDERS.name: facts_df,
        }

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL with the four tables registered as session temp views under their unqualified names."""
        for name, df in self.read().items():
            df.createOrReplaceTempView(name)
        return self.spark.sql(statement)

    def register(self, spec: TableSpec) -> None:
        """Create the catalog table if it does not exist, and point it at the current version."""
        if not self.namespace or not self.table(spec).exists():
            return
        table_name = f"{self.namespace}.{spec.name}"
        table = self.table(spec)
        manifest = table.manifest()
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION {_quote_sql_string(self.folder)}"
        )
        self.spark.sql(_build_table_ddl(table_name, spec, table.folder, manifest))
        if manifest.split:
            self._point_partitions(table_name, manifest)
        else:
            (location,) = manifest.folders.values()
            self.spark.sql(
                f"ALTER TABLE {table_name} SET LOCATION {_quote_sql_string(location)}"
            )
        self.spark.catalog.refreshTable(table_name)

    def describe(self) -> DataFrame:
        """Return one row per catalog column: position, key flag, max length, foreign key target and non-null count."""
        return union_all(self._describe(spec) for spec in STAR_TABLES)

    def _describe(self, spec: TableSpec) -> DataFrame:
        table_name = f"{self.namespace}.{spec.name}"
        partition_spec = self.table(spec).manifest().split
        df = (
            self.spark.table(table_name).drop(partition_spec.name)
            if partition_spec
            else self.spark.table(table_name)
        )
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect())

        def describe_column(position: int, column: StructField) -> dict:
            return {
                "table_name": spec.name,
                "column_name": column.name,
                "position": position,
                "is_key": properties[_KEY_PROPERTY] == column.name,
                "max_length": lit(
                    properties.get(_MAX_LENGTH_PREFIX + column.name)
                ).cast("int"),
                "refers_to": lit(
                    properties.get(_FOREIGN_KEY_PREFIX + column.name)
                ).cast("string"),
                "filled_rows": count(column.name),
            }

        return summarise(
            df,
            [
                describe_column(position, column)
                for position, column in enumerate(df.schema, 1)
            ],
        )

    def _point_partitions(self, table_name: str, manifest: Manifest) -> None:
        target_locations = {
            f"{manifest.split.name}={key}": location
            for key, location in manifest.folders.items()
        }
        registered = {
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {table_name}").collect()
        }
        for partition in registered - target_locations.keys():
            self.spark.sql(f"ALTER TABLE {table_name} DROP PARTITION ({partition})")
        for partition, location in target_locations.items():
            clause = (
                f"PARTITION ({partition}) SET"
                if partition in registered
                else f"ADD PARTITION ({partition})"
            )
            self.spark.sql(
                f"ALTER TABLE {table_name} {clause} LOCATION {_quote_sql_string(location)}"
            )


def _build_table_ddl(
    table_name: str, spec: TableSpec, location: str, manifest: Manifest
) -> str:
    """Build external table DDL. Parquet tables do not support constraints, so they are stored as table properties."""
    properties = {_KEY_PROPERTY: spec.key}
    properties |= {
        _MAX_LENGTH_PREFIX + field.name: str(field.max_length)
        for field in spec.fields
        if field.max_length
    }
    properties |= {
        _FOREIGN_KEY_PREFIX + field.name: field.refers_to
        for field in spec.fields
        if field.refers_to
    }
    properties_sql = ", ".join(
        f"{_quote_sql_string(key)} = {_quote_sql_string(value)}"
        for key, value in properties.items()
    )
    partition_clause = (
        f"PARTITIONED BY ({manifest.split.name} BIGINT)" if manifest.split else ""
    )
    return (
        f"CREATE TABLE IF NOT EXISTS {table_name} ({spec.schema.toDDL()}) USING parquet {partition_clause} "
        f"LOCATION {_quote_sql_string(location)} TBLPROPERTIES ({properties_sql})"
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
