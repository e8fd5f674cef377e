"""Saving and loading models as Parquet."""

from __future__ import annotations

from dataclasses import dataclass, fields
from typing import TypeVar

from pyspark.sql import SparkSession

from tillstar.session import map_concurrently
from tillstar.sources import files
from tillstar.sources.parquet import overwrite_table

DECIMALS = 8

Model = TypeVar("Model", bound="TableModel")


@dataclass(frozen=True)
class TableModel:
    """A fitted model whose fields are all DataFrames."""

    def save(self: Model, path: str) -> Model:
        """Write each table to a subdirectory of ``path`` and return a model backed by the saved files."""
        tables = vars(self)
        spark = next(iter(tables.values())).sparkSession
        return type(self)(
            *map_concurrently(
                spark,
                lambda name: overwrite_table(tables[name], files.join(path, name)),
                tables,
            )
        )

    @classmethod
    def load(cls: type[Model], spark: SparkSession, path: str) -> Model:
        """Load the model saved at ``path``."""
        return cls(
            *(spark.read.parquet(files.join(path, field.name)) for field in fields(cls))
        )
