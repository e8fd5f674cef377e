"""Helpers for declaring CLI commands, plus shared options and output handling."""

from __future__ import annotations

from argparse import BooleanOptionalAction, Namespace
from collections.abc import Callable
from dataclasses import dataclass, fields
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillstar.schema import Tables
from tillstar.settings import Folders, Settings
from tillstar.sources import files
from tillstar.sources.extracts import read_extracts
from tillstar.sources.parquet import read_table
from tillstar.sources.warehouse import Warehouse

Handler = Callable[[SparkSession, Namespace, Settings], None]

_MAX_DISPLAY_ROWS = 50


class FolderError(ValueError):
    """Raised when a folder passed as an option is invalid for the command."""


class Option:
    """The arguments of one ``ArgumentParser.add_argument`` call."""

    def __init__(self, flag: str, **kwargs: Any):
        self.flag, self.details = flag, kwargs


@dataclass(frozen=True)
class Command:
    """A subcommand that takes its name and help text from its handler function."""

    run: Handler
    options: tuple[Option, ...]

    @property
    def name(self) -> str:
        return self.run.__name__.replace("_", "-")

    @property
    def purpose(self) -> str:
        return self.run.__doc__

    @property
    def zones(self) -> list[str]:
        """Names of the storage paths that must be set by an option or in the settings file."""
        flags = {option.flag for option in self.options}
        return [zone.name for zone in fields(Folders) if f"--{zone.name}" in flags]


def command(*options: Option) -> Callable[[Handler], Command]:
    """Return a decorator that wraps a handler in a ``Command`` with the given options."""
    return lambda handler: Command(handler, options)


def folder(name: str, help_text: str, required: bool = False) -> Option:
    """Create an option that takes a folder URI."""
    return Option(f"--{name}", metavar="URI", help=help_text, required=required)


RAW = folder("raw", "the raw zone, with the customers, products and orders as CSV")
ROOT = folder("root", "the folder above raw/, in which CSV drops land", required=True)
PROCESSED = folder("processed", "the processed zone")
REPORTS = folder("reports", "where the reports go")
OUTPUT = folder("output", "where the job writes", required=True)
RESULT = folder("output", "a new folder for the whole result as Parquet")
SEED = Option(
    "--seed",
    type=int,
    default=42,
    help="the same seed gives the same rows on any cluster",
)

WAREHOUSE = (
    folder("warehouse", "the warehouse"),
    Option(
        "--namespace",
        help="keep the tables registered under this name in Spark's catalog",
    ),
)

QUALITY_CHECK_OPTIONS = (
    Option("--max-null-fraction", type=float, metavar="SHARE"),
    Option("--quantity-range", type=float, nargs=2, metavar=("LOW", "HIGH")),
    Option("--line-total-range", type=float, nargs=2, metavar=("LOW", "HIGH")),
    Option("--strict", action=BooleanOptionalAction, help="fail on a malformed number"),
)


def open_warehouse(
    spark: SparkSession, args: Namespace, may_be_new: bool = False
) -> Warehouse:
    """Open the warehouse specified in ``args``.

    The path must exist unless ``may_be_new`` is set, so that a mistyped path is not treated as an empty warehouse.
    """
    if not may_be_new and not files.exists(spark, args.warehouse):
        raise FolderError(f"there is no warehouse at {args.warehouse}")
    return Warehouse(spark, args.warehouse, args.namespace)


def open_extracts(spark: SparkSession, settings: Settings) -> Tables:
    """Read the extracts from the raw zone."""
    return read_extracts(
        spark, settings.folders.raw, settings.cleaning.quoted_line_breaks
    )


def show(df: DataFrame, output_path: str | None = None) -> None:
    """Print the first rows, after writing the full result to ``output_path`` if given. It must be new or empty."""
    if output_path:
        if files.list_names(df.sparkSession, output_path):
            raise FolderError(f"{output_path} is not empty")
        df.write.parquet(output_path, mode="append")
        df = read_table(df.sparkSession, output_path, df.schema)
    df.show(_MAX_DISPLAY_ROWS, truncate=False)
