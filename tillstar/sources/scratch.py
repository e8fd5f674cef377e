"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names.

A result written here survives the loss of any executor, cuts the lineage of iterative jobs and gives the
optimizer true sizes. Each application works in a new subfolder of its own, which goes when it ends.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillstar.session import is_local
from tillstar.sources import files

_CHECKPOINT_DIR = "spark.checkpoint.dir"

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_table_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_app_scratch_dir(spark: SparkSession) -> str:
    """Return the application's root scratch directory, which exists until the application exits."""
    return _get_or_create_app_dir(spark, _get_checkpoint_dir(spark))


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for a new scratch directory."""
    return files.join(
        _current_scope.get() or get_app_scratch_dir(spark),
        f"{label}-{uuid4().hex[:12]}",
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once by writing it to a scratch Parquet table, and return that table."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _table_dirs[materialized_df] = path
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and return the table along with aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        ),
        label,
    )
    return materialized_df, observation.get


def discard(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by ``materialize``. The tables must not be read afterwards."""
    for table in tables:
        filesystem, hadoop_path = files.resolve_hadoop_path(
            table.sparkSession, _table_dirs.pop(table)
        )
        filesystem.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data created inside the block on exit, so long-running jobs do not accumulate it."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _current_scope.set(scope_dir)
    try:
        yield
    finally:
        _current_scope.reset(token)
        filesystem, hadoop_path = files.resolve_hadoop_path(spark, scope_dir)
        filesystem.delete(hadoop_path, True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstar-"))
    return sc.getCheckpointDir()


@cache
def _get_or_create_app_dir(spark: SparkSession, shared_folder: str) -> str:
    app_dir = files.qualify_path(
        spark, files.join(shared_folder, f"tillstar-{uuid4().hex}")
    )
    filesystem, hadoop_path = files.resolve_hadoop_path(spark, app_dir)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return app_dir
