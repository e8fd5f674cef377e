"""Distributed recursive file listing and line-aligned byte-range reads.

Spark's built-in listing skips directories whose names start with ``_`` or ``.``, and its readers fail on some valid
file names. Upstream producers control both kinds of name, so their files are accessed through Arrow file systems.
"""

from __future__ import annotations

import io
from collections import deque
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.pandas.types import from_arrow_schema

from tillstar.operators.frames import union_all
from tillstar.shipping import ship_library
from tillstar.sources import files
from tillstar.sources.scratch import materialize_with_metrics

# A null size marks a directory that has not been listed yet.
_FILE_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "size": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


def list_files(
    spark: SparkSession, root: str, folder: str, folders_per_task: int = 100
) -> DataFrame:
    """Recursively list ``root/folder``, returning ``file_path`` (relative to ``root``), ``size`` and ``modified_at``.

    Each task descends into up to ``folders_per_task`` of the subdirectories it discovers. The rest are distributed
    across the tasks of a follow-up job. The result is materialized, so it does not change as more files land.
    """
    ship_library(spark)
    walk = partial(_walk, files.to_arrow_uri(spark, root), folders_per_task)
    is_dir, file_dfs = col("size").isNull(), []
    dirs_df = spark.range(1, numPartitions=1).select(lit(folder).alias("file_path"))
    pending_count = 1
    while pending_count:
        listing_df = dirs_df.mapInArrow(walk, from_arrow_schema(_FILE_ENTRY_SCHEMA))
        entries_df, metrics = materialize_with_metrics(
            listing_df, "listing", folders=count_if(is_dir)
        )
        file_dfs.append(entries_df.where(~is_dir))
        dirs_df = entries_df.where(is_dir).repartition(
            get_task_slots(spark), "file_path"
        )
        pending_count = metrics["folders"]
    return union_all(file_dfs)


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of task slots. Rows describing work items are small, so they need explicit repartitioning."""
    return spark.sparkContext.defaultParallelism


def open_lines(filesystem: FileSystem, path: str) -> io.BufferedReader:
    """Open a file as a seekable buffered reader that supports reading by line."""
    return io.BufferedReader(filesystem.open_input_file(path), 1 << 16)


def read_lines_in_range(
    file: io.BufferedReader, start: int, stop: int
) -> tuple[int, bytes]:
    """Return the starting offset and content of the complete lines that begin in the byte range ``[start, stop)``."""
    file.seek(max(start - 1, 0))
    offset = start - 1 + len(file.readline()) if start else 0
    content = file.read(max(stop - offset, 0))
    return offset, (
        content if not content or content.endswith(b"\n") else content + file.readline()
    )


def _walk(
    root_uri: str, further_folders: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = FileSystem.from_uri(root_uri)
    for batch in batches:
        queue, remaining_listings = (
            deque(batch["file_path"].to_pylist()),
            batch.num_rows + further_folders,
        )
        while queue and remaining_listings:
            folder, remaining_listings = queue.popleft(), remaining_listings - 1
            entries = filesystem.get_file_info(
                FileSelector(f"{base_path}/{folder}", allow_not_found=True)
            )
            queue.extend(
                f"{folder}/{entry.base_name}"
                for entry in entries
                if entry.type == FileType.Directory
            )
            file_entries = [
                {
                    "file_path": f"{folder}/{entry.base_name}",
                    "size": entry.size,
                    "modified_at": entry.mtime,
                }
                for entry in entries
                if entry.is_file
            ]
            yield pa.RecordBatch.from_pylist(file_entries, _FILE_ENTRY_SCHEMA)
        yield pa.RecordBatch.from_pylist(
            [{"file_path": folder} for folder in queue], _FILE_ENTRY_SCHEMA
        )
