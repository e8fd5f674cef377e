"""Split large multiline CSV files at record boundaries so that they can be read in parallel.

Spark reads a multiline file in one task, because a line alone does not show whether it starts a record or continues
a quoted value. This module scans byte ranges in parallel under both assumptions, then resolves the split boundaries
in a sequential pass over the results. The splits are copied, byte for byte and in parallel, into files with the same
header, so all records go through the same parser regardless of file size.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections import deque
from collections.abc import Iterable, Iterator
from io import BufferedReader
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row, SparkSession

from tillstar.operators.frames import small_frame
from tillstar.shipping import ship_library
from tillstar.sources import files
from tillstar.sources.listing import read_lines_in_range, open_lines, get_task_slots
from tillstar.sources.scratch import new_scratch_path

MIN_SPLIT_BYTES = 8 << 20
_MAX_SPLIT_BYTES = 64 << 20

_COMPRESSED_EXTENSIONS = (".bz2", ".deflate", ".gz", ".lz4", ".snappy", ".zst")

# A quote only opens a value at the start of a field. The group captures the closing quote, if present.
_QUOTED_PATTERN = rb'"(?<![^,\r\n]")[^"]*(?:""[^"]*)*("?)'
_QUOTED_VALUE = re.compile(_QUOTED_PATTERN)
_QUOTED_VALUE_OR_LINE_END = re.compile(_QUOTED_PATTERN + rb"|\n")

# For each byte range: the offset of its first record and whether the range ends inside quotes.
# In both arrays, index 0 assumes the range starts outside quotes and index 1 assumes it starts inside them.
_SCAN_RESULT_SCHEMA = "uri string, size bigint, start bigint, first_record array<bigint>, ends_quoted array<boolean>"


def split_large_csv_files(
    spark: SparkSession, path: str, min_split_bytes: int = MIN_SPLIT_BYTES
) -> list[str]:
    """Return the input paths for a CSV file or directory, with large files replaced by splits in scratch space.

    Only file metadata is collected to the driver, as when Spark plans a scan. Compressed files cannot be split.
    """
    if (
        files.exists(spark, path)
        and files.total_bytes(spark, path) <= 2 * min_split_bytes
    ):
        return [path]
    file_sizes = dict(
        spark.read.load(path, format="binaryFile").select("path", "length").collect()
    )
    large_files = {
        file_path: size
        for file_path, size in file_sizes.items()
        if size > 2 * min_split_bytes and not file_path.endswith(_COMPRESSED_EXTENSIONS)
    }
    if not large_files:
        return [path]

    ship_library(spark)
    byte_ranges = []
    for file_path, size in large_files.items():
        uri = files.to_arrow_uri(spark, file_path)
        split_bytes = min(
            max(size // (4 * get_task_slots(spark)), min_split_bytes), _MAX_SPLIT_BYTES
        )
        byte_ranges += [
            (uri, size, start, start + split_bytes)
            for start in range(0, size, split_bytes)
        ]
    scan_results_df = _parallelize_rows(
        spark, byte_ranges, "uri string, size bigint, start bigint, stop bigint"
    ).mapInArrow(_scan_byte_ranges, _SCAN_RESULT_SCHEMA)

    splits_dir = new_scratch_path(spark, "pieces")
    files.make_dirs(spark, splits_dir)
    splits_uri = files.to_arrow_uri(spark, splits_dir)
    splits = [
        (*split, f"{splits_uri}/{index:08d}.csv")
        for index, split in enumerate(
            _resolve_split_boundaries(sorted(scan_results_df.collect()))
        )
    ]
    splits_df = _parallelize_rows(
        spark, splits, "uri string, start bigint, stop bigint, target string"
    )
    splits_df.mapInArrow(_write_splits, splits_df.schema).write.save(
        format="noop", mode="append"
    )
    return [
        splits_dir,
        *(
            re.sub(r"[][{}*?\\]", r"\\\g<0>", file_path)
            for file_path in file_sizes
            if file_path not in large_files
        ),
    ]


def _parallelize_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return small_frame(spark, rows, schema).repartition(
        min(len(rows), 4 * get_task_slots(spark))
    )


def _scan_byte_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first_record_offsets, ends_quoted = [], []
        for row in batch.to_pylist():
            with open_lines(*FileSystem.from_uri(row["uri"])) as file:
                offset, content = read_lines_in_range(file, row["start"], row["stop"])
            content, quoted_content = (
                content if offset else content.removeprefix(BOM_UTF8)
            ), b'"' + content
            partial_record_length = _record_length(quoted_content)
            first_record_offsets.append(
                [offset, partial_record_length and offset + partial_record_length - 1]
            )
            ends_quoted.append(
                [_ends_inside_quotes(content), _ends_inside_quotes(quoted_content)]
            )
        result_batch = batch.drop_columns("stop").append_column(
            "first_record", pa.array(first_record_offsets, pa.list_(pa.int64()))
        )
        yield result_batch.append_column(
            "ends_quoted", pa.array(ends_quoted, pa.list_(pa.bool_()))
        )


def _resolve_split_boundaries(
    scan_results: Iterable[Row],
) -> Iterator[tuple[str, int, int]]:
    """Yield ``(uri, start, stop)`` for each split, given all scan results sorted by file and offset."""
    for (uri, size), file_results in groupby(scan_results, itemgetter("uri", "size")):
        boundaries, in_quotes = {size}, False
        for result in file_results:
            boundaries.add(result.first_record[in_quotes])
            in_quotes = result.ends_quoted[in_quotes]
        yield from (
            (uri, start, stop) for start, stop in pairwise(sorted(boundaries - {None}))
        )


def _write_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for split in batch.to_pylist():
            filesystem, target_path = FileSystem.from_uri(split["target"])
            with open_lines(
                *FileSystem.from_uri(split["uri"])
            ) as file, filesystem.open_output_stream(target_path) as output:
                output.write(_read_header(file) if split["start"] else b"")
                file.seek(split["start"])
                while chunk := file.read(
                    min(split["stop"] - file.tell(), MIN_SPLIT_BYTES)
                ):
                    output.write(chunk)
        yield batch


def _read_header(file: BufferedReader) -> bytes:
    header = file.readline().removeprefix(BOM_UTF8)
    while (not header.strip() or _ends_inside_quotes(header)) and (
        line := file.readline()
    ):
        header += line
    return header


def _ends_inside_quotes(content: bytes) -> bool:
    return any(
        not last_match[1]
        for last_match in deque(_QUOTED_VALUE.finditer(content), maxlen=1)
    )


def _record_length(content: bytes) -> int | None:
    return next(
        (
            match.end()
            for match in _QUOTED_VALUE_OR_LINE_END.finditer(content)
            if match[1] is None
        ),
        None,
    )
