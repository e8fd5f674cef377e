"""Raw CSV files that source systems deliver to ``raw/<dataset>/``, each with its own column layout.

Spark's CSV reader applies one header to all files, so raw files are read as text, in line-aligned splits that are
each prefixed with their file's header. Each line is one record. Paths are relative to the parent of ``raw/``.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from functools import partial
from io import BufferedReader
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    concat,
    count,
    explode,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    substring,
    substring_index,
    transform,
    when,
)

from tillstar.functions.text import empty_to_null
from tillstar.shipping import ship_library
from tillstar.sources import files
from tillstar.sources.listing import (
    read_lines_in_range,
    list_files,
    open_lines,
    get_task_slots,
)
from tillstar.sources.parquet import read_table
from tillstar.sources.scratch import materialize_with_metrics, scratch_scope

RAW_DIR = "raw"

# Approximate split size. Splitting spreads a large file across tasks and avoids loading it into memory all at once.
SPLIT_BYTES = 4 << 20

_FILE_ARRIVAL_SCHEMA = "file_path string, size bigint"
_BYTE_ORDER_MARK = "^\ufeff"
_FIRST_LINE = _BYTE_ORDER_MARK + r"?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
_FIELD_AND_COMMA = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def write_raw_files(raw_files_df: DataFrame, root: str) -> None:
    """Write each row of ``file_path`` and ``body`` as a file under ``root``, directly from the executors.

    Each file is written under a hidden name and then renamed, so a watcher never reads a partial file and
    task retries are idempotent.
    """
    spark = raw_files_df.sparkSession
    files.make_dirs(spark, files.join(root, RAW_DIR))
    root_uri = files.to_arrow_uri(spark, root)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = FileSystem.from_uri(root_uri)
        for batch in batches:
            for path, body in zip(batch["file_path"].to_pylist(), batch["body"]):
                if ".." in path.split("/"):
                    raise ValueError(f"{path} leads out of the raw zone")
                parent_dir = f"{base_path}/{path}".rpartition("/")[0]
                temp_path = f"{parent_dir}/.{uuid4().hex}.pending"
                filesystem.create_dir(parent_dir)
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as output:
                    output.write(body.as_buffer())
                filesystem.move(temp_path, f"{base_path}/{path}")
            yield batch.select(["file_path"])

    # Repartition: one input split can hold thousands of files, and creating a file costs far more than shuffling it.
    written_df = (
        raw_files_df.select("file_path", "body")
        .repartition("file_path")
        .mapInArrow(write_batches, "file_path string")
    )
    written_df.write.save(format="noop", mode="append")


def list_data_files(spark: SparkSession, root: str, subdir: str) -> DataFrame:
    """Recursively list the ``file_path``, ``size`` and ``modified_at`` of the data files under ``root/subdir``.

    Empty files, marker files and checksum files are excluded. File contents are not read.
    """
    if not files.exists(spark, files.join(root, subdir.partition("/")[0])):
        raise FileNotFoundError(f"there is no folder {subdir} in {root}")
    return list_files(spark, root, subdir).filter(
        (col("size") > 0) & ~extract_file_name(col("file_path")).rlike("^[_.]")
    )


def list_raw_files(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """List the CSV files of one dataset, with the same columns as ``list_data_files``."""
    return list_data_files(spark, root, f"{RAW_DIR}/{dataset}").filter(
        extract_dataset_name(col("file_path")) == dataset
    )


def read_headers(spark: SparkSession, root: str) -> DataFrame:
    """Return ``file_path``, ``landed_at`` and a header-only ``body`` for each raw file across all datasets."""
    listing_df = list_data_files(spark, root, RAW_DIR).filter(
        extract_dataset_name(col("file_path")) != ""
    )
    headers_df = _read_splits(
        listing_df.selectExpr("file_path", "0L AS start", "0L AS stop"), root
    )
    return headers_df.join(
        listing_df.selectExpr(
            "file_path", "CAST(modified_at AS timestamp_ntz) AS landed_at"
        ),
        "file_path",
    )


def read_raw_files(
    listing_df: DataFrame,
    root: str,
    columns: Sequence[str],
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the files in a batch or streaming listing of ``file_path`` and ``size``, and apply ``parse_raw_files``."""
    start_offset = explode(sequence(lit(0), col("size") - 1, lit(split_bytes)))
    splits_df = listing_df.select("file_path", start_offset.alias("start")).withColumn(
        "stop", col("start") + split_bytes
    )
    return parse_raw_files(_read_splits(splits_df, root), columns)


class RawFileWatcher:
    """A streaming source that ingests each raw file of a dataset once, regardless of its modification time.

    ``look`` appends the paths of new files to a Parquet manifest in ``manifest_dir``, which the stream reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dataset: str,
        manifest_dir: str,
        files_per_batch: int,
    ):
        self.spark = spark
        self.root = root
        self.dataset = dataset
        self.folder = manifest_dir
        self.files_per_batch = files_per_batch
        for required_dir in (files.join(root, RAW_DIR), manifest_dir):
            files.make_dirs(spark, required_dir)

    def look(self) -> None:
        """Append the files that have arrived since the last poll to the manifest."""
        with scratch_scope(self.spark):
            listing_df = list_raw_files(self.spark, self.root, self.dataset).select(
                "file_path", "size"
            )
            unseen_df = listing_df.join(
                read_table(self.spark, self.folder, _FILE_ARRIVAL_SCHEMA),
                "file_path",
                "left_anti",
            )
            new_files_df, metrics = materialize_with_metrics(
                unseen_df, "new-drops", drops=count("*")
            )
            if metrics["drops"]:
                num_partitions = 1 + metrics["drops"] // self.files_per_batch
                writer = new_files_df.coalesce(num_partitions).write.option(
                    "maxRecordsPerFile", self.files_per_batch
                )
                writer.parquet(self.folder, mode="append")

    def records(self, columns: Sequence[str]) -> DataFrame:
        """Stream the files in the manifest through ``read_raw_files``, at most ``files_per_batch`` per micro-batch."""
        reader = self.spark.readStream.schema(_FILE_ARRIVAL_SCHEMA).options(
            maxFileAge="36500d", maxFilesPerTrigger=1
        )
        return read_raw_files(reader.parquet(self.folder), self.root, columns)


def parse_raw_files(raw_files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse rows of ``file_path`` and ``body`` into one row per CSV record.

    A byte order mark and blank lines are ignored. Columns missing from a header are null and extra columns are
    dropped. Short rows are padded, long rows are truncated, and empty fields are null. Whitespace is not trimmed.
    """
    return _map_fields_to_columns(_explode_lines(raw_files_df), columns)


def extract_header_line(body: Column) -> Column:
    """Return a file's first non-blank line, or null if there is none."""
    return empty_to_null(regexp_extract(body, _FIRST_LINE, 1))


def parse_header_names(line: Column) -> Column:
    """Parse a header line into an array of unquoted column names."""
    return transform(_fields(line), _unquote)


def extract_dataset_name(path: Column) -> Column:
    """Return the dataset name from a raw CSV file path, or an empty string for any other file."""
    return regexp_extract(
        path, rf"(?s)^{RAW_DIR}/([^/]+)/(?:.*/)?[^_./][^/]*\.csv\z", 1
    )


def extract_file_name(path: Column) -> Column:
    """Return the last component of a path."""
    return substring_index(path, "/", -1)


def _read_splits(splits_df: DataFrame, root: str) -> DataFrame:
    """Read each split (``file_path``, ``start``, ``stop``) as a ``body``: the header plus lines starting in range."""
    spark = splits_df.sparkSession
    ship_library(spark)
    repartitioned_df = splits_df.repartition(
        get_task_slots(spark), "file_path", "start"
    )
    contents_df = repartitioned_df.mapInArrow(
        partial(_read_split_batches, files.to_arrow_uri(spark, root)),
        "file_path string, body binary",
    )
    return contents_df.withColumn("body", col("body").cast("string"))


def _read_split_batches(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = FileSystem.from_uri(root_uri)
    for split in (split for batch in batches for split in batch.to_pylist()):
        with open_lines(filesystem, f"{base_path}/{split['file_path']}") as file:
            header = _read_header(file)
            _, records = read_lines_in_range(
                file, max(split["start"], file.tell()), split["stop"]
            )
        yield pa.record_batch(
            {"file_path": [split["file_path"]], "body": [header + records]}
        )


def _read_header(file: BufferedReader) -> bytes:
    """Return the first non-blank line, prefixed with a byte order mark whether or not the file has one."""
    line = file.readline().removeprefix(BOM_UTF8)
    while line in (b"\n", b"\r\n"):
        line = file.readline()
    return BOM_UTF8 + line


def _split_lines(body: Column) -> Column:
    return array_remove(
        F.split(regexp_replace(body, _BYTE_ORDER_MARK, ""), "\r?\n"), ""
    )


def _explode_lines(raw_files_df: DataFrame) -> DataFrame:
    lines = col("lines")
    return (
        raw_files_df.select("file_path", _split_lines(col("body")).alias("lines"))
        .withColumn("header", parse_header_names(get(lines, 0)))
        .select(
            "file_path", "header", explode(F.slice(lines, 2, size(lines))).alias("line")
        )
    )


def _map_fields_to_columns(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    def get_field(name: str) -> Column:
        return get("fields", array_position("header", name).cast("int") - 1).alias(name)

    return (
        lines_df.withColumn("fields", _fields(col("line")))
        .select("file_path", *map(get_field, columns))
        .withColumns({name: empty_to_null(_unquote(col(name))) for name in columns})
    )


def _fields(line: Column) -> Column:
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_AND_COMMA)
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)
