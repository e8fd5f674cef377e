"""Replay recorded data through a streaming job for backfills or restart testing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillstar.functions.dates import time_bucket_index
from tillstar.operators.frames import union_all
from tillstar.schema import RAW_COLUMNS
from tillstar.settings import StreamingSettings
from tillstar.sources import files
from tillstar.sources.drops import RawFileWatcher, write_raw_files
from tillstar.streaming.job import StreamJob


def replay_feeds(
    job: StreamJob, feeds: Sequence[DataFrame], input_dir: str, waves: int = 2
) -> DataFrame:
    """Write feeds to ``input_dir`` in arrival order, restart the job per time range, and return its result."""
    feed_dirs = [files.join(input_dir, f"feed-{index}") for index in range(len(feeds))]
    for time_filter in _build_time_range_filters(feeds, "received_at", waves):
        streams = []
        for feed_df, feed_dir in zip(feeds, feed_dirs):
            feed_df.filter(time_filter).write.parquet(feed_dir, mode="append")
            streams.append(
                job.spark.readStream.schema(feed_df.schema).parquet(feed_dir)
            )
        job.catch_up(*streams)
    return job.read()


def replay_raw_files(
    job: StreamJob, raw_files_df: DataFrame, dataset: str, root: str, waves: int = 3
) -> DataFrame:
    """Write files under ``root`` in ``landed_at`` order, restart the job per time range, and return its result."""
    watcher = RawFileWatcher(
        job.spark,
        root,
        dataset,
        job.path("arrivals"),
        StreamingSettings.files_per_batch,
    )
    for time_filter in _build_time_range_filters([raw_files_df], "landed_at", waves):
        write_raw_files(raw_files_df.filter(time_filter), root)
        watcher.look()
        job.catch_up(watcher.records(RAW_COLUMNS[dataset]))
    return job.read()


def _build_time_range_filters(
    dfs: Sequence[DataFrame], timestamp_col: str, waves: int
) -> list[Column]:
    """Return filters that split the DataFrames' overall time span into at most ``waves`` equal ranges."""
    second = time_bucket_index(col(timestamp_col), timedelta(seconds=1))
    min_second, max_second = (
        union_all(df.select(timestamp_col) for df in dfs)
        .agg(F.min(second), F.max(second))
        .first()
    )
    if min_second is None:
        return [lit(True)]
    step = (max_second - min_second) // waves + 1
    return [
        second.between(start, start + step - 1)
        for start in range(min_second, max_second + 1, step)
    ]
