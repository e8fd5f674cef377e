"""Tests for CSV reads and writes, using Python's CSV reader as a reference, and for scratch space."""

import random
from collections import defaultdict
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests import shop
from tests.compare import assert_rows
from tests.shop import read_raw_order_records, parse_raw_csv_files
from tillstar.plans.compaction import compact_drops
from tillstar.queries import files as queries
from tillstar.queries.inputs import table
from tillstar.queries.streams import stream_file_ingest
from tillstar.schema import RAW_COLUMNS
from tillstar.sources import files
from tillstar.sources.drops import list_raw_files, read_raw_files, write_raw_files
from tillstar.sources.extracts import ExtractError, export_csv, read_csv
from tillstar.sources.listing import list_files
from tillstar.sources.parquet import overwrite_partitions
from tillstar.sources.scratch import materialize, new_scratch_path, scratch_scope


def test_raw_files_are_parsed_with_their_own_headers(spark, any_shop):
    assert_rows(queries.csv_scan(spark, any_shop), read_raw_order_records(any_shop))


@pytest.mark.parametrize("piece_bytes", [1, 7, 90])
def test_splitting_raw_files_across_tasks_preserves_records(
    spark, awkward_shop, folder, piece_bytes
):
    root = folder("a root+%é")
    write_raw_files(table(spark, awkward_shop, "landing_files"), root)
    records_df = read_raw_files(
        list_raw_files(spark, root, "orders"), root, RAW_COLUMNS["orders"], piece_bytes
    )
    assert_rows(records_df, read_raw_order_records(awkward_shop))


@pytest.mark.parametrize("piece_bytes", [3, 1000])
def test_bare_carriage_return_is_preserved_at_any_split_size(
    spark, frame, folder, piece_bytes
):
    write_raw_files(
        frame(
            [("raw/orders/a.csv", "x,y\r\n1,2\r\n1,2.0\r")],
            "file_path string, body string",
        ),
        folder("root"),
    )
    records_df = read_raw_files(
        list_raw_files(spark, folder("root"), "orders"),
        folder("root"),
        ["y"],
        piece_bytes,
    )
    assert_rows(records_df.select("y"), [("2",), ("2.0\r",)])


def test_hidden_files_are_skipped_by_basename_and_special_characters_are_supported(
    spark, tmp_path
):
    visible_paths = [
        f"raw/orders/{name}.csv"
        for name in ("d/a", "_late/b", ".re/c", "d/o_10:30", "x=1/[a]*{b}")
    ]
    hidden_paths = ["raw/orders/_late/_b.csv", "raw/orders/.re/.c.csv"]
    body = "order_id,order_date\nO1,2025-01-01\n"
    raw_files = [
        (path, datetime(2025, 1, 1, hour), body)
        for hour, path in enumerate(visible_paths + hidden_paths)
    ]
    input_dir = shop.write({"landing_files": raw_files}, tmp_path / "inputs")
    for query in (queries.csv_scan, stream_file_ingest):
        assert_rows(query(spark, input_dir).select("file_path"), zip(visible_paths))
    assert_rows(
        queries.zone_manifest(spark, input_dir).groupBy().sum("data_files"),
        [(len(visible_paths),)],
    )
    assert_rows(
        queries.compact_landing_files(spark, input_dir).select("source_files"),
        [(len(visible_paths),)],
    )


def test_multi_job_listing_returns_each_file_once(spark, frame, folder):
    paths = [f"raw/{a}/{b}/{'deep/' * a}{b}.csv" for a in range(3) for b in range(4)]
    write_raw_files(
        frame([(path, "x") for path in paths], "file_path string, body string"),
        folder("root"),
    )
    assert_rows(
        list_files(spark, folder("root"), "raw", folders_per_task=1).select(
            "file_path"
        ),
        zip(paths),
    )


def test_header_drift(spark, any_shop):
    expected = []
    for dataset, columns in RAW_COLUMNS.items():
        arrival_times_by_header = defaultdict(list)
        for raw_file, header, _ in parse_raw_csv_files(any_shop, dataset):
            arrival_times_by_header[tuple(header)].append(raw_file["landed_at"])
        for header, times in arrival_times_by_header.items():
            missing = ",".join(name for name in columns if name not in header)
            extra = ",".join(name for name in header if name not in columns)
            positions = [header.index(name) for name in columns if name in header]
            expected.append(
                (
                    dataset,
                    ",".join(header),
                    len(times),
                    min(times),
                    missing,
                    extra,
                    positions != sorted(positions),
                )
            )
    assert_rows(queries.header_drift(spark, any_shop), expected)


def test_compaction_preserves_all_records(spark, any_shop):
    entries_by_partition = defaultdict(list)
    for dataset, columns in RAW_COLUMNS.items():
        for raw_file, _, records in parse_raw_csv_files(any_shop, dataset):
            for record in records:
                entries_by_partition[dataset, raw_file["landed_at"].date()].append(
                    (raw_file["file_path"], record.get(columns[0]) or None)
                )
    expected = []
    for partition, entries in entries_by_partition.items():
        paths, keys = zip(*entries)
        expected.append(
            (
                *partition,
                len(set(paths)),
                len(keys),
                keys.count(None),
                len(set(keys) - {None}),
            )
        )
    assert_rows(queries.compact_landing_files(spark, any_shop), expected)


def test_compaction_is_idempotent_and_preserves_raw_files(spark, small_shop, folder):
    write_raw_files(table(spark, small_shop, "landing_files"), folder("root"))
    raw_paths_before = sorted(Path(folder("root")).rglob("*"))
    for _ in range(2):
        orders_df = compact_drops(spark, folder("root"), folder("out"))["orders"]
    assert_rows(orders_df.drop("landed_date"), read_raw_order_records(small_shop))
    assert (
        len(orders_df.inputFiles())
        == orders_df.select("landed_date").distinct().count()
    )
    assert sorted(Path(folder("root")).rglob("*")) == raw_paths_before


def test_write_raw_files_rejects_path_traversal(frame, folder):
    with pytest.raises(PythonException, match="leads out of the raw zone"):
        write_raw_files(
            frame([("raw/../../escaped.csv", "x")], "file_path string, body string"),
            folder("root"),
        )
    assert not Path(folder("escaped.csv")).exists()


def test_csv_round_trip_preserves_special_characters(frame, folder):
    # Generate values from characters that CSV readers tend to mishandle.
    tokens = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "\u2028",
        "😀",
    ]
    rng = random.Random(1)
    rows = [
        tuple("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in "abc")
        for _ in range(3000)
    ]
    rows += [(None, None, None), ("a", "b", "c"), ('"x",\n' * 100_000, None, "")]
    exported_df = export_csv(frame(rows, "a string, b string, c string"), folder("csv"))
    assert_rows(exported_df, [[value or None for value in row] for row in rows])


@pytest.mark.parametrize(("mark", "line_end"), [("", "\n"), ("\ufeff", "\r\n")])
def test_split_read_matches_unsplit_read_regardless_of_boundaries(
    spark, tmp_path, mark, line_end
):
    # Synthetic fields: quoted newlines, values that look like records or span many splits, and unescaped quotes.
    fields = [
        "a",
        "",
        '5" disk',
        '""',
        '"x,\n""y"",\nz"',
        '"\n"',
        '"' + "1,2,3\n" * 60 + '"',
        '"é"" "',
    ]
    rng = random.Random(5)
    lines = [
        '"a","b\nb",c',
        *(",".join(rng.choices(fields, [9] * 6 + [1, 9], k=3)) for _ in range(200)),
    ]
    (tmp_path / "large.csv").write_bytes((mark + line_end.join(lines)).encode())
    (tmp_path / "small.csv").write_bytes(line_end.join([lines[0], "1,2,3"]).encode())
    unsplit_df, split_df = (
        read_csv(spark, str(tmp_path), ["a"], smallest_piece=size)
        for size in (10**9, 20)
    )
    assert len(split_df.inputFiles()) > 3 and unsplit_df.count() == 201
    assert_rows(split_df, unsplit_df)


def test_large_extract_is_read_in_multiple_partitions_by_default(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(
        "id,note\n" + f'1,"{"x" * 200}\n{"y" * 200}"\n' * 80_000
    )
    df = read_csv(spark, str(tmp_path / "orders.csv"), ["id"])
    assert df.rdd.getNumPartitions() > 1
    assert_rows(df.groupBy("note").count(), [("x" * 200 + "\n" + "y" * 200, 80_000)])


def test_read_csv_resolves_columns_by_name_and_requires_matching_headers(
    spark, tmp_path
):
    (tmp_path / "one.csv").write_bytes("\ufeffb,note,a\r\n2,x,1\r\n".encode())
    for multiline in (True, False):
        assert_rows(
            read_csv(spark, str(tmp_path), ["a", "b"], multiline), [("1", "2", "x")]
        )
    with pytest.raises(ExtractError, match="has no column c"):
        read_csv(spark, str(tmp_path), ["a", "c"])
    (tmp_path / "two.csv").write_text("a,note,b\n1,x,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), ["a", "b"]).collect()


def test_overwrite_replaces_or_clears_only_targeted_partitions(frame, folder):
    day1, day2, day3 = (date(2025, 1, day) for day in (1, 2, 3))
    overwrite_partitions(
        frame([("old", day1), ("old", day2), ("old", day3)], "x string, day date"),
        folder("t"),
        "day",
    )
    result_df = overwrite_partitions(
        frame([("new", day1)], "x string, day date"), folder("t"), "day", emptied=[day2]
    )
    assert_rows(result_df, [("new", day1), ("old", day3)])


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3), "lasting")
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(3), "passing").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(spark, "x").startswith(
        files.qualify_path(spark, checkpoint_dir)
    )
    assert not any(files.exists(spark, path) for path in scoped_files)
    assert unscoped_df.count() == 3
