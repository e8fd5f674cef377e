"""A versioned Parquet table that can be atomically rewritten from its own data.

An in-place overwrite deletes the old data before the new data exists. Instead, each write goes to a new ``v<n>``
directory and commits by publishing a manifest of the table's data directories. Until then, readers see the
previous version. Only one writer is supported at a time; a writer whose base version is stale fails to commit.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tillstar.operators.frames import as_schema, cast_to_schema, small_frame
from tillstar.sources import files
from tillstar.sources.parquet import rebalance_for_write

_MANIFEST = "_manifest.json"
_VERSION_PATTERN = re.compile(r"v[0-9]{8}")
_DEFAULT_PARTITION = "all"


@dataclass(frozen=True)
class PartitionSpec:
    """Partitions a table by a SQL expression, which must evaluate to an integer."""

    name: str
    expression: str

    @property
    def column(self) -> Column:
        return expr(self.expression).cast("long")

    @classmethod
    def by_month(cls) -> PartitionSpec:
        """Partition by the month of ``date_key``. Rows with a null date go to partition 0."""
        return cls("month_key", "floor(coalesce(date_key, 0) / 100)")

    @classmethod
    def by_hash(cls, key: str, num_buckets: int) -> PartitionSpec:
        """Hash-partition by ``key`` into a fixed number of evenly sized buckets."""
        return cls("bucket", f"pmod(xxhash64({key}), {num_buckets})")


@dataclass(frozen=True)
class Manifest:
    """Describes one table version: its partition directories, partition spec and commit metadata.

    The metadata in ``note`` is committed with the data, so a restarted job can tell what it already completed.
    ``path`` is the location of the manifest file, or None if the table has never been written.
    """

    folders: dict[str, str] = field(default_factory=dict)
    split: PartitionSpec | None = None
    note: dict[str, Any] = field(default_factory=dict)
    path: str | None = None


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has committed to the table since this job read its base version."""


class VersionedTable:
    """A versioned table stored in ``folder``. Before the first write it is empty and partitioned by ``first_split``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        first_split: PartitionSpec | None = None,
    ):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self.schema = as_schema(schema)
        self.first_split = first_split
        self._written_here: set[str] = set()

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._latest_manifest() is not None

    def manifest(self) -> Manifest:
        """Return the manifest of the current version."""
        path = self._latest_manifest()
        if path is None:
            return Manifest(split=self.first_split)
        payload = json.loads(files.read_text(self.spark, path))
        return Manifest(
            payload["folders"],
            payload["split"] and PartitionSpec(**payload["split"]),
            payload["note"],
            path,
        )

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``partitions``. Later writes do not affect the result."""
        data_dirs = self.manifest().folders
        if partitions is not None:
            data_dirs = {
                key: data_dirs[key] for key in map(str, partitions) if key in data_dirs
            }
        if not data_dirs:
            return small_frame(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*data_dirs.values())

    def adopt(self, parquet_path: str) -> None:
        """Commit an existing Parquet table with the same schema as the current version, without copying it."""
        data_dirs = {_DEFAULT_PARTITION: files.qualify_path(self.spark, parquet_path)}
        self._publish(self._next_version(), Manifest(data_dirs), self.manifest())

    def replace(
        self,
        rows: DataFrame,
        split: PartitionSpec | None = None,
        note: dict[str, Any] | None = None,
        based_on: Manifest | None = None,
    ) -> None:
        """Overwrite the table with ``rows``. Fail if ``based_on`` (default: the current version) is stale at commit."""
        based_on = based_on or self.manifest()
        version_dir = self._next_version()
        self._publish(
            version_dir,
            Manifest(self._write(rows, version_dir, split), split, note or {}),
            based_on,
        )

    def replace_parts(
        self,
        rows: DataFrame,
        partitions: Collection[int],
        note: dict[str, Any] | None = None,
        based_on: Manifest | None = None,
        carried: DataFrame | None = None,
    ) -> None:
        """Like ``replace``, but overwrite only ``partitions`` and leave the files of other partitions untouched.

        ``carried`` holds extra rows read directly from files. They are not shuffled, so each task writes one file
        per table partition it holds.
        """
        based_on, version_dir = based_on or self.manifest(), self._next_version()
        target_keys = set(map(str, partitions))
        written_dirs = (
            self._write(rows, version_dir, based_on.split, carried)
            if partitions
            else {}
        )
        if not target_keys.issuperset(written_dirs):
            raise ValueError(
                f"rows fall outside the parts to replace: {sorted(set(written_dirs) - target_keys)}"
            )
        unchanged_dirs = {
            key: path
            for key, path in based_on.folders.items()
            if key not in target_keys
        }
        self._publish(
            version_dir,
            Manifest({**unchanged_dirs, **written_dirs}, based_on.split, note or {}),
            based_on,
        )

    def split_up(self, split: PartitionSpec) -> None:
        """Partition the table by ``split`` without a shuffle. Each task writes one file per partition it holds."""
        based_on = self.manifest()
        version_dir = self._next_version()
        rows = self.read()
        self._publish(
            version_dir,
            Manifest(
                self._write(rows.limit(0), version_dir, split, carried=rows), split
            ),
            based_on,
        )

    def unused_versions(self) -> list[str]:
        """Return older version directories that the current manifest does not reference, for retention cleanup."""
        manifest_path = self._latest_manifest() or ""
        live_paths = [manifest_path, *self.manifest().folders.values()]
        old_dirs = [
            version_dir
            for version_dir in self._versions()
            if version_dir < manifest_path
        ]
        return [
            version_dir
            for version_dir in old_dirs
            if not any(path.startswith(version_dir) for path in live_paths)
        ]

    def formerly_adopted(self) -> list[str]:
        """Return the external Parquet paths adopted by unused versions that still exist but are no longer in use."""
        paths = (
            files.join(version_dir, _MANIFEST) for version_dir in self.unused_versions()
        )
        manifests = (
            json.loads(files.read_text(self.spark, path))
            for path in paths
            if files.exists(self.spark, path)
        )
        referenced_dirs = {
            path for manifest in manifests for path in manifest["folders"].values()
        }
        external_dirs = (
            path
            for path in referenced_dirs
            if not path.startswith(files.join(self.folder, ""))
        )
        current_dirs = self.manifest().folders.values()
        return sorted(
            path
            for path in external_dirs
            if path not in current_dirs and files.exists(self.spark, path)
        )

    def remove_own_unused_versions(self) -> None:
        """Delete the unused versions written by this instance. They must not be read afterwards."""
        for version_dir in self._written_here.intersection(self.unused_versions()):
            filesystem, hadoop_path = files.resolve_hadoop_path(self.spark, version_dir)
            filesystem.delete(hadoop_path, True)

    def _write(
        self,
        rows: DataFrame,
        version_dir: str,
        split: PartitionSpec | None,
        carried: DataFrame | None = None,
    ) -> dict[str, str]:
        rows = cast_to_schema(rows, self.schema)
        if split:
            rows = rebalance_for_write(
                rows.withColumn(split.name, split.column), [split.name]
            )
            if carried is not None:
                rows = rows.unionByName(
                    cast_to_schema(carried, self.schema).withColumn(
                        split.name, split.column
                    )
                )
        rows.write.parquet(version_dir, partitionBy=split and split.name)
        self._written_here.add(version_dir)
        if split is None:
            return {_DEFAULT_PARTITION: version_dir}
        dir_names = [
            name
            for name in files.list_names(self.spark, version_dir)
            if name.startswith(f"{split.name}=")
        ]
        return {
            name.partition("=")[2]: files.join(version_dir, name) for name in dir_names
        }

    def _publish(
        self, version_dir: str, manifest: Manifest, based_on: Manifest
    ) -> None:
        if self._latest_manifest() != based_on.path:
            raise ConcurrentWriteError(
                f"{self.folder} was written by another job in the meantime; run this one again"
            )
        payload = {
            name: value for name, value in asdict(manifest).items() if name != "path"
        }
        files.write_text_atomic(
            self.spark,
            files.join(version_dir, _MANIFEST),
            json.dumps(payload, indent=1),
        )

    def _versions(self) -> list[str]:
        names = files.list_names(self.spark, self.folder)
        return [
            files.join(self.folder, name)
            for name in names
            if _VERSION_PATTERN.fullmatch(name)
        ]

    def _next_version(self) -> str:
        latest_version = max(
            (int(version_dir[-8:]) for version_dir in self._versions()), default=0
        )
        return files.join(self.folder, f"v{latest_version + 1:08d}")

    def _latest_manifest(self) -> str | None:
        paths = (
            files.join(version_dir, _MANIFEST)
            for version_dir in reversed(self._versions())
        )
        return next((path for path in paths if files.exists(self.spark, path)), None)
