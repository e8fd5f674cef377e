"""Distribute this library so that Python tasks can import it on executors where it is not installed."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tillstar.sources import files
from tillstar.sources.scratch import get_app_scratch_dir

_PACKAGE_DIR = Path(__file__).parent

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's modules to all current and future executors, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        # If the library runs from an archive, it was submitted with the job and the executors already have it.
        if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        archive_path = files.join(
            get_app_scratch_dir(spark), f"{_PACKAGE_DIR.name}-{uuid4().hex[:12]}.zip"
        )
        files.write_bytes(spark, archive_path, _build_archive())
        sc.addPyFile(archive_path)
        _shipped_contexts.add(sc)


def _build_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()
