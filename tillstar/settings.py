"""Deployment settings and their defaults."""

from __future__ import annotations

from dataclasses import dataclass, fields
from pathlib import Path
from typing import Any

import yaml

# Date formats used by the source systems. The separator determines the order of day and month.
DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd-MM-yyyy")


@dataclass(frozen=True)
class CleaningSettings:
    """Options for parsing raw data.

    ``strict`` fails the job on a malformed number instead of quarantining it. ``quoted_line_breaks``
    allows multiline CSV values, at the cost of first copying each large file into splits.
    """

    date_formats: tuple[str, ...] = DATE_FORMATS
    default_quantity: int = 1
    strict: bool = False
    quoted_line_breaks: bool = True


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the standard data quality checks. Ranges are inclusive."""

    max_null_fraction: float = 0.0
    quantity_range: tuple[float, float] = (1, 100)
    line_total_range: tuple[float, float] = (0, 100_000)


@dataclass(frozen=True)
class StreamingSettings:
    """Sizing options for a streaming job.

    A micro-batch reads at most ``files_per_batch`` files, so a backlog is processed incrementally.
    ``state_partitions`` defaults to the session's shuffle partition count and cannot change after a job's first run.
    A job that maintains a warehouse table merges its changes into that table every ``fold_every`` batches.
    """

    files_per_batch: int = 10_000
    state_partitions: int | None = None
    fold_every: int = 20


@dataclass(frozen=True)
class Folders:
    """Storage zone locations, as URIs on any file system that Spark can access."""

    raw: str | None = None
    processed: str | None = None
    warehouse: str | None = None
    reports: str | None = None


@dataclass(frozen=True)
class Settings:
    """Top-level configuration, with one field per section of the settings file."""

    folders: Folders = Folders()
    cleaning: CleaningSettings = CleaningSettings()
    thresholds: QualityThresholds = QualityThresholds()
    streaming: StreamingSettings = StreamingSettings()

    @classmethod
    def from_yaml(cls, path: str | Path) -> Settings:
        """Load settings from a YAML file. Missing keys use their defaults; unknown keys raise ``ValueError``."""
        config = yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
        _reject_unknown_keys(cls, config)
        return cls(
            folders=_parse_section(Folders, config.get("folders")),
            cleaning=_parse_section(CleaningSettings, config.get("cleaning")),
            thresholds=_parse_section(QualityThresholds, config.get("thresholds")),
            streaming=_parse_section(StreamingSettings, config.get("streaming")),
        )


def _parse_section(settings_cls: type, config: dict[str, Any] | None) -> Any:
    config = config or {}
    _reject_unknown_keys(settings_cls, config)
    return settings_cls(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in config.items()
        }
    )


def _reject_unknown_keys(settings_cls: type, config: dict[str, Any]) -> None:
    unknown_keys = set(config) - {field.name for field in fields(settings_cls)}
    if unknown_keys:
        raise ValueError(f"unknown setting: {', '.join(sorted(unknown_keys))}")
