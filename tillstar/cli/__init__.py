"""Run the shop's data jobs. Folders are URIs on any file system that Spark can access.

The exit code is 1 if data or a folder is rejected, with the reason on stderr, and 2 for a usage error.
"""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import fields, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from tillstar.cli import analysis, deliveries, streams, warehouse
from tillstar.cli.common import FolderError
from tillstar.operators.conform import ConformanceError
from tillstar.operators.quality import QualityError, ReconciliationError
from tillstar.plans.undo import UndoError
from tillstar.session import build_session
from tillstar.settings import Settings
from tillstar.sources.extracts import ExtractError
from tillstar.sources.processed import IncompleteZoneError
from tillstar.sources.versioned import ConcurrentWriteError

COMMANDS = (
    *deliveries.COMMANDS,
    *warehouse.COMMANDS,
    *analysis.COMMANDS,
    *streams.COMMANDS,
)

_USER_ERRORS = (
    ConformanceError,
    ExtractError,
    FileNotFoundError,
    FolderError,
    IncompleteZoneError,
    ConcurrentWriteError,
    QualityError,
    ReconciliationError,
    UndoError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        settings = _load_settings(args)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    vars(args).update(vars(settings.folders))
    for zone in args.command.zones:
        if not getattr(args, zone):
            parser.error(f"{args.command.name} needs --{zone}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    try:
        args.command.run(build_session(f"tillstar {args.command.name}"), args, settings)
    except _USER_ERRORS as error:
        return _report_error(error)
    except (SparkRuntimeException, Py4JJavaError) as error:
        # In strict mode, cleaning raises its errors from inside a Spark task.
        reason = _extract_raise_error_message(error)
        if reason is None:
            raise
        return _report_error(reason)
    return 0


def _extract_raise_error_message(
    error: SparkRuntimeException | Py4JJavaError,
) -> str | None:
    """Return the ``raise_error`` message, if any. Spark wraps the exception when several stages fail concurrently."""
    if isinstance(error, SparkRuntimeException):
        causes = [error]
    else:
        cause_chain, cause = [], error.java_exception
        while cause is not None and cause not in cause_chain:
            cause_chain.append(cause)
            cause = cause.getCause()
        causes = [
            cause
            for cause in cause_chain
            if cause.getClass().getSimpleName() == "SparkRuntimeException"
        ]
    user_raised_errors = (
        cause for cause in causes if cause.getCondition() == "USER_RAISED_EXCEPTION"
    )
    return next(
        (cause.getMessageParameters()["errorMessage"] for cause in user_raised_errors),
        None,
    )


def _report_error(reason: object) -> int:
    print(f"tillstar: {reason}", file=sys.stderr)
    return 1


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("tillstar", description=__doc__)
    parser.add_argument(
        "--config", metavar="YAML", help="settings file; options win over it"
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.name, help=command.purpose, description=command.purpose
        )
        subparser.set_defaults(command=command)
        for option in command.options:
            subparser.add_argument(option.flag, **option.details)
    return parser


def _load_settings(args: Namespace) -> Settings:
    """Load the settings file, if any, and override its values with command-line options of the same name."""
    settings = Settings.from_yaml(args.config) if args.config else Settings()
    overrides = {name: value for name, value in vars(args).items() if value is not None}
    sections = {
        name: replace(
            section,
            **{
                field.name: overrides[field.name]
                for field in fields(section)
                if field.name in overrides
            },
        )
        for name, section in vars(settings).items()
    }
    return Settings(**sections)
