"""Parse dates and numbers from strings.

Each parser validates the format before casting and returns null for invalid input. Spark's casts alone
would accept ``NaN``, ``1d`` or a stray tab, and their handling of other malformed input depends on the
session's ANSI setting.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, try_to_date, when

from tillstar.settings import DATE_FORMATS

_INTEGER_PATTERN = r"^ *+[+-]?+[0-9]++ *+\z"
_DECIMAL_PATTERN = r"^ *+[+-]?+[0-9.]++(?:[eE][+-]?+[0-9]++)?+ *+\z"

_ISO_FIELDS = ("yyyy", "MM", "dd")

# Regex for each date format field. The calendar has no year 0.
_DATE_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMM": "[A-Za-z]{3}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}


def parse_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date, returning null unless the whole string is a valid date in one of ``formats``."""
    return coalesce(
        *(
            when(text.rlike(_date_format_to_regex(fmt)), _to_date(text, fmt))
            for fmt in formats
        )
    )


def parse_whole(text: Column, as_type: str = "int") -> Column:
    """Parse ASCII digits with optional sign and surrounding spaces as ``as_type``; null if invalid or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(as_type))


def parse_decimal(text: Column) -> Column:
    """Parse a finite double with optional sign, decimal point, exponent and surrounding spaces; null if invalid."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def is_finite(number: Column) -> Column:
    """Return false for infinities and for NaN, which Spark sorts above infinity."""
    return F.abs(number) < float("inf")


def _date_format_to_regex(date_format: str) -> str:
    return (
        "^"
        + "".join(
            _DATE_FIELD_PATTERNS.get(token, re.escape(token))
            for token in _tokenize_date_format(date_format)
        )
        + r"\z"
    )


def _to_date(text: Column, date_format: str) -> Column:
    """Convert to a date. Fixed-width fields are put in ISO order and cast, which is faster than Spark's formatter."""
    if sorted(filter(str.isalpha, _tokenize_date_format(date_format))) != sorted(
        _ISO_FIELDS
    ):
        return try_to_date(text, date_format)
    if date_format != "-".join(_ISO_FIELDS):
        text = concat_ws(
            "-",
            *(
                text.substr(date_format.index(field) + 1, len(field))
                for field in _ISO_FIELDS
            ),
        )
    return text.try_cast("date")


def _tokenize_date_format(date_format: str) -> list[str]:
    tokens = re.findall(r"y+|M+|d+|.", date_format)
    if any(token.isalpha() and token not in _DATE_FIELD_PATTERNS for token in tokens):
        raise ValueError(
            f"date format {date_format!r} may only use {', '.join(_DATE_FIELD_PATTERNS)} and separators"
        )
    return tokens
