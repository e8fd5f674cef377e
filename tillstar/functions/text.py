"""Column expressions for raw strings."""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, translate, trim, when


def named(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots or backticks from a CSV header."""
    return col(quoted(name))


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null, because CSV cannot distinguish them. Whitespace is preserved."""
    return when(text != "", text)


def normalize_text(text: Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, comma-separated in the given order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the first name whose condition is true, or null."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))
