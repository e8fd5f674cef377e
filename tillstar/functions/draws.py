"""Seeded random values derived only from a row's key, so they are deterministic across clusters and task retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import elt, lit, pmod, shiftrightunsigned, xxhash64


def random_uniform(seed: int, salt: str, key: Column) -> Column:
    """Return a uniform random double in [0, 1). Different salts give independent values."""
    return shiftrightunsigned(_seeded_hash(seed, salt, key), 11) / float(2**53)


def random_int(upper_bound: int, seed: int, salt: str, key: Column) -> Column:
    """Return a uniform random integer from 0 to ``upper_bound - 1``."""
    return pmod(_seeded_hash(seed, salt, key), lit(upper_bound))


def random_choice(
    choices: Sequence[str | Column], seed: int, salt: str, key: Column
) -> Column:
    """Pick one of the strings in ``choices`` with equal probability."""
    return elt(
        random_int(len(choices), seed, salt, key).cast("int") + 1, *map(lit, choices)
    )


def _seeded_hash(seed: int, salt: str, key: Column) -> Column:
    return xxhash64(lit(f"{seed}/{salt}"), key)
