"""Bloom filter pre-filtering, to avoid shuffling rows that cannot match in a join.

A size-limited Bloom filter is broadcast and splits rows into possible matches and definite non-matches. Only possible
matches go through the exact join, so a saturated filter affects performance but never correctness.

Rows belong to numbered sections (logical partitions, such as months), each with its own range of filter blocks. A
section in which every row matches therefore does not raise the false positive rate of the others.
"""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    expr,
    get,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from tillstar.sources.scratch import materialize_with_metrics

# The bit array is capped at 16 MB, in blocks of sixteen 64-bit words.
_MAX_BLOCKS = 1 << 17
_WORDS_PER_BLOCK = 16
_KEYS_PER_BLOCK = 64

# A fingerprint holds the hash of a row's key in its high bits and the section number in its low bits.
_HASH_BITS = 38
_SECTION_BITS = 10

_FINGERPRINT = "_mark"
_BLOCK = "_block"
_BITS = "_bits"


def mark(key: str, section: Column) -> Column:
    """Compute a row's Bloom filter fingerprint from its key and section."""
    key_hash = shiftrightunsigned(xxhash64(col(key).cast("string")), 64 - _HASH_BITS)
    return shiftleft(key_hash, _SECTION_BITS) + _section(zeroifnull(section))


class KeyFilter:
    """A Bloom filter of row fingerprints, sized from the estimated number of ``keys`` and ``sections``."""

    def __init__(self, rows: DataFrame, fingerprint: Column, keys: int, sections: int):
        self._blocks = max(
            math.ceil(min(keys / _KEYS_PER_BLOCK, _MAX_BLOCKS) / max(sections, 1)), 1
        )
        block, word, bitmask = self._place()
        positions_df = rows.select(fingerprint.alias(_FINGERPRINT)).select(
            block.alias(_BLOCK), word.alias("word"), bitmask.alias("bits")
        )
        words = (
            expr(f"bit_or(IF(word = {index}, bits, 0))")
            for index in range(_WORDS_PER_BLOCK)
        )
        self._table = positions_df.groupBy(_BLOCK).agg(array(*words).alias(_BITS))

    def sift(self, rows: DataFrame, fingerprint: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches."""
        block, word, bitmask = self._place()
        joined_df = (
            rows.withColumn(_FINGERPRINT, fingerprint)
            .withColumn(_BLOCK, block)
            .join(broadcast(self._table), _BLOCK, "left")
        )
        might_match = get(_BITS, word).bitwiseAND(bitmask).eqNullSafe(bitmask)
        return joined_df.filter(might_match).drop(
            _FINGERPRINT, _BLOCK, _BITS
        ), joined_df.filter(~might_match).drop(_FINGERPRINT, _BLOCK, _BITS)

    def _place(self) -> tuple[Column, Column, Column]:
        """Return a fingerprint's block index, its word index in that block, and the mask of its three bits."""
        hash_sql = f"xxhash64({_FINGERPRINT})"
        block = _section(col(_FINGERPRINT)) * self._blocks + expr(
            f"pmod(shiftright({hash_sql}, 24), {self._blocks})"
        )
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        return (
            block,
            expr(f"int(pmod(shiftright({hash_sql}, 18), {_WORDS_PER_BLOCK}))"),
            expr(bitmask_sql),
        )


class SharedKeys(KeyFilter):
    """The filter returned by ``shared_keys``. Also tracks its ``sections`` and the number of candidate row ``pairs``."""

    def __init__(
        self,
        rows: DataFrame,
        fingerprint: Column,
        keys: int,
        sections: Collection[int],
        pairs: int,
    ):
        super().__init__(rows, fingerprint, keys, len(sections))
        self.pairs = pairs
        self._sections = set(sections)

    def may_lie_in(self, section: int) -> bool:
        """Return whether ``section`` might contain matching rows. False guarantees that it has none."""
        return section % (1 << _SECTION_BITS) in self._sections


def shared_keys(left: DataFrame, right: DataFrame, fingerprint: Column) -> SharedKeys:
    """Build a filter for rows whose key appears on both sides, in any section. Only fingerprints are shuffled."""
    left_fp, right_fp = col("one"), col("other")
    same_key = shiftright(left_fp, _SECTION_BITS) == shiftright(right_fp, _SECTION_BITS)
    pairs = left.select(fingerprint.alias("one")).join(
        right.select(fingerprint.alias("other")), same_key
    )
    pair_fingerprints = when(left_fp == right_fp, array(left_fp)).otherwise(
        array(left_fp, right_fp)
    )
    shared_df, metrics = materialize_with_metrics(
        pairs.select(posexplode(pair_fingerprints).alias("side", _FINGERPRINT)),
        "shared-keys",
        keys=count("*"),
        sections=collect_set(_section(col(_FINGERPRINT))),
        pairs=count_if(col("side") == 0),
    )
    return SharedKeys(shared_df, col(_FINGERPRINT), **metrics)


def repeated_keys(rows: DataFrame, fingerprint: Column) -> KeyFilter:
    """Build a filter for duplicate fingerprints. Only fingerprints are shuffled, once per task even for hot keys."""
    duplicates_df = (
        rows.groupBy(fingerprint.alias(_FINGERPRINT)).count().filter(col("count") > 1)
    )
    # Empty blocks are not stored, so the maximum filter size also suits small inputs and avoids counting keys first.
    return KeyFilter(
        duplicates_df, col(_FINGERPRINT), keys=_MAX_BLOCKS * _KEYS_PER_BLOCK, sections=1
    )


def _section(number: Column) -> Column:
    return number.bitwiseAND((1 << _SECTION_BITS) - 1)
