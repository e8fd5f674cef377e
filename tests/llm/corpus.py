"""Test data and helpers for the corpus operators. All texts here are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "ÉTÉ été İstanbul straße 東京 😀😀 a\u00a0b c\u2028d \x00 \x1c e\x85f",
    "it's   they'LL 12345 ... \n\n\n x\u00a0  y \u3000 \u00a0z\t\tend  ",
    "<|endoftext|> </s> #1 *a* $2 50% a&b x|y",
    "same line\nsame line\n\n\n same line\nsame line\r\nsame line",
    "a b c d e " * 4,
    "a b c d e " * 4,
    "a" * 3001,
]

# Extra input columns whose names collide with the operators' internal or output columns.
CLASHING_COLUMNS = (
    "count",
    "id",
    "ids",
    "row",
    "score",
    "kept",
    "words",
    "fingerprint",
    "length",
    "_slice",
    "a.b",
)


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ra to vi"
) -> str:
    """Generate sentences of synthetic words, where shorter words repeat more often."""
    syllable_pool, sentences = syllables.split(), []
    while num_words > 0:
        length = min(rng.randint(4, 12), num_words)
        sentence = " ".join(
            "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
            for _ in range(length)
        )
        sentences.append(sentence.capitalize() + ".")
        num_words -= length
    return " ".join(sentences)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a sample table."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_duckdb_query(sql: str, **tables: pa.Table) -> list[tuple]:
    """Run a DuckDB query against the named Arrow tables and return its rows."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).fetchall()
