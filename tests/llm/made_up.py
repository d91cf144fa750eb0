"""Synthetic texts for tests. The edge cases are intentionally malformed."""

import random
import re

import duckdb
import pyarrow as pa

_SYLLABLES = "ba be bi bo ka ke ki ko la le li lo ma me mi mo ra re ri ro sa se si so ta te ti to".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  leading and trailing  \n",
    "no\xa0break\u2003spaces\x1f are\x85 not separators",
    "ÉCOLE École İstanbul ß 😀 漢字 e\u0301",
    "nul\x00inside a word",
    "12 34 -- 56 !!",
    "x" * 70_000,
    "again " * 3000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: object, num_words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate random words from a vocabulary large enough that texts with different seeds share no passage."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def run_documents_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        return connection.sql(statement).to_arrow_table()
