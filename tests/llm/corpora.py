"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession

from bibliomart.operators.frames import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34",
    "é",
    "\u00a0\u2003",
    "\x00\x00 \x00",
    "𝔘𝔫𝔦 漢字 🙂",
    " padded\r\n",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "tur", "é", "sen", "pa", "ri"),
) -> str:
    """Generate ``num_words`` synthetic words. Texts from different seeds share at most a few consecutive words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a multi-partition DataFrame of ``doc_id`` and ``text``. IDs default to a sequence starting at 0."""
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return create_literal_df(spark, rows, "doc_id long, text string").repartition(3)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def run_duckdb_query(sql: str, docs: DataFrame) -> tuple[list[str], list[tuple]]:
    """Run a query with ``docs`` registered as ``documents`` and return the column names and sorted rows."""
    result = duckdb.connect().register("documents", docs.toArrow()).sql(sql)
    return result.columns, sorted(result.fetchall())
