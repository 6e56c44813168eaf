"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "é🌱\x00 \xa0x y \x1cz",
    " lead and trail \n",
]

_SYLLABLES = ["ta", "ri", "mon", "es", "ké", "lu", "an", "or"]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random insertions, deletions and substitutions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return words


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame from ``(doc_id, text)`` tuples."""
    return create_df(spark, "doc_id bigint, text string", rows).repartition(3)


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in column_names))


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def is_jvm_only_without_shuffle(df: DataFrame) -> bool:
    return not re.search(
        "Python|Pandas|Arrow|Exchange",
        df._jdf.queryExecution().executedPlan().toString(),
    )
