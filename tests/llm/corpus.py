"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import assert_same_rows
from threatlens.sources.tables import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "rest",
    "count",
    "score",
    "rank",
    "start",
    "end",
    "seed",
    "key",
    "words",
    "lines",
    "tokens",
    "label",
    "draw",
    "passages",
    "text_hash",
    "component_id",
    "features",
    "verdict",
    "times",
    "shard",
    "group",
    "odd.name",
)
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu", "ren", "sha"),
    "bb": ("sch", "ung", "ei", "ber", "zö", "cht"),
    "cc": ("ри", "ко", "ва", "жн", "ст", "ло"),
}


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return create_small_dataframe(spark, rows, StructType.fromDDL(schema)).repartition(
        3
    )


def documents(spark: SparkSession, texts: Mapping | Iterable[tuple]) -> DataFrame:
    return create_df(
        spark,
        texts.items() if isinstance(texts, Mapping) else texts,
        "doc_id long, text string",
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ],
    )


def generate_unique_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random 48-bit words that are effectively unique across calls."""
    return [f"w{rng.getrandbits(48):x}" for _ in range(n_words)]


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words).capitalize() + "."


def assert_matches_sql_on_tables(
    actual_df: DataFrame, sql: str, **tables: DataFrame
) -> None:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table.toArrow())
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())
