"""Helpers for building test corpora. All words and texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.sources.tables import literal_table

# Names that collide with the operators' intermediate columns, plus some that need quoting.
CLASHING_COLUMNS = [
    "key",
    "doc",
    "label",
    "words",
    "bucket",
    "spans",
    "count",
    "_salt",
    "at",
    "a.b c",
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return literal_table(spark, rows, "doc_id bigint, text string")


def prose(rng: random.Random, word_count: int) -> str:
    return " ".join(
        "".join(rng.choices("aeioulmnrst", k=rng.randint(3, 8)))
        for _ in range(word_count)
    )


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [F.lit(name).alias(name) for name in CLASHING_COLUMNS]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("unhashable")
    )


def assert_clashing_columns_survive(result_df: DataFrame) -> None:
    for row in result_df.collect():
        assert [row[name] for name in CLASHING_COLUMNS] == CLASHING_COLUMNS
        assert row["unhashable"] == {1: 2}


def query_corpus(sql: str, data_dir: str, *table_names: str) -> duckdb.DuckDBPyRelation:
    """Run `sql` in DuckDB against the named tables in `data_dir`."""
    connection = duckdb.connect()
    for name in table_names:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql)
