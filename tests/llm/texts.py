"""Helpers for building small test corpora. All texts in these tests are synthetic."""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.snapshot import input_path
from tests.comparison import assert_same_rows
from tests.rows import create_df, write_rows

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

# Null, empty, blank, single word, unusual whitespace, non-ASCII scripts, and no letters.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "a\xa0b\x00c d",
    "日本語 🙂 Éa İ",
    "12 ## ́",
)

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score kept n_words reason lost rest others row rank bucket component leak_id text_hash label "
    "length piece offset host rule report key a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random words that are effectively unique to the seed."""
    rng = Random(seed)
    words = ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(num_words)]
    return " ".join(
        word + "." * (i % 9 == 8 or i == num_words - 1) for i, word in enumerate(words)
    )


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to check that operators handle column name collisions."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def create_corpus_df(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a three-partition DataFrame of document IDs and texts, plus conflicting columns."""
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string", *rows).repartition(3)
    )


def write_corpus(
    folder: Path, texts: Sequence[str | None] = (), **tables: Sequence[dict]
) -> str:
    """Write a snapshot with ``texts`` as its documents. Omitted tables are written empty."""
    tables["documents"] = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in enumerate(texts)
    ]
    for name, schema_ddl in TABLE_SCHEMAS.items():
        write_rows(
            folder / f"{name}.parquet",
            tables.get(name, []),
            StructType.fromDDL(schema_ddl),
        )
    return str(folder)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame matches a DuckDB query over a snapshot's documents and pages."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(input_path(data_dir, table)).create_view(table)
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(result_df.select(expected.column_names).toArrow(), expected)
