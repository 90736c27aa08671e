"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the snapshot directory. All but
the last preserve their input columns and update ``n_chars`` when the text changes. The first stage
drops null, empty and very short texts, and the second drops duplicate rows. Each stage also handles
such rows when run on its own, as documented by its operator. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.frames import quote_column_names
from tallyhouse.llm.line_rules import apply_line_rules
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.queries import read_corpus, sequence_layout
from tallyhouse.llm.repeated_passages import remove_repeated_passages
from tallyhouse.storage.scratch import new_scratch_path, scratch_scope


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the lines and documents that fail the quality rules."""

    def clean(df: DataFrame) -> DataFrame:
        return (
            apply_line_rules(df).filter("kept").withColumn("text", F.col("clean_text"))
        )

    return _apply_text_operator(docs, clean)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document, dropping documents that lose every word."""

    def deduplicate_passages(df: DataFrame) -> DataFrame:
        return remove_repeated_passages(df).filter(
            "n_removed = 0 OR n_removed < n_words"
        )

    return _apply_text_operator(docs, deduplicate_passages)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the snapshot's benchmark."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each segment a position in a training sequence."""
    return sequence_layout(docs)


STAGES = [
    ("quality_rules", clean_lines),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to a snapshot's documents.

    Each stage's output is written to shared scratch storage, then its temporary tables are deleted.
    """
    docs = read_corpus(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        output_path = new_scratch_path(spark, stage_name)
        with scratch_scope(spark):
            result_df = stage_fn(spark, docs, sf_dir)
            result_df.write.parquet(output_path)
        docs = spark.read.schema(result_df.schema).parquet(output_path)
    return docs


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text operator and update ``n_chars``, preserving the output rows' other columns."""
    passthrough = F.expr("struct(* EXCEPT (text)) AS others")
    rewritten_df = operator(docs.select("doc_id", "text", passthrough)).select(
        "others.*", "text"
    )
    result_df = rewritten_df.withColumn("n_chars", F.length("text").cast("long"))
    return result_df.select(quote_column_names(docs.columns))
