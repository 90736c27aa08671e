"""Queries over a snapshot with ``documents``, ``labels``, ``benchmark`` and ``pages`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import flag_contaminated
from tallyhouse.llm.language import fit_language_model, identify_languages
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.line_rules import WORD, apply_line_rules
from tallyhouse.llm.minhash import MinHash
from tallyhouse.llm.near_duplicates import group_near_duplicates
from tallyhouse.llm.packing import SEQUENCE_TOKENS, pack_pieces
from tallyhouse.llm.quality_model import (
    document_statistics,
    fit_quality_model,
    score_quality,
)
from tallyhouse.llm.repeated_passages import remove_repeated_passages
from tallyhouse.llm.tokens import tokenize_pieces, get_tokenizer_path
from tallyhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tallyhouse.llm.url_rules import apply_url_rules
from tallyhouse.snapshot import input_path
from tallyhouse.storage.scratch import stage

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

# Minimum scores for classifying a document as toxic and as good, respectively.
TOXIC_FROM, GOOD_FROM = 0.7, 0.3

URL_RULES = """
    VALUES ('allow', 'com', '/'),
           ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'),
           ('block', 'net', '/fr/') AS rules(verdict, host, path)
"""


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read one table from a corpus snapshot."""
    return spark.read.parquet(input_path(data_dir, table))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document."""
    return scan_licenses(read_corpus(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one of four folds ``held_out`` from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    n_spans = F.size("spans").alias("n_spans")
    return predictions.select("doc_id", held_out, "lang_pred", "score", n_spans)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with one of three label folds ``held_out`` from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = fit_toxicity_model(
        docs, _read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out, "score", _predicted_label(TOXIC_FROM)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page. Pages that match no rule are allowed."""
    return apply_url_rules(
        read_corpus(spark, data_dir, "pages"), spark.sql(URL_RULES)
    ).drop("url")


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Return each piece's position in the packed sequences, with a checksum of its token ids."""
    pieces = tokenize_pieces(
        docs, get_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``sequence_layout`` of all documents."""
    return sequence_layout(read_corpus(spark, data_dir))


def repeated_passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as duplicates, and hash the remaining words."""
    remaining_words = F.concat_ws(" ", F.regexp_extract_all("text", F.lit(WORD), 0))
    deduplicated = remove_repeated_passages(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_words, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with one of five label folds ``held_out`` from training."""
    statistics = stage(document_statistics(read_corpus(spark, data_dir)), "statistics")
    held_out = _in_fold(0, of=5)
    model = fit_quality_model(
        statistics, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    scored = score_quality(statistics, model)
    return scored.select("doc_id", held_out, "score", _predicted_label(GOOD_FROM))


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the line rules, with the underlying metrics."""
    results = apply_line_rules(read_corpus(spark, data_dir))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    cleaning_columns = ["reason", "n_removed_lines", "lost_chars"]
    return results.select(
        "doc_id", *metric_columns, "base_failed", "kept", *cleaning_columns
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the matching items."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return flag_contaminated(read_corpus(spark, data_dir), benchmark)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return group_near_duplicates(read_corpus(spark, data_dir), MinHash(shingle_words=4))


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold).alias(
        "held_out"
    )


def _read_labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    return read_corpus(spark, data_dir, "labels").select(
        "doc_id", F.col(label_column).alias("label")
    )


def _predicted_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")
