"""Shared Spark utilities for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.ragged import run_offsets
from tallyhouse.storage.scratch import stage

# Bounds task memory: each chunk holds at most this much text plus one document.
CHUNK_BYTES = 4 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes converted to replacement characters."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def select_doc_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, so other columns are pruned and can't clash with outputs."""
    return docs.select(F.col("doc_id").cast("long"), valid_utf8_text())


def quote_column_names(names: Iterable[str]) -> list[str]:
    """Backtick-quote column names so that Spark treats special characters literally."""
    return ["`" + name.replace("`", "``") + "`" for name in names]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is deterministic across retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def map_text_chunks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, object]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to chunks bounded by ``text`` size. Its output must match ``schema_ddl``."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_bytes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            chunk_offsets = run_offsets(np.cumsum(text_bytes) // CHUNK_BYTES)
            for start, end in zip(chunk_offsets, chunk_offsets[1:]):
                yield pa.RecordBatch.from_pydict(func(batch[start:end]), arrow_schema)

    return rows.mapInArrow(process_batches, schema)


def stage_and_clean_shuffle(rows: DataFrame, purpose: str) -> DataFrame:
    """Stage the DataFrame and have Spark delete its shuffle files immediately afterwards."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(rows, purpose)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def select_binary_labels(labels: DataFrame) -> DataFrame:
    """Return distinct ``(doc_id, label)`` pairs with a non-null id and a label of 0 or 1."""
    valid_labels = labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    return valid_labels.select(
        F.col("doc_id").cast("long"), F.col("label").cast("int")
    ).distinct()


def sample_per_label(labelled_docs: DataFrame, max_per_label: int) -> DataFrame:
    """Take a hash-based stratified sample of up to ``max_per_label`` document ids per ``label``.

    Each row has its zero-based ``rank`` within the label, the label's sample size ``taken`` and a
    sampling ``weight`` (the number of documents it represents). Rows are prefiltered by hash so
    that no single task has to process a whole label.
    """
    doc_labels = labelled_docs.select("doc_id", "label").dropna().distinct()
    label_totals = doc_labels.groupBy("label").agg(F.count("*").alias("total"))
    sample_key = uniform("doc_id")
    label_window = Window.partitionBy("label")
    return stage(
        doc_labels.join(stage(label_totals, "label-totals"), "label")
        .where(sample_key * F.col("total") < 2 * max_per_label + 20)
        .withColumn(
            "rank", F.row_number().over(label_window.orderBy(sample_key, "doc_id")) - 1
        )
        .where(F.col("rank") < max_per_label)
        .withColumn("taken", F.count("*").over(label_window))
        .select("doc_id", "label", "rank", "taken", F.expr("total / taken AS weight")),
        "label-sample",
    )
