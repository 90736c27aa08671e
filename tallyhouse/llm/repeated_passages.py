"""Remove passages that already appear in an earlier document.

Each fixed-size sliding window of words gets a Rabin-Karp hash. Spark shuffles the hashes into
buckets to co-locate equal values and find the first document containing each. The window is removed
from all other documents, and each document's duplicate windows are merged into maximal intervals.

Hashes are shuffled as arrays, one per chunk and bucket, at about ten bytes per window. A second
hash selects the bucket, and the bucket count scales with the corpus. A false match requires a
collision on both the 64-bit hash and the bucket: about once in 10**13 windows at any corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    map_text_chunks,
    quote_column_names,
    stage_and_clean_shuffle,
    select_doc_text,
    valid_utf8_text,
)
from tallyhouse.llm.ragged import (
    flatten_list_array,
    reduce_lists,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from tallyhouse.llm.words import (
    TokenizedTexts,
    deduplicate_hashes_per_text,
    rolling_hashes,
    splitmix64_mix,
    split_words,
)

WINDOW_WORDS = 50

# Target bytes of input text per bucket, or about one million windows.
BUCKET_TEXT_BYTES = 8 << 20

# A bucket's hashes are deduplicated whenever this many bytes are buffered, so a window that appears
# in many chunks uses no more memory than any other.
_PILE_BYTES = 32 << 20

_BUCKET_SCHEMA = "bucket int, lost boolean, hashes array<long>, doc_ids array<long>"
_ADDED_COLUMNS = ("n_words", "n_removed", "removed")


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove from ``text`` each word window also found in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the
    original input, and repeats within one document are kept. Whitespace around a removed passage is
    preserved.

    Returns every input row with its other columns, plus ``n_words`` (before removal), ``n_removed``
    and ``removed``, the half-open intervals of word positions; these replace input columns of the
    same names. Null, empty and short texts are returned unchanged, and there is no length limit.
    Rows that share an id are not deduplicated against each other. Rows with a null id are left
    unchanged and do not affect other rows.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    docs = docs.drop(*_ADDED_COLUMNS)
    passthrough = F.expr("struct(* EXCEPT (text)) AS rest")
    input_df = docs.select(F.col("doc_id").cast("long"), valid_utf8_text(), passthrough)
    schema = (
        f"{input_df.select('rest').schema.toDDL().removesuffix(' NOT NULL')}, text string, "
        "n_words long, n_removed long, removed array<struct<start: long, end: long>>"
    )
    flagged = input_df.join(
        _find_duplicate_windows(docs, window_words), "doc_id", "left"
    )
    deduplicated = map_text_chunks(
        flagged, partial(_remove_duplicate_windows, width=window_words), schema
    )
    return deduplicated.select("rest.*", "text", *_ADDED_COLUMNS).select(
        *quote_column_names(docs.columns), *_ADDED_COLUMNS
    )


def _find_duplicate_windows(docs: DataFrame, width: int) -> DataFrame:
    """Return, per affected document, the hashes of windows also found in an earlier document."""
    # A window's destination depends on its chunk, so sort to make chunks stable on task retry.
    texts = select_doc_text(docs).dropna().sortWithinPartitions("doc_id", "text")
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    buckets = n_partitions * math.ceil(text_bytes / BUCKET_TEXT_BYTES / n_partitions)
    bucketed = map_text_chunks(
        texts, partial(_partition_windows, width=width, buckets=buckets), _BUCKET_SCHEMA
    )

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_bucket_duplicates(batches, buckets)

    def shuffle_by_bucket(df: DataFrame) -> GroupedData:
        return df.repartitionById(n_partitions, "bucket").groupBy("bucket")

    duplicates = shuffle_by_bucket(bucketed).applyInArrow(
        find_duplicates, _BUCKET_SCHEMA
    )
    duplicates_by_doc = shuffle_by_bucket(duplicates).applyInArrow(
        _group_windows_by_document, "doc_id long, lost array<long>"
    )
    return stage_and_clean_shuffle(duplicates_by_doc, "lost-windows")


def _find_first_occurrences(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask selecting each distinct hash once, and each window's minimum document id."""
    order = np.argsort(hashes)
    runs = run_offsets(hashes[order])
    distinct_mask = np.zeros(len(hashes), bool)
    min_doc_ids = np.empty_like(doc_ids)
    distinct_mask[order[runs[:-1]]] = True
    min_doc_ids[order] = np.repeat(
        reduce_lists(np.minimum, doc_ids[order], runs), np.diff(runs)
    )
    return distinct_mask, min_doc_ids


def _group_by_bucket(
    bucket_ids: np.ndarray, lost: bool, hashes: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    """Group the windows into one row per non-empty bucket."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    runs = run_offsets(bucket_ids[order])
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[runs[:-1]]].astype(np.int32),
            "lost": np.full(len(runs) - 1, lost),
            "hashes": to_list_array(hashes[order], runs),
            "doc_ids": to_list_array(ids[order], runs),
        }
    )


def _bucket_duplicates_by_document(
    hashes: np.ndarray, doc_ids: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Bucket duplicate windows by document id to avoid skew from very common passages."""
    return _group_by_bucket(
        splitmix64_mix(doc_ids.view(np.uint64)) % buckets, True, hashes, doc_ids
    )


def _partition_windows(chunk: pa.RecordBatch, width: int, buckets: int) -> dict:
    """Flag duplicates within the chunk, and bucket each distinct window with its minimum id."""
    words = split_words(chunk["text"])
    word_hashes, (starts, offsets) = words.hashes(), words.windows(width)
    hashes = rolling_hashes(word_hashes, starts, starts + width).view(np.int64)
    bucket_ids = (
        rolling_hashes(word_hashes, starts, starts + width, variant=1) % buckets
    )
    doc_ids = np.repeat(chunk["doc_id"].to_numpy(), np.diff(offsets))
    distinct_mask, min_doc_ids = _find_first_occurrences(hashes, doc_ids)
    is_duplicate = doc_ids > min_doc_ids
    unresolved = _group_by_bucket(
        bucket_ids[distinct_mask],
        False,
        hashes[distinct_mask],
        min_doc_ids[distinct_mask],
    )
    bucketed = pa.concat_batches(
        [
            unresolved,
            _bucket_duplicates_by_document(
                hashes[is_duplicate], doc_ids[is_duplicate], buckets
            ),
        ]
    )
    return dict(zip(bucketed.column_names, bucketed.columns))


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= _PILE_BYTES:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _find_bucket_duplicates(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield the windows in one bucket that also appear in a document with a smaller id."""
    hashes = doc_ids = np.zeros(0, np.int64)
    for batch in _coalesce_batches(batches):
        new_hashes, offsets = flatten_list_array(batch["hashes"])
        already_flagged = batch["lost"].to_numpy(zero_copy_only=False)[
            parent_indices(offsets)
        ]
        already_flagged = np.concatenate([np.zeros(len(hashes), bool), already_flagged])
        hashes = np.concatenate([hashes, new_hashes])
        doc_ids = np.concatenate([doc_ids, batch["doc_ids"].flatten()])
        distinct_mask, min_doc_ids = _find_first_occurrences(hashes, doc_ids)

        duplicate_indices = np.flatnonzero(already_flagged | (doc_ids > min_doc_ids))
        duplicate_indices = duplicate_indices[np.argsort(doc_ids[duplicate_indices])]
        yield _bucket_duplicates_by_document(
            hashes[duplicate_indices], doc_ids[duplicate_indices], buckets
        )
        hashes = hashes[distinct_mask]
        doc_ids = min_doc_ids[distinct_mask]


def _group_windows_by_document(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per document in a bucket, with its duplicate window hashes as a sorted set."""
    hashes = doc_ids = unique_doc_ids = np.zeros(0, np.int64)
    for batch in _coalesce_batches(batches):
        hashes = np.concatenate([hashes, batch["hashes"].flatten()])
        doc_ids = np.concatenate([doc_ids, batch["doc_ids"].flatten()])
        order = np.argsort(doc_ids)
        runs = run_offsets(doc_ids[order])
        unique_doc_ids = doc_ids[order[runs[:-1]]]
        hashes, offsets = deduplicate_hashes_per_text(hashes[order], runs)
        doc_ids = unique_doc_ids[parent_indices(offsets)]
    yield pa.record_batch(
        {"doc_id": unique_doc_ids, "lost": to_list_array(hashes, run_offsets(doc_ids))}
    )


def _find_removal_intervals(
    words: TokenizedTexts, lost: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge duplicate windows into maximal word intervals; return starts and exclusive ends."""
    starts, offsets = words.windows(width)
    hashes = rolling_hashes(words.hashes(), starts, starts + width).view(np.int64)
    duplicate_hashes, duplicate_offsets = flatten_list_array(lost)
    is_duplicate = np.zeros(len(hashes), bool)
    for text_index in np.flatnonzero(np.diff(duplicate_offsets)):
        text_slice = slice(offsets[text_index], offsets[text_index + 1])
        text_duplicates = duplicate_hashes[
            duplicate_offsets[text_index] : duplicate_offsets[text_index + 1]
        ]
        is_duplicate[text_slice] = (
            text_duplicates.take(
                np.searchsorted(text_duplicates, hashes[text_slice]), mode="clip"
            )
            == hashes[text_slice]
        )
    starts = starts[is_duplicate]
    text_indices = parent_indices(offsets)[is_duplicate]
    runs = run_offsets(text_indices, np.cumsum(np.diff(starts, prepend=0) > width))
    return starts[runs[:-1]], starts[runs[1:] - 1] + width


def _remove_duplicate_windows(chunk: pa.RecordBatch, width: int) -> dict:
    words = split_words(chunk["text"])
    starts, ends = _find_removal_intervals(words, chunk["lost"], width)
    offsets = np.searchsorted(starts, words.offsets)
    text_starts = words.offsets[parent_indices(offsets)]

    removed_bytes = words.ends[ends - 1] - words.starts[starts]
    data = np.delete(words.data, concat_ranges(words.starts[starts], removed_bytes))
    byte_offsets = words.bounds - lengths_to_offsets(removed_bytes)[offsets]
    cleaned_texts = pa.LargeStringArray.from_buffers(
        len(chunk), pa.py_buffer(byte_offsets), pa.py_buffer(data)
    )
    return {
        "rest": chunk["rest"],
        "text": pc.if_else(chunk["text"].is_valid(), cleaned_texts, None),
        "n_words": words.counts,
        "n_removed": reduce_lists(np.add, ends - starts, offsets),
        "removed": to_list_array(
            {"start": starts - text_starts, "end": ends - text_starts}, offsets
        ),
    }
