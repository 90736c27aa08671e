"""Tests for repeated passage removal against a brute-force reference."""

from __future__ import annotations

from random import Random

import pytest

from tallyhouse.llm import frames, queries, repeated_passages, sql
from tallyhouse.llm.repeated_passages import remove_repeated_passages
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    create_corpus_df,
    generate_text,
    words_of,
)
from tests.rows import session_settings, values
from tests.test_lost_executors import losing_shuffle_files


def brute_force_repeated_passages(rows, width):
    def get_windows(text):
        words = words_of(text)
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    for doc_id, text in rows:
        earlier_texts = [
            other
            for other_id, other in rows
            if None not in (other_id, doc_id) and other_id < doc_id
        ]
        seen_windows = {
            window for other in earlier_texts for window in get_windows(other)
        }
        starts = [
            i for i, window in enumerate(get_windows(text)) if window in seen_windows
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        yield doc_id, len(removed), [
            word for i, word in enumerate(words_of(text)) if i not in removed
        ]


@pytest.mark.usefixtures("as_if_large")
def test_random_texts_match_brute_force_across_chunks_and_buckets(spark, monkeypatch):
    monkeypatch.setattr(frames, "CHUNK_BYTES", 100)
    monkeypatch.setattr(repeated_passages, "_PILE_BYTES", 1)
    rng = Random(1)
    texts = [" ".join(rng.choices("abcdeE", k=rng.randrange(30))) for _ in range(90)]
    rows = list(enumerate([*texts, *texts[:1] * 40, *EDGE_CASE_TEXTS], start=-5))
    rows += [rows[3], (rows[4][0], texts[2]), (None, texts[0]), (2**62, texts[1])]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result_rows = remove_repeated_passages(
            create_corpus_df(spark, rows), 4
        ).collect()
    actual = [(row.doc_id, row.n_removed, words_of(row.text)) for row in result_rows]
    assert sorted(actual, key=repr) == sorted(
        brute_force_repeated_passages(rows, 4), key=repr
    )


def test_merges_windows_into_intervals_and_preserves_other_text_and_columns(spark):
    texts = ["a b c d", "x y z", "k\ta b c d x y z\nm  x y z", "q q q q", None]
    result_df = remove_repeated_passages(
        create_corpus_df(spark, list(enumerate(texts, start=1))), 3
    )
    assert values(result_df, "doc_id", "text", "n_words", "removed")[2:] == [
        (3, "k\t\nm  ", 12, [{"start": 1, "end": 8}, {"start": 9, "end": 12}]),
        (4, "q q q q", 4, []),
        (5, None, 0, []),
    ]
    assert (
        set(CONFLICTING_COLUMNS) < set(result_df.columns)
        and result_df.first()["rest"] == "extra"
    )


def test_default_window_removes_fifty_word_passage_at_end_of_long_text(spark):
    passage = words_of(generate_text(1, 50))
    rows = [(1, " ".join(passage)), (2, " ".join(passage[1:]))]
    rows.append((3, "word " * 1_000_000 + " ".join(passage)))
    result_df = remove_repeated_passages(create_corpus_df(spark, rows))
    assert values(result_df, "doc_id", "n_removed") == [(1, 0), (2, 0), (3, 50)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_corpus_df(spark, [])).isEmpty()


def test_query_matches_reference_sql_despite_shuffle_file_loss(spark, small_dir):
    with losing_shuffle_files(spark) as interrupted:
        removals_df = queries.repeated_passage_removals(spark, small_dir)
        assert_matches_sql(removals_df, sql.REPEATED_PASSAGE_REMOVALS, small_dir)
    assert interrupted
