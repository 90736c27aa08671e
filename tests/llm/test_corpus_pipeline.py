"""Test the pipeline end to end on synthetic data, and every query on empty tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.storage.scratch import stage
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.rows import values

QUERIES = (
    queries.document_licenses,
    queries.document_languages,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.quality_scores,
    corpus_pipeline.run,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    original = generate_text(1, 200)
    shared_passage = generate_text(2, 60)
    benchmark_text = generate_text(3, 20)
    texts = [
        f"Home | News | Sport\n{original}",
        f"{original} Edited.",
        f"{generate_text(4, 100)} {shared_passage}",
        f"{generate_text(5, 100)} {shared_passage}",
        shared_passage,
        f"{generate_text(6, 100)} {benchmark_text}",
        generate_text(7, 5000),
        generate_text(8, 50).replace(" ", "!! "),
        *EDGE_CASE_TEXTS,
    ]
    corpus_dir = write_corpus(
        tmp_path, texts, benchmark=[{"item_id": 1, "text": benchmark_text}]
    )
    docs_df = with_conflicting_columns(queries.read_corpus(spark, corpus_dir))
    docs_df, input_columns, stage_outputs = docs_df.union(docs_df), docs_df.columns, []
    for name, transform in corpus_pipeline.STAGES:
        docs_df = stage(transform(spark, docs_df, corpus_dir), name)
        stage_outputs.append(docs_df)

    *filtered_dfs, packed_df = stage_outputs
    assert all(df.columns == input_columns for df in filtered_dfs)
    ids_by_stage = [
        [doc_id for (doc_id,) in values(df, "doc_id")] for df in filtered_dfs
    ]
    assert ids_by_stage == [
        sorted([*range(7)] * 2),
        [0, 2, 3, 4, 5, 6],
        [0, 2, 3, 5, 6],
        [0, 2, 3, 6],
    ]
    expected_texts = [original, texts[2], generate_text(5, 100) + " ", texts[6]]
    expected = [
        (doc_id, text, len(text), "extra")
        for doc_id, text in zip(ids_by_stage[-1], expected_texts)
    ]
    assert values(filtered_dfs[-1], "doc_id", "text", "n_chars", "n_words") == expected
    assert values(packed_df.filter("piece = 0"), "doc_id") == values(
        filtered_dfs[-1], "doc_id"
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).isEmpty()


def test_unlabelled_corpus_gets_default_predictions(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, ["Some words.", None])
    assert (
        values(queries.document_languages(spark, corpus_dir), "lang_pred")
        == [("und",)] * 2
    )
    assert values(queries.quality_scores(spark, corpus_dir), "score") == [(0.5,)] * 2
    assert values(queries.toxicity_scores(spark, corpus_dir), "predicted") == [(0,)] * 2
