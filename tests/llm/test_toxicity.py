"""Tests for the abuse grammar and toxicity model. All insults and threats are synthetic test data."""

from __future__ import annotations

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.abuse_grammar import BREAK, CompiledTransducer
from tallyhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.texts import EDGE_CASE_TEXTS, create_corpus_df, generate_text
from tests.rows import create_df, values

CLAUSE_WEIGHTS = {
    "What an idiot.": [1],
    "You are an IDIOT!": [2],
    "You total idiot": [3],
    "An idiot wrote it. You are fine.": [1],
    "You aren’t an idiot.": [0.1],
    "It is not so. Idiot.": [1],
    "I will kill you.": [4],
    "Kill yourself": [2],
    "I will never hurt you.": [0.2],
    "You should kill the process.": [],
    "She said you are an idiot.": [0.2],
    "The note read “Moron. Loser.” What a clown.": [0.1, 0.1, 1],
    'A stray " mark\nidiot': [1],
}


def test_clause_weight_depends_on_context(spark):
    scored_rows = values(
        score_toxicity(create_corpus_df(spark, list(enumerate(CLAUSE_WEIGHTS))))
    )
    for (text, weights), (_, score, clauses) in zip(
        CLAUSE_WEIGHTS.items(), scored_rows
    ):
        assert [clause["weight"] for clause in clauses] == pytest.approx(weights), text
        assert (score >= 0.7) == (sum(weights) >= 1), text
    assert scored_rows[3][2] == [{"text": "an idiot wrote it", "weight": 1}]


def test_line_break_resets_every_state():
    assert {transitions[BREAK] for transitions in CompiledTransducer().moves} == {0}


def test_edge_cases_get_baseline_score_and_long_text_is_not_truncated(spark):
    rows = [
        *[(None, text) for text in EDGE_CASE_TEXTS * 2],
        (1, "word " * 1_000_000 + ". You idiot"),
    ]
    *edge_case_rows, long_text_row = values(
        score_toxicity(create_corpus_df(spark, rows))
    )
    assert (
        len({score for _, score, _ in edge_case_rows}) == 1
        and 0 <= edge_case_rows[0][1] < long_text_row[1]
    )
    assert long_text_row[2] == [{"text": "you idiot", "weight": 2}]


def test_learned_stem_generalizes_to_unseen_word_forms(spark):
    def make_text(doc_id):
        slurs = " ".join(
            f"zorbl{generate_text(1000 + doc_id + seed_offset, 1)}"
            for seed_offset in (0, 100, 200)
        )
        return generate_text(doc_id, 80) + f" {slurs}" * (doc_id % 8 == 0)

    docs_df = create_corpus_df(
        spark, [(i, make_text(i)) for i in range(100)] + [(100, None)]
    )
    label_rows = [(i, int(i % 8 == 0)) for i in range(70)] + [
        (0, 1),
        (None, 1),
        (71, None),
        (100, 0),
    ]
    model = fit_toxicity_model(
        docs_df, create_df(spark, "doc_id long, label int", *label_rows, (999, 1))
    )
    assert "zorbl-" in model.insults
    toxic_df = score_toxicity(docs_df, model).where("score >= 0.7")
    assert values(toxic_df, "doc_id") == [(i,) for i in range(0, 100, 8)]


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, medium_dir):
    labels_df = queries.read_corpus(spark, medium_dir, "labels")
    scores_df = queries.toxicity_scores(spark, medium_dir).where("held_out")
    positive_rates = (
        scores_df.join(labels_df, "doc_id").toPandas().groupby("toxic").predicted.mean()
    )
    assert positive_rates[0] <= 0.01 and positive_rates[1] >= 0.8
