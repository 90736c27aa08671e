"""Test CRF computations against brute force, and predictions on held-out and multilingual text."""

from __future__ import annotations

from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import crf, queries
from tallyhouse.llm.language import fit_language_model, identify_languages
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import create_df, values

GREEK_TRANSLATION_TABLE = str.maketrans("abcdefghijklmnop", "αβγδεζηθικλμνξοπ")


def enumerate_label_sequences(potentials, transitions):
    """Return all possible label sequences for one chain, and their probabilities."""
    paths = np.array(list(product(range(len(transitions)), repeat=len(potentials))))
    weights = potentials[np.arange(len(potentials)), paths].prod(axis=1, dtype=float)
    weights *= np.exp(transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1))
    return paths, weights / weights.sum()


def test_forward_backward_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 3, 3, 4, 10, 13])
    potentials = rng.random((13, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = crf.marginals(*crf.forward_backward(potentials, offsets, transitions))
    for start, end in set(zip(offsets, offsets[1:])) - {(3, 3)}:
        paths, probs = enumerate_label_sequences(potentials[start:end], transitions)
        np.testing.assert_allclose(
            marginals[start:end], np.tensordot(probs, np.eye(3)[paths], 1)
        )


def test_log_likelihood_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    vocabulary = pa.array(["é", "the", "longer"])
    parameters = rng.normal(size=(2, crf.FEATURES)) / 5, rng.normal(size=(2, 2))
    model = crf.LanguageModel(("x", "y"), vocabulary[1:2], np.array([7]), *parameters)
    token_ids = np.array([[0, 1, 2, 1]])
    labels = np.array([[0, 0, 1, 1]])

    def log_likelihood(model):
        potentials = model.potentials(*model.features(vocabulary))[token_ids[0]]
        paths, probs = enumerate_label_sequences(potentials, model.transitions)
        return np.log(probs[(paths == labels).all(axis=1)].item())

    gradients = crf.gradients(model, vocabulary, token_ids, labels)
    for name, param, gradient in zip(("weights", "transitions"), parameters, gradients):
        step = rng.normal(size=param.shape) / 1000
        ll_plus, ll_minus = (
            log_likelihood(replace(model, **{name: param + sign * step}))
            for sign in (1, -1)
        )
        assert (ll_plus - ll_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-2
        )


def test_identifies_languages_in_mixed_edge_case_and_long_texts(spark):
    examples = [
        (1, generate_text(1, 300), "latin"),
        (2, generate_text(2, 300).translate(GREEK_TRANSLATION_TABLE), "greek"),
    ]
    examples += [examples[0], (3, None, "none"), (4, "123", "digits"), (5, "abc", None)]
    train_df = create_df(spark, "doc_id long, text string, lang string", *examples)
    model = fit_language_model(with_conflicting_columns(train_df))
    assert model.languages == ("greek", "latin")

    mixed_text = f"{generate_text(3, 10)} {generate_text(4, 30).translate(GREEK_TRANSLATION_TABLE)} {generate_text(5, 10)}"
    long_text = f"{generate_text(6, 20_000)} {generate_text(7, 30_000).translate(GREEK_TRANSLATION_TABLE)}"
    rows = [
        (None, mixed_text),
        (None, mixed_text),
        (0, long_text),
        *enumerate(EDGE_CASE_TEXTS, start=1),
    ]
    mixed_row, duplicate_row, long_row, *edge_case_rows = values(
        identify_languages(create_corpus_df(spark, rows), model)
    )
    spans = [tuple(span.values()) for span in mixed_row[3]]
    assert mixed_row == duplicate_row and spans == [
        ("latin", 0, 10),
        ("greek", 10, 40),
        ("latin", 40, 50),
    ]
    assert long_row[1:3] == ("greek", pytest.approx(0.6, abs=0.01))
    assert [row[1:] == ("und", 0, []) for row in edge_case_rows] == [True] * 3 + [
        False
    ] * 3 + [True]


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    docs_df = queries.read_corpus(spark, medium_dir)
    held_out_df = queries.document_languages(spark, medium_dir).where("held_out")
    results = held_out_df.join(docs_df, "doc_id").toPandas()
    assert (results.lang == results.lang_pred).mean() >= 0.98 and results.score.between(
        0, 1
    ).all()
