"""Tests for the quality classifier: components against direct computation, and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.quality_model import (
    STATISTICS,
    FourierFeatures,
    document_statistics,
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
)
from tests.llm.texts import EDGE_CASE_TEXTS, create_corpus_df, generate_text
from tests.rows import create_df, values


def test_document_statistics_match_hand_computed_values(spark):
    rows = [(1, "go go go go | NOW!\nRoom 101."), (2, None)]
    text_stats, null_stats = (
        document_statistics(create_corpus_df(spark, rows)).orderBy("doc_id").collect()
    )
    expected_counts = {
        "doubled_words": 3,
        "top_word": 3,
        "repeated_triples": 1,
        "capital_words": 1,
    }
    expected_counts |= {
        "letterless_words": 2,
        "symbol_words": 1,
        "short_words": 5,
        "sentence_ends": 1,
    }
    assert {name: 8 * text_stats[name] for name in expected_counts} == expected_counts
    assert set(null_stats[1:]) == {0}


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, len(STATISTICS)))
    features = FourierFeatures.draw(np.ones(len(STATISTICS)), 20_000, bandwidth=4)
    feature_matrix = features.of(pa.record_batch(list(points.T), names=STATISTICS))[
        :, :-1
    ]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        feature_matrix @ feature_matrix.T, np.exp(-squared_distances / 32), atol=0.03
    )


def test_isotonic_curve_pools_adjacent_violators():
    scores, probabilities = fit_isotonic_curve(
        [(3, 2, 2), (0, 4, 0), (1, 1, 1), (2, 3, 1)]
    )
    assert (list(scores), list(probabilities)) == ([0, 1, 2, 3], [0, 0.5, 0.5, 1])


def test_model_solves_ridge_normal_equations_and_scores_edge_cases(spark):
    texts = [
        generate_text(i, 30 + i).replace(" ", " " if i % 3 else "### ")
        for i in range(60)
    ]
    rows = [
        *enumerate(texts),
        *[(None, text) for text in (*EDGE_CASE_TEXTS, "word " * 1_000_000)],
    ]
    stats_df = document_statistics(create_corpus_df(spark, rows))
    label_rows = [(i, int(i % 3 > 0)) for i in range(50)]
    labels_df = create_df(
        spark,
        "doc_id long, label int",
        *label_rows,
        label_rows[0],
        (None, 1),
        (50, None),
    )
    model = fit_quality_model(stats_df, labels_df, n_features=32, ridge=0.5)

    design_matrix = model.features.of(
        stats_df.where("doc_id < 50").toArrow().sort_by("doc_id")
    )
    residuals = np.array(label_rows)[:, 1] - design_matrix @ model.weights
    assert design_matrix.T @ residuals == pytest.approx(0.5 * model.weights, abs=1e-8)
    scores = values(score_quality(stats_df, model))
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert [score >= 0.3 for _, score in scores[-10:]] == [
        i % 3 > 0 for i in range(50, 60)
    ]


def test_held_out_accuracy_meets_threshold(spark, medium_dir):
    labels_df = queries.read_corpus(spark, medium_dir, "labels")
    scores_df = queries.quality_scores(spark, medium_dir).where("held_out")
    predictions_pdf = scores_df.join(labels_df, "doc_id").toPandas()
    assert (predictions_pdf.predicted == predictions_pdf.quality).mean() >= 0.96
