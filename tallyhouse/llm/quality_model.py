"""Quality scoring from document statistics using kernel ridge regression and isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training is
linear in the number of labelled rows. Each partition accumulates partial normal equations, Spark
sums them, and the driver solves one small system. All labelled rows are used, and no text is
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import select_binary_labels, map_text_chunks, select_doc_text
from tallyhouse.llm.ragged import (
    reduce_lists,
    matrix_to_list_array,
    parent_indices,
    run_offsets,
)
from tallyhouse.llm.words import (
    deduplicate_hashes_per_text,
    rolling_hashes,
    split_words,
)
from tallyhouse.storage.scratch import stage

# Each regex defines a statistic: the fraction of a document's words that match it.
_WORD_PATTERNS = {
    "letterless_words": r"^\PL+$",
    "numeric_words": r"\pN",
    "symbol_words": r"[#*$%&|<>{}=_~^\\]",
    "exclaiming_words": r"[!?]$",
    "sentence_ends": r"[.。]$",
}

STATISTICS = (
    "log_words",
    "log_line_words",
    "log_word_length",
    "short_words",
    "capital_words",
    "doubled_words",
    "top_word",
    "variety",
    "repeated_triples",
    *_WORD_PATTERNS,
)

# Bin width and clipping range of the raw score histogram used for calibration.
_SCORE_STEP, _SCORE_LIMITS = 0.002, (-0.5, 1.5)


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and full-text ``STATISTICS`` per row; all are 0 if there are no words."""
    schema = ", ".join(["doc_id long", *(f"{name} double" for name in STATISTICS)])
    return map_text_chunks(select_doc_text(docs), _compute_chunk_statistics, schema)


def _compute_chunk_statistics(chunk: pa.RecordBatch) -> dict:
    words = split_words(chunk["text"])
    text_indices = parent_indices(words.offsets)
    word_counts = np.maximum(words.counts, 1)

    def mean_per_text(vocabulary_values: pa.Array) -> np.ndarray:
        values = vocabulary_values.to_numpy(zero_copy_only=False)
        return reduce_lists(np.add, values[words.codes], words.offsets) / word_counts

    keys = text_indices << 32 | words.codes
    word_runs = run_offsets(np.sort(keys))
    distinct_offsets = np.searchsorted(word_runs, words.offsets)
    run_counts = np.diff(np.searchsorted(run_offsets(keys), words.offsets))
    starts, offsets = words.windows(3)
    trigram_hashes = rolling_hashes(words.codes.astype(np.uint64), starts, starts + 3)
    line_counts = pc.count_substring(chunk["text"], "\n").fill_null(0).to_numpy() + 1
    word_lengths = pc.utf8_length(words.vocabulary)
    return {
        "doc_id": chunk["doc_id"],
        "log_words": np.log1p(words.counts),
        "log_line_words": np.log1p(words.counts / line_counts),
        "log_word_length": np.log1p(mean_per_text(word_lengths)),
        "short_words": mean_per_text(pc.less_equal(word_lengths, 3)),
        "capital_words": mean_per_text(pc.utf8_is_upper(words.vocabulary)),
        "doubled_words": (words.counts - run_counts) / word_counts,
        "top_word": reduce_lists(np.maximum, np.diff(word_runs) - 1, distinct_offsets)
        / word_counts,
        "variety": np.log1p(np.diff(distinct_offsets)) / np.log1p(word_counts),
        "repeated_triples": np.diff(
            offsets - deduplicate_hashes_per_text(trigram_hashes, offsets)[1]
        )
        / word_counts,
        **{
            name: mean_per_text(pc.match_substring_regex(words.vocabulary, pattern))
            for name, pattern in _WORD_PATTERNS.items()
        },
    }


@dataclass(frozen=True)
class FourierFeatures:
    """Features whose dot product approximates a Gaussian kernel on standardised statistics."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, stddevs: np.ndarray, n_features: int, bandwidth: float
    ) -> FourierFeatures:
        """Sample features with a fixed seed; the kernel ``bandwidth`` is in standard deviations."""
        rng = np.random.default_rng(0)
        frequencies = rng.normal(size=(len(stddevs), n_features)) / (
            bandwidth * stddevs[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def of(self, statistics: pa.RecordBatch) -> np.ndarray:
        """Return the design matrix: one row per document, with a trailing 1 for the intercept."""
        values = np.stack([statistics[name].to_numpy() for name in STATISTICS], axis=1)
        features = np.sqrt(2 / len(self.phases)) * np.cos(
            values @ self.frequencies + self.phases
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and a calibration curve mapping ``raw_scores`` to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
) -> QualityModel:
    """Fit a model of ``label`` (1 = good) on ``document_statistics``, joined on ``doc_id``.

    Labels that are null, not 0 or 1, or have no matching document are ignored. Duplicate labels
    count once, and conflicting labels both count. With no labels, every score is 0.5.
    """
    training_df = stage(
        statistics.join(select_binary_labels(labels), "doc_id"), "labelled-statistics"
    )
    stddevs = training_df.agg(
        *[F.stddev_pop(name).cast("float") for name in STATISTICS]
    ).first()
    # The floor stops a statistic with near-zero training variance from dominating the kernel.
    stddevs = np.array([max(stddev or 0, 0.05) for stddev in stddevs])
    features = FourierFeatures.draw(stddevs, n_features, bandwidth)

    gram, moments = _build_normal_equations(training_df, features)
    # Use eigendecomposition: OpenBLAS's threaded LU can deadlock once the process forks the JVM.
    inverse = np.linalg.pinv(gram + ridge * np.eye(len(gram)), hermitian=True)
    weights = inverse @ moments
    score_bins = _compute_leave_one_out_scores(training_df, features, weights, inverse)
    return QualityModel(features, weights, *fit_isotonic_curve(score_bins))


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row of ``document_statistics``.

    The score is the probability that the document is good. It depends only on the text, so null ids
    and duplicate rows are scored normally. Null and empty texts get the same score.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw_scores = model.features.of(batch) @ model.weights
            scores = np.interp(raw_scores, model.raw_scores, model.probabilities).round(
                6
            )
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], "score": scores}
            )

    return statistics.mapInArrow(score_partition, "doc_id long, score double")


def fit_isotonic_curve(
    score_bins: list[tuple[float, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators in ``(score, rows, positives)`` bins and return the curve's knots."""
    pools = []
    for score, n_rows, n_positive in sorted(score_bins):
        min_score = score
        while pools and pools[-1][3] * n_rows >= n_positive * pools[-1][2]:
            min_score, _, prev_rows, prev_positive = pools.pop()
            n_rows, n_positive = n_rows + prev_rows, n_positive + prev_positive
        pools.append((min_score, score, n_rows, n_positive))
    knots = {
        bound: n_positive / n_rows
        for *bounds, n_rows, n_positive in pools
        for bound in bounds
    } or {0.0: 0.5}
    return np.array(list(knots)), np.array(list(knots.values()))


def _build_normal_equations(
    training_df: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix ``X.T @ X`` and the moment vector ``X.T @ y`` over all rows."""
    n_weights = len(features.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_weights, n_weights + 1))
        for batch in batches:
            design = features.of(batch)
            sums += design.T @ np.column_stack([design, batch["label"]])
        if sums.any():
            yield pa.RecordBatch.from_pydict(
                {"row": np.arange(n_weights), "sums": matrix_to_list_array(sums)}
            )

    sum_exprs = ", ".join(f"sum(sums[{column}])" for column in range(n_weights + 1))
    partial_sums = training_df.mapInArrow(sum_partition, "row long, sums array<double>")
    matrix = np.zeros((n_weights, n_weights + 1))
    for row, sums in (
        partial_sums.groupBy("row").agg(F.expr(f"array({sum_exprs}) AS sums")).collect()
    ):
        matrix[row] = sums
    return matrix[:, :-1], matrix[:, -1]


def _compute_leave_one_out_scores(
    training_df: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple[float, int, int]]:
    """Count the rows and positive labels in each bin of leave-one-out raw scores.

    These scores have a closed form for ridge regression, so calibration needs no holdout set.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design = features.of(batch)
            labels = batch["label"].to_numpy()
            leverage = np.einsum("ij,ij->i", design @ inverse, design)
            raw_scores = (design @ weights - leverage * labels) / (1 - leverage)
            binned_scores = (
                np.round(np.clip(raw_scores, *_SCORE_LIMITS) / _SCORE_STEP)
                * _SCORE_STEP
            )
            yield pa.RecordBatch.from_pydict({"raw": binned_scores, "label": labels})

    scored = training_df.mapInArrow(score_partition, "raw double, label int")
    return scored.groupBy("raw").agg(F.count("*"), F.sum("label")).collect()
