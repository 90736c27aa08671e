"""Toxicity scoring based on clauses matched by the abuse grammar.

Training has two steps. First, words and stems that are far more common in toxic documents are added
to the grammar's insult lexicon, extending it to other languages and slang. Then a logistic
regression is fitted to map a text's total and per-word clause weight to a probability.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.abuse_grammar import (
    INSULT,
    PUNCTUATION_BY_CLASS,
    OTHER,
    VIOLENCE,
    WORDS_BY_CLASS,
    CompiledTransducer,
)
from tallyhouse.llm.frames import (
    select_binary_labels,
    map_text_chunks,
    sample_per_label,
    select_doc_text,
)
from tallyhouse.llm.ragged import (
    reduce_lists,
    to_list_array,
    parent_indices,
    concat_ranges,
)
from tallyhouse.llm.words import (
    TokenizedTexts,
    deduplicate_hashes_per_text,
    split_normalized_words,
)
from tallyhouse.storage.scratch import stage

# Prefix lengths used for stems. A trailing hyphen distinguishes stems from whole words.
STEM_LENGTHS = (4, 5, 6, 7, 8)

# Thresholds for learning a term: the minimum ratio of its rate in toxic documents to its rate in
# clean ones, and the minimum log-likelihood ratio of that difference.
MIN_LIFT, MIN_EVIDENCE = 20.0, 15.0

# Default coefficients when there are no labels, and the regularization strength toward them.
PRIOR_COEFFICIENTS = (-5.0, 2.5, 4.5)
_PRIOR_PRECISION = 0.2

_CLAUSES_TYPE = "array<struct<text: string, weight: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Learned ``insults`` with strengths up to 1, and the logistic regression ``coefficients``."""

    insults: Mapping[str, float] = field(default_factory=dict)
    coefficients: tuple[float, float, float] = PRIOR_COEFFICIENTS


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    documents_per_label: int = 5000,
    max_insults: int = 20_000,
) -> ToxicityModel:
    """Fit a model to ``label`` (1 = toxic) on at most ``documents_per_label`` documents per class.

    Labels are joined on ``doc_id``; null, non-binary and unmatched labels are ignored. Rows are
    deduplicated by text and label, so conflicting labels both count. The model keeps the top
    ``max_insults`` terms by log-likelihood ratio. Returns ``ToxicityModel()`` if there are no labels.
    """
    sampled_labels_df = sample_per_label(
        select_binary_labels(labels_df), documents_per_label
    )
    sample_df = (
        select_doc_text(docs_df)
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .select("text", "label", "weight")
    )
    sample_df = stage(sample_df.distinct(), "toxicity-sample")
    insults = _learn_insults(sample_df, max_insults)
    matched_df = _match_clauses(sample_df, insults, "label int, weight double")
    rows = matched_df.select("label", "weight", *_regression_features()).collect()
    matrix = np.array(sorted(rows), float).reshape(-1, 2 + len(PRIOR_COEFFICIENTS))
    return ToxicityModel(
        insults, _fit_logistic_regression(matrix[:, 2:], matrix[:, 0], matrix[:, 1])
    )


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, and matched ``clauses`` in text order.

    Each clause has a normalized ``text`` and a ``weight``. Texts are not truncated. Texts without a
    match, including null and empty ones, get the minimum score. The score depends only on the text:
    ids may be null or duplicated, and other columns are ignored.
    """
    logit = sum(
        feature * coef
        for feature, coef in zip(_regression_features(), model.coefficients)
    )
    score = F.round(1 / (1 + F.exp(-logit)), 6).alias("score")
    matched_df = _match_clauses(select_doc_text(docs_df), model.insults, "doc_id long")
    return matched_df.select("doc_id", score, "clauses")


def _regression_features() -> list[Column]:
    """Return the feature columns. Adding 20 to the word count smooths the rate for short texts."""
    rate = 100 * F.col("abuse") / (F.col("n_words") + 20)
    return [F.lit(1.0), F.log1p("abuse"), F.log1p(rate)]


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words and punctuation, appending a newline to each text."""
    texts = pc.replace_substring_regex(
        texts.cast(pa.string()).fill_null(""), "[“”„«»]", '"'
    )
    texts = pc.binary_join_element_wise(
        pc.replace_substring_regex(texts, "’", "'"), "", "\n"
    )
    return split_normalized_words(
        texts, also="0123456789'", marks="".join(PUNCTUATION_BY_CLASS.values())
    )


def _match_clauses(
    df: DataFrame, insults: Mapping[str, float], passthrough_schema: str
) -> DataFrame:
    """Return the passthrough columns, ``n_words``, ``clauses`` and their total weight, ``abuse``."""
    lexicon = {term: (INSULT, strength) for term, strength in insults.items()}
    lexicon |= {
        word: (kind, 1.0)
        for kind, words in WORDS_BY_CLASS.items()
        for word in words.split()
    }
    lexicon |= {
        mark: (kind, 1.0)
        for kind, marks in PUNCTUATION_BY_CLASS.items()
        for mark in marks
    }
    kinds, strengths = map(np.array, zip(*lexicon.values(), (OTHER, 0.0)))
    terms = pa.array(lexicon, pa.large_string())
    transducer = CompiledTransducer()
    match_fn = partial(
        _match_chunk, terms=terms, kinds=kinds, strengths=strengths, machine=transducer
    )
    return map_text_chunks(
        df,
        match_fn,
        f"{passthrough_schema}, n_words long, abuse double, clauses {_CLAUSES_TYPE}",
    )


def _look_up(vocabulary: pa.Array, terms: pa.Array) -> np.ndarray:
    """Return each word's index in ``terms``, falling back to its longest matching stem, then -1."""
    words = pc.ascii_trim(vocabulary, "'")
    stems = [
        pc.utf8_replace_slice(words, length, 2**31, "-")
        for length in STEM_LENGTHS[::-1]
    ]
    term_indices = pc.coalesce(*[pc.index_in(keys, terms) for keys in (words, *stems)])
    return term_indices.fill_null(-1).to_numpy()


def _match_chunk(
    chunk: pa.RecordBatch,
    terms: pa.Array,
    kinds: np.ndarray,
    strengths: np.ndarray,
    machine: CompiledTransducer,
) -> dict:
    tokens = _tokenize(chunk["text"])
    term_indices = _look_up(tokens.vocabulary, terms)[tokens.codes]

    def count_tokens(*classes: int) -> np.ndarray:
        return reduce_lists(
            np.add, np.isin(kinds, classes)[term_indices], tokens.offsets
        )

    # A clause needs an insult or violence token to score, so skip texts that have neither.
    candidates = np.flatnonzero(count_tokens(INSULT, VIOLENCE))
    positions = concat_ranges(tokens.offsets[candidates], tokens.counts[candidates])
    ends, scores = machine.score_clauses(
        kinds[term_indices[positions]], strengths[term_indices[positions]]
    )

    is_match = scores > 0
    first_idx = positions[np.append(0, ends + 1)[:-1][is_match]]
    last_idx = positions[ends[is_match] - 1]
    spans = zip(tokens.starts[first_idx], tokens.ends[last_idx])
    clause_texts = pa.array(
        [tokens.data[start:end].tobytes() for start, end in spans], pa.string()
    )
    offsets = np.searchsorted(first_idx, tokens.offsets)
    return {
        **dict(zip(chunk.column_names, chunk.columns)),
        "n_words": tokens.counts - count_tokens(*PUNCTUATION_BY_CLASS),
        "abuse": reduce_lists(np.add, scores[is_match], offsets),
        "clauses": to_list_array(
            {"text": clause_texts, "weight": scores[is_match]}, offsets
        ),
    }


def _count_words(chunk: pa.RecordBatch) -> dict:
    """Compute each word's document frequency among a chunk's toxic and clean documents."""
    tokens = _tokenize(chunk["text"])
    codes, offsets = deduplicate_hashes_per_text(tokens.codes, tokens.offsets)
    is_toxic = chunk["label"].to_numpy()[parent_indices(offsets)] == 1
    return {
        "word": pc.ascii_trim(tokens.vocabulary, "'"),
        "toxic": np.bincount(codes[is_toxic], minlength=len(tokens.vocabulary)),
        "clean": np.bincount(codes[~is_toxic], minlength=len(tokens.vocabulary)),
    }


def _learn_insults(sample_df: DataFrame, limit: int) -> dict[str, float]:
    """Find words and stems that indicate toxicity. A stem's count is the sum over its words."""
    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    chunk_counts_df = map_text_chunks(
        sample_df, _count_words, "word string, toxic long, clean long"
    )
    counts_df = stage(chunk_counts_df.groupBy("word").agg(*sum_exprs), "word-counts")
    total_toxic, total_clean = counts_df.agg(*sum_exprs).first()
    if not total_toxic or not total_clean:
        return {}

    word = F.col("word")
    toxic = F.col("toxic")
    clean = F.col("clean")
    stems = [
        F.when(
            F.length(word) >= length, F.concat(F.left(word, F.lit(length)), F.lit("-"))
        )
        for length in STEM_LENGTHS
    ]
    pooled_rate = (toxic + clean) / (total_toxic + total_clean)
    log_likelihood_ratio = sum(
        F.when(
            observed > 0, observed * F.log(observed / (pooled_rate * total))
        ).otherwise(0)
        for observed, total in ((toxic, total_toxic), (clean, total_clean))
    )
    lift = (toxic / total_toxic) / ((clean + 1) / total_clean)
    terms_df = (
        counts_df.select(
            F.explode(F.array_compact(F.array(word, *stems))).alias("term"),
            toxic,
            clean,
        )
        .groupBy("term")
        .agg(*sum_exprs)
        .filter((lift >= MIN_LIFT) & (log_likelihood_ratio >= MIN_EVIDENCE))
        .orderBy(log_likelihood_ratio.desc(), "term")
        .select("term", lift / (lift + MIN_LIFT))
    )
    return dict(terms_df.take(limit))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, ...]:
    """Fit by damped Newton steps, regularizing toward the prior and keeping slopes non-negative."""
    prior = np.array(PRIOR_COEFFICIENTS)
    weights = weights / weights.mean() if len(weights) else weights
    coefficients = prior.copy()
    is_free = np.ones(len(prior), bool)
    for _ in range(100):
        probabilities = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        prior_gradient = _PRIOR_PRECISION * (prior - coefficients)
        gradient = features.T @ (weights * (labels - probabilities)) + prior_gradient
        hessian = (
            features.T * weights * probabilities * (1 - probabilities)
        ) @ features
        hessian += _PRIOR_PRECISION * np.eye(len(prior))
        is_free[1:] = (coefficients[1:] > 0) | (gradient[1:] > 0)
        step = np.linalg.solve(hessian[np.ix_(is_free, is_free)], gradient[is_free])
        coefficients[is_free] += step / max(1, 2 * np.abs(step).max())
        coefficients[1:] = np.maximum(coefficients[1:], 0)
    return tuple(coefficients.round(6).tolist())
