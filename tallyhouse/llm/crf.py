"""A linear-chain conditional random field (CRF) for word-level language identification."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.ragged import lengths_to_offsets, parent_indices, concat_ranges
from tallyhouse.llm.words import rolling_hashes

# Number of feature hashing buckets per language.
FEATURES = 1 << 17
GRAM_LENGTHS = (2, 3)
AFFIX_LENGTHS = (3, 4, 5)


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters: ``weights`` per language and feature, and ``transitions`` between languages.

    ``lexicon`` holds the common words of all languages. Each has a feature in ``lexicon_features``
    that encodes the set of languages in which it is common.
    """

    languages: tuple[str, ...]
    lexicon: pa.Array
    lexicon_features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return paired word and feature IDs for n-gram, affix, whole-word and lexicon features."""
        padded_text = f"<{'><'.join(vocabulary.to_numpy(zero_copy_only=False))}>"
        code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        lengths = pc.utf8_length(vocabulary).to_numpy() + 2
        offsets = lengths_to_offsets(lengths)
        word_ids = np.arange(len(lengths))

        spans = [(word_ids, offsets[:-1], lengths)]
        for length in GRAM_LENGTHS:
            counts = lengths - length + 1
            spans.append(
                (
                    np.repeat(word_ids, counts),
                    concat_ranges(offsets[:-1], counts),
                    length,
                )
            )
        for length in AFFIX_LENGTHS:
            long_word_ids = np.flatnonzero(lengths > length + 2)
            spans.append((long_word_ids, offsets[long_word_ids], length + 1))
            spans.append(
                (long_word_ids, offsets[long_word_ids + 1] - length - 1, length + 1)
            )
        span_word_ids = np.concatenate([ids for ids, _, _ in spans])
        starts = np.concatenate([starts for _, starts, _ in spans])
        ends = np.concatenate([starts + length for _, starts, length in spans])
        hashes = rolling_hashes(code_points, starts, ends).view(np.int64) & (
            FEATURES - 1
        )

        lexicon_indices = pc.index_in(vocabulary, self.lexicon).fill_null(-1).to_numpy()
        lexicon_features = np.append(self.lexicon_features, 0)[lexicon_indices]
        return np.concatenate([span_word_ids, word_ids]), np.concatenate(
            [hashes, lexicon_features]
        )

    def potentials(self, word_ids: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return emission potentials per word and language, scaled so each word's maximum is 1."""
        scores = np.stack(
            [np.bincount(word_ids, row[features]) for row in self.weights]
        )
        return np.exp(np.maximum(scores - scores.max(axis=0), -30)).T.astype(
            np.float32, order="C"
        )


def forward_backward(
    potentials: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the forward and backward messages for each word and label.

    Sequences are batched in descending length order, so each time step is one matrix product.
    """
    lengths = np.diff(offsets)
    batch_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
    step_offsets = lengths_to_offsets(batch_sizes)
    order = offsets[np.argsort(-lengths)][
        concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
    ] + parent_indices(step_offsets)

    emissions = potentials.take(order, axis=0)
    exp_transitions = np.exp(transitions - transitions.max()).astype(emissions.dtype)
    ones = np.ones_like(exp_transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    bounds = step_offsets.tolist()
    step_slices = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, start, end in zip(bounds, bounds[1:], bounds[2:])
    ]
    for prev, curr in step_slices:
        messages = forward[prev].dot(exp_transitions) * emissions[curr]
        np.divide(messages, messages.dot(ones), out=forward[curr])
    for prev, curr in reversed(step_slices):
        messages = (backward[curr] * emissions[curr]).dot(exp_transitions.T)
        np.divide(messages, messages.dot(ones), out=backward[prev])

    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return forward.take(inverse_order, axis=0), backward.take(inverse_order, axis=0)


def marginals(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Return the marginal probability of each label at each word, given the full sequence."""
    joint = forward * backward
    return joint / np.einsum("ij->i", joint)[:, None]


def gradients(
    model: LanguageModel,
    vocabulary: pa.Array,
    token_ids: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return log-likelihood gradients for weights and transitions, given one sequence per row."""
    word_ids, features = model.features(vocabulary)
    potentials = model.potentials(word_ids, features)[token_ids.ravel()]
    offsets = np.arange(0, token_ids.size + 1, token_ids.shape[1])
    forward, backward = forward_backward(potentials, offsets, model.transitions)

    observed = np.eye(len(model.languages))[labels.ravel()]
    errors = (observed - marginals(forward, backward)).T
    word_errors = [
        np.bincount(token_ids.ravel(), err, len(vocabulary)) for err in errors
    ]
    weight_grads = np.stack(
        [np.bincount(features, err[word_ids], FEATURES) for err in word_errors]
    )

    non_initial = np.flatnonzero(np.arange(token_ids.size) % token_ids.shape[1])
    prev = forward[non_initial - 1]
    curr = (potentials * backward)[non_initial]
    exp_transitions = np.exp(model.transitions)
    expected = exp_transitions * (
        (prev / ((prev @ exp_transitions) * curr).sum(axis=1, keepdims=True)).T @ curr
    )
    return weight_grads, observed[non_initial - 1].T @ observed[non_initial] - expected
