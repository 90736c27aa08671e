"""Word-level language identification that labels code-switched text in spans.

Training needs only one language label per document. Runs of words from different documents are
spliced into code-switched chains, from which a conditional random field (CRF) learns transition
and feature weights. Shards of the sample train in parallel and their weights are averaged after
each epoch (McDonald, Hall and Mann, "Distributed training strategies for the structured
perceptron", 2010).
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.crf import (
    FEATURES,
    LanguageModel,
    forward_backward,
    gradients,
    marginals,
)
from tallyhouse.llm.frames import (
    map_text_chunks,
    sample_per_label,
    select_doc_text,
    valid_utf8_text,
)
from tallyhouse.llm.ragged import (
    flatten_list_array,
    reduce_lists,
    to_list_array,
    matrix_to_list_array,
    parent_indices,
    run_offsets,
)
from tallyhouse.llm.words import TokenizedTexts, split_normalized_words
from tallyhouse.storage.scratch import stage

UNDETERMINED = "und"

# Model size grows with the label count, so exceeding this limit is treated as an input error.
MAX_LANGUAGES = 250

_SHARDS, _PASSES, _STEPS = 6, 2, 20
_CHAINS = 96
_CHAIN_WORDS = 48
_MEAN_RUN_WORDS = 16
_LEARNING_RATE = 0.2

_SPANS_TYPE = "array<struct<lang: string, start: long, end: long>>"


def fit_language_model(
    docs: DataFrame, documents_per_language: int = 500, lexicon_words: int = 500
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from ``text``.

    Training samples up to ``documents_per_language`` documents per language. The lexicon holds each
    language's ``lexicon_words`` most frequent words in that sample. Rows with a null id, a null
    language or no letters are ignored, and the rest are deduplicated by id and language.
    """
    labelled_docs = docs.select(
        F.col("doc_id").cast("long"),
        valid_utf8_text(),
        F.col("lang").cast("string").alias("label"),
    ).filter(F.col("text").rlike(r"\p{L}"))
    sampled_ids = sample_per_label(labelled_docs, documents_per_language)
    languages = tuple(
        sorted(
            row.label for row in sampled_ids.filter("rank = 0").take(MAX_LANGUAGES + 1)
        )
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    sample = labelled_docs.join(F.broadcast(sampled_ids), ["doc_id", "label"])
    sample = sample.groupBy("label", "rank", "taken").agg(F.min("text").alias("text"))
    sample = stage(sample, "language-sample")

    n_langs = len(languages)
    lexicon = _build_lexicon(sample, lexicon_words)
    model = LanguageModel(
        languages, *lexicon, np.zeros((n_langs, FEATURES)), np.zeros((n_langs, n_langs))
    )
    # Replicate documents of languages with fewer documents than shards, so every shard has some.
    modulus = f"least(taken, {_SHARDS})"
    shards = sample.withColumn("shard", F.explode(F.lit(list(range(_SHARDS)))))
    shards = shards.filter(f"shard % {modulus} = rank % {modulus}").repartitionById(
        _SHARDS, "shard"
    )
    for epoch in range(_PASSES if n_langs > 1 else 0):
        model = _train_epoch(shards, model, epoch)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for each input row.

    The full text is tokenised into runs of letters. ``lang_pred`` is the language with the highest
    expected share of words, with ties broken by name, and ``score`` is that share. ``spans`` are
    half-open intervals of consecutive words with the same most likely language.

    Text that is null or has no letters is labelled ``und`` with score 0 and no spans, as is all
    text if the model has no languages. Results depend only on the text, so ids may be null or
    duplicated.
    """
    schema_ddl = f"doc_id long, lang_pred string, score double, spans {_SPANS_TYPE}"
    if not model.languages:
        default_exprs = [
            f"'{UNDETERMINED}' AS lang_pred",
            "0d AS score",
            f"array()::{_SPANS_TYPE} AS spans",
        ]
        return select_doc_text(docs).selectExpr("doc_id", *default_exprs)
    return map_text_chunks(
        select_doc_text(docs),
        partial(_identify_chunk_languages, model=model),
        schema_ddl,
    )


def _split_letter_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenise texts into runs of letters. Text with only combining marks yields no words."""
    return split_normalized_words(
        pc.replace_substring_regex(texts, r"^\PL+$", ""), also=""
    )


def _identify_chunk_languages(chunk: pa.RecordBatch, model: LanguageModel) -> dict:
    words = _split_letter_words(chunk["text"])
    # Score the vocabulary in batches, because features use far more memory than words.
    batches = (
        words.vocabulary.slice(start, 8192)
        for start in range(0, len(words.vocabulary) + 1, 8192)
    )
    potentials = np.concatenate(
        [model.potentials(*model.features(batch)) for batch in batches]
    )
    word_potentials = potentials.take(words.codes, axis=0)
    posterior = marginals(
        *forward_backward(word_potentials, words.offsets, model.transitions)
    )

    doc_indices = parent_indices(words.offsets)
    labels = posterior.argmax(axis=1)
    expected_counts = np.stack(
        [
            reduce_lists(np.add, probs.astype(float), words.offsets)
            for probs in posterior.T
        ]
    )
    lang_names = pa.array([*model.languages, UNDETERMINED])
    span_offsets = run_offsets(doc_indices, labels)
    starts = span_offsets[:-1]
    ends = span_offsets[1:]
    doc_starts = words.offsets[doc_indices[span_offsets[:-1]]]
    spans = {
        "lang": lang_names.take(labels[starts]),
        "start": starts - doc_starts,
        "end": ends - doc_starts,
    }
    return {
        "doc_id": chunk["doc_id"],
        "lang_pred": lang_names.take(
            np.where(words.counts, expected_counts.argmax(axis=0), len(lang_names) - 1)
        ),
        "score": (expected_counts.max(axis=0) / np.maximum(words.counts, 1)).round(4),
        "spans": to_list_array(spans, np.searchsorted(span_offsets, words.offsets)),
    }


def _count_words(chunk: pa.RecordBatch) -> dict:
    words = _split_letter_words(chunk["text"])
    labels = chunk["label"].dictionary_encode()
    packed_keys = (
        labels.indices.to_numpy().astype(np.int64)[parent_indices(words.offsets)] << 32
        | words.codes
    )
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    return {
        "label": labels.dictionary.take(packed_keys >> 32),
        "word": words.vocabulary.take(packed_keys & 0xFFFFFFFF),
        "uses": counts,
    }


def _build_lexicon(
    sample: DataFrame, words_per_language: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the frequent words and their feature ids, hashed from the languages they rank in."""
    frequency_window = Window.partitionBy("label").orderBy(F.desc("uses"), "word")
    lexicon = (
        map_text_chunks(sample, _count_words, "label string, word string, uses long")
        .groupBy("label", "word")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 1")
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= words_per_language)
        .groupBy("word")
        .agg(
            F.pmod(F.xxhash64(F.sort_array(F.collect_list("label"))), FEATURES).alias(
                "feature"
            )
        )
        .toArrow()
    )
    return (
        lexicon["word"].combine_chunks().cast(pa.large_string()),
        lexicon["feature"].to_numpy(),
    )


def _train_epoch(shards: DataFrame, model: LanguageModel, epoch: int) -> LanguageModel:
    """Train every shard from the same initial model and average the resulting parameters."""

    def train(shard: pa.Table) -> pa.Table:
        shard_model = _train_shard(shard, model, epoch)
        parameters = np.hstack([shard_model.weights, shard_model.transitions]).astype(
            np.float32
        )
        return pa.table(
            {
                "row": np.arange(len(parameters)),
                "values": matrix_to_list_array(parameters),
            }
        )

    def average(rows: pa.Table) -> pa.Table:
        values = flatten_list_array(rows["values"].combine_chunks())[0].reshape(
            len(rows), -1
        )
        mean = np.sort(values, axis=0).mean(axis=0, keepdims=True)
        return pa.table({"row": rows["row"][:1], "values": matrix_to_list_array(mean)})

    schema_ddl = "row long, values array<float>"
    shard_parameters = shards.groupBy("shard").applyInArrow(train, schema_ddl)
    averaged = (
        shard_parameters.groupBy("row")
        .applyInArrow(average, schema_ddl)
        .toArrow()
        .sort_by("row")
    )
    parameters = flatten_list_array(averaged["values"].combine_chunks())[0].reshape(
        len(averaged), -1
    )
    return replace(
        model, weights=parameters[:, :FEATURES], transitions=parameters[:, FEATURES:]
    )


def _train_shard(shard: pa.Table, model: LanguageModel, epoch: int) -> LanguageModel:
    """Run a fixed number of AdaGrad steps, each on newly sampled code-switched chains."""
    shard = shard.sort_by([("label", "ascending"), ("rank", "ascending")])
    rng = np.random.default_rng([epoch, shard["shard"][0].as_py()])
    words = _split_letter_words(shard["text"].combine_chunks())
    doc_labels = pc.index_in(shard["label"], pa.array(model.languages)).to_numpy()
    word_labels = doc_labels[parent_indices(words.offsets)]

    parameters = [model.weights.astype(float), model.transitions.astype(float)]
    squared_grad_sums = [np.ones_like(param) for param in parameters]
    model = replace(model, weights=parameters[0], transitions=parameters[1])
    for _ in range(_STEPS):
        positions = _sample_code_switched_chains(run_offsets(word_labels), rng)
        unique_codes, codes = np.unique(words.codes[positions], return_inverse=True)
        vocabulary = words.vocabulary.take(unique_codes)
        codes = codes.reshape(positions.shape)
        grads = gradients(model, vocabulary, codes, word_labels[positions])
        for param, squared_grad_sum, grad in zip(parameters, squared_grad_sums, grads):
            squared_grad_sum += grad**2
            param += _LEARNING_RATE * grad / np.sqrt(squared_grad_sum)
    return model


def _sample_code_switched_chains(
    lang_offsets: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample a matrix of word positions with one code-switched chain per row.

    Each run of words starts at a random position in a random language. ``lang_offsets`` delimits
    the words of each language.
    """
    run_bounds = run_offsets(
        np.cumsum(rng.random(_CHAINS * _CHAIN_WORDS) < 1 / _MEAN_RUN_WORDS)
    )
    lang_indices = rng.integers(len(lang_offsets) - 1, size=len(run_bounds) - 1)[
        parent_indices(run_bounds)
    ]
    shifts = rng.integers(lang_offsets[-1], size=len(run_bounds) - 1)[
        parent_indices(run_bounds)
    ]
    relative_positions = (shifts + np.arange(len(lang_indices))) % np.diff(
        lang_offsets
    )[lang_indices]
    return (lang_offsets[lang_indices] + relative_positions).reshape(
        _CHAINS, _CHAIN_WORDS
    )
