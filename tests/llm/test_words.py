"""Tests for the array helpers shared by all text tasks, against pure Python equivalents."""

from __future__ import annotations

import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from tallyhouse.llm.minhash import MinHash
from tallyhouse.llm.words import (
    deduplicate_hashes_per_text,
    split_normalized_words,
    rolling_hashes,
    split_words,
)
from tests.llm.texts import words_of

TEXTS = st.lists(
    st.none() | st.text("ab é\t\n\v\f\r\xa0\x00日", max_size=30), min_size=2
)
hypothesis_settings = settings(deadline=None, database=None)


def listed(words) -> list[list[str]]:
    decoded_words = words.vocabulary.take(words.codes).to_pylist()
    return [
        decoded_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]


@hypothesis_settings
@given(TEXTS)
def test_split_words_matches_regex_on_sliced_array(texts):
    words = split_words(pa.array(texts, pa.string())[1:])
    assert listed(words) == [words_of(text) for text in texts[1:]]


@hypothesis_settings
@given(TEXTS)
def test_window_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(texts, pa.string()))
    starts, offsets = words.windows(2)
    hashes = rolling_hashes(words.hashes(), starts, starts + 2)
    bigrams_per_text = [
        list(zip(text_words, text_words[1:])) for text_words in map(words_of, texts)
    ]
    all_bigrams = [bigram for bigrams in bigrams_per_text for bigram in bigrams]
    assert (
        len(set(zip(all_bigrams, hashes, strict=True)))
        == len(set(all_bigrams))
        == len(set(hashes))
    )
    assert list(np.diff(deduplicate_hashes_per_text(hashes, offsets)[1])) == [
        len(set(bigrams)) for bigrams in bigrams_per_text
    ]


def test_normalization_lowercases_and_strips_unicode_punctuation():
    words = split_normalized_words(pa.array(["“Été”—A1,b!?", None]), marks="!")
    assert listed(words) == [["été", "a1", "b", "!"], []]


def test_pickled_task_runs_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(
        (MinHash().sketch, pa.record_batch({"doc_id": [1], "text": ["a b"]}))
    )
    script = (
        "import pickle, sys; work, rows = pickle.load(sys.stdin.buffer); work(rows)"
    )
    subprocess.run(
        [sys.executable, "-I", "-c", script],
        input=pickled_task,
        cwd=tmp_path,
        check=True,
    )
