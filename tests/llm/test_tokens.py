"""Tests that the optimized encoder returns the same token IDs as tokenizing the full text."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import tokens

# Covers case mapping, combining characters, trailing punctuation, contractions and varied whitespace.
FRAGMENTS = [
    *"aZéÉßÿÑ×İΣ7.,;:!?'-\u0301\x01 \t\n\xa0\x85日",
    *(" ", " ", "The", "über", "'s", "'LL", "<|endoftext|>"),
]
TEXTS = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)


@pytest.mark.parametrize("remembered", [5, 100_000])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, remembered, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", remembered)
    tokenizer_json = Path(tokens.get_tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = tokens._Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(TEXTS, min_size=1, max_size=6))
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]

    assert_ids_match()
    assert len(encoder.known) <= remembered


def test_word_is_cached_once_regardless_of_case_and_trailing_punctuation():
    path = Path(tokens.get_tokenizer_path("word_bpe_49k.json"))
    encoder = tokens._Encoder(path.read_text(encoding="utf-8"))
    encoder.encode(pa.array(["Été été, ÉTÉ! été"]))
    assert set(encoder.known) == {"été", "", ",", "!"}
