"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import struct
from collections.abc import Callable
from functools import cached_property, partial
from itertools import chain, islice
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyhouse.llm.frames import map_text_chunks, select_doc_text
from tallyhouse.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    take_lists,
)
from tallyhouse.llm.words import WHITE_SPACE, split_words

# Maximum number of words in each Python worker's token id cache, at about 170 bytes per entry.
REMEMBERED_WORDS = 600_000

# Non-plain words are encoded in batches, joined into one text by a rare control character.
_WORDS_PER_TEXT = 256
_SEPARATOR = "\x01"

# A plain word contains only Latin-1 letters, optionally followed by one punctuation mark.
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_TRAILING_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = f"^[{_LETTERS}]+[{_TRAILING_PUNCTUATION}]?$"

_PROBE_WORDS = (
    "It's",
    "3.14,",
    "Straße",
    "(x)",
    "́e",
    "日本語",
    "...",
    "'ll",
    _SEPARATOR,
    "end",
)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file under the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_pieces(
    docs_df: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``, packed as
    little-endian uint32. ``tokenizer_path`` is a ``tokenizers`` file and only needs to exist on
    the driver. Null or empty text yields only ``end_id``. Rows with null or duplicate document
    ids are kept. Other columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError("A piece needs room for at least one token")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    return map_text_chunks(
        select_doc_text(docs_df),
        partial(
            _tokenize_chunk,
            shared=tokenizer_broadcast,
            max_tokens=max_tokens,
            end_id=end_id,
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _get_worker_encoder(shared: Broadcast) -> _Encoder:
    """Return the worker's encoder, stored in the broadcast value to reuse its cache across tasks."""
    return shared.value.setdefault("encoder", _Encoder(shared.value["definition"]))


def _tokenize_chunk(
    chunk: pa.RecordBatch, shared: Broadcast, max_tokens: int, end_id: int
) -> dict:
    ids, offsets = _get_worker_encoder(shared).encode(chunk["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    piece_counts = -(-np.diff(offsets) // max_tokens)
    doc_indices = parent_indices(lengths_to_offsets(piece_counts))
    piece_offsets = np.append(
        concat_ranges(offsets[:-1], piece_counts, max_tokens), len(ids)
    )
    starts = piece_offsets[:-1] - offsets[doc_indices]
    buffers = [None, pa.py_buffer(piece_offsets * ids.itemsize), pa.py_buffer(ids)]
    return {
        "doc_id": chunk["doc_id"].take(doc_indices),
        "piece": starts // max_tokens,
        "start": starts,
        "length": np.diff(piece_offsets),
        "ids": pa.Array.from_buffers(pa.large_binary(), len(doc_indices), buffers),
    }


class _Encoder:
    """Per-worker encoder that caches token ids by word if the tokenizer discards whitespace."""

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets."""
        if not self._works_by_word:
            return _unpack_token_ids(
                [self._ids(text or "").tobytes() for text in texts.to_pylist()]
            )
        words = split_words(texts)
        is_plain = self._is_plain(words.vocabulary)
        normalized = pc.utf8_lower(
            pc.ascii_rtrim(words.vocabulary, _TRAILING_PUNCTUATION)
        )
        stems = pc.if_else(is_plain, normalized, words.vocabulary)
        suffixes = pc.if_else(is_plain, pc.utf8_ltrim(words.vocabulary, _LETTERS), "")
        parts = pa.concat_arrays([stems, suffixes]).dictionary_encode()

        ids, offsets = _unpack_token_ids(self._look_up(parts.dictionary))
        ids, offsets = take_lists(
            ids, offsets, parts.indices.to_numpy().reshape(2, -1).T.ravel()
        )
        ids, offsets = take_lists(ids, offsets[::2], words.codes)
        return ids, offsets[words.offsets]

    def _is_plain(self, words: pa.Array) -> np.ndarray:
        matches = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        return matches & self._only_lowers_plain_words

    def _look_up(self, parts: pa.Array) -> np.ndarray:
        """Return packed ids for distinct stems and suffixes, encoding and caching any misses."""
        keys = parts.to_numpy(zero_copy_only=False)
        packed = np.fromiter(map(self.known.get, keys), object, len(keys))
        miss_idx = np.flatnonzero(np.equal(packed, None))
        is_plain = self._is_plain(parts.take(miss_idx))
        plain_idx = miss_idx[is_plain]
        other_idx = miss_idx[~is_plain]
        packed[plain_idx] = np.fromiter(
            map(self._encode_letters, keys[plain_idx]), object
        )
        batches = np.split(
            keys[other_idx], range(_WORDS_PER_TEXT, len(other_idx), _WORDS_PER_TEXT)
        )
        packed[other_idx] = np.fromiter(
            chain.from_iterable(map(self._encode_words, batches)), object
        )
        remaining_capacity = REMEMBERED_WORDS - len(self.known)
        self.known.update(
            islice(zip(keys[miss_idx], packed[miss_idx]), remaining_capacity)
        )
        return packed

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark allocates one core per task, so the library must not start its own threads.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _marker_ids(self) -> np.ndarray:
        return self._ids(_SEPARATOR)

    @cached_property
    def _works_by_word(self) -> bool:
        """Whether per-word encoding matches whole-text encoding, regardless of whitespace."""
        per_word_ids = np.concatenate([self._ids(word) for word in _PROBE_WORDS])
        probes = (
            sep + sep.join(_PROBE_WORDS) + sep for sep in (*WHITE_SPACE, WHITE_SPACE)
        )
        ids_match = all(
            np.array_equal(self._ids(probe), per_word_ids) for probe in probes
        )
        return ids_match and len(self._marker_ids) == 1

    @cached_property
    def _only_lowers_plain_words(self) -> bool:
        """Whether plain words can skip the normalizer and pre-tokenizer, which dominate runtime."""
        return all(
            self._encode_letters(word.lower()) + self._ids(suffix).tobytes()
            == self._ids(word + suffix).tobytes()
            for word in ("a", "It", "the", "Été", _LETTERS)
            for suffix in ("", *_TRAILING_PUNCTUATION)
        )

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Mapping of each letter to its pre-tokenized form, which may be one character per byte."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None:
            return {}
        return {
            ord(letter): "".join(
                part for part, _ in pre_tokenizer.pre_tokenize_str(letter)
            )
            for letter in _LETTERS
        }

    @cached_property
    def _tokenize_word(self) -> Callable[[str], list]:
        return self._tokenizer.model.tokenize

    def _encode_letters(self, word: str) -> bytes:
        pre_tokenized = word if word.isascii() else word.translate(self._spellings)
        ids = [token.id for token in self._tokenize_word(pre_tokenized)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")

    def _encode_words(self, words: np.ndarray) -> list[bytes]:
        ids = self._ids(f" {_SEPARATOR} ".join(words))
        sep_offsets = (
            np.flatnonzero(ids == self._marker_ids[0]) * ids.itemsize
        ).tolist()
        if len(sep_offsets) != len(words) - 1:
            return [self._ids(word).tobytes() for word in words]
        packed = ids.tobytes()
        starts = [0, *(offset + ids.itemsize for offset in sep_offsets)]
        return [packed[start:end] for start, end in zip(starts, [*sep_offsets, None])]


def _unpack_token_ids(
    packed: list[bytes] | np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(b"".join(packed), "<u4")
    return (
        ids,
        lengths_to_offsets(np.fromiter(map(len, packed), int, len(packed)))
        // ids.itemsize,
    )
