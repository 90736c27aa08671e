"""Vectorized word splitting and hashing on flat arrays, avoiding per-word Python loops."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.ragged import lengths_to_offsets, concat_ranges

WHITE_SPACE = " \t\n\v\f\r"

# Byte classes: separator, part of a word, or standalone token.
_GAP, _PART, _MARK = 0, 1, 2
_SPLIT_AT_SPACE = bytes(
    _GAP if chr(byte) in WHITE_SPACE else _PART for byte in range(256)
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts.

    Text ``i`` has the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.
    Its bytes are ``data[bounds[i]:bounds[i + 1]]``; word ``j`` is ``data[starts[j]:ends[j]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        return vocab_hashes[self.codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each sliding window of ``width`` words, and the per-text offsets."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], window_counts), lengths_to_offsets(
            window_counts
        )


def split_words(
    texts: pa.Array, byte_class_table: bytes = _SPLIT_AT_SPACE
) -> TokenizedTexts:
    """Split texts on ASCII whitespace by default, without normalizing. Null texts have no words."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(texts) + 1, 8 * texts.offset)
    content = data[bounds[0] : bounds[-1]].to_pybytes()
    bounds = bounds - bounds[0]

    data = np.frombuffer(content, np.uint8)
    byte_classes = np.frombuffer(content.translate(byte_class_table), np.uint8)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = byte_classes[:-1] & byte_classes[1:] == _PART
    continues_word[bounds] = False
    in_word = byte_classes != _GAP
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    buffers = map(pa.py_buffer, (lengths_to_offsets(ends - starts), data[in_word]))
    encoded = pa.LargeStringArray.from_buffers(
        len(starts), *buffers
    ).dictionary_encode()
    offsets = np.searchsorted(starts, bounds)
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets,
        data,
        bounds,
        starts,
        ends,
    )


def split_normalized_words(
    texts: pa.Array, also: str = "0123456789", marks: str = ""
) -> TokenizedTexts:
    """Split texts into lowercase words of Unicode letters and the ASCII characters in ``also``.

    Each ASCII character in ``marks`` is a standalone token. All other characters are separators.
    """
    class_table = bytearray(
        _PART if byte > 127 or chr(byte).isalpha() else _GAP for byte in range(256)
    )
    for characters, byte_class in ((also, _PART), (marks, _MARK)):
        for byte in characters.encode("ascii"):
            class_table[byte] = byte_class
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\x00-\x7f]", " "
    )
    return split_words(normalized, bytes(class_table))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic pseudorandom odd multipliers, each of which permutes the hash space."""
    return (
        splitmix64_mix(np.arange(1, count + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15)
        | 1
    )


def rolling_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, variant: int = 0
) -> np.ndarray:
    """Compute the Rabin-Karp hash of each ``values[start:end]`` in constant time per slice.

    The polynomial modulo 2**64 is the difference of two prefix sums, shifted back to power 0.
    Each ``variant`` uses a different base.
    """
    base = int(odd_multipliers(variant + 1)[variant])
    powers, inverse_powers = (
        np.cumprod(np.full(len(values), factor, np.uint64))
        for factor in (base, pow(base, -1, 2**64))
    )
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=prefix_sums[1:])
    return splitmix64_mix(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )


def deduplicate_hashes_per_text(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text and the updated per-text offsets."""
    sorted_hashes = hashes.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        sorted_hashes[start:end].sort()
    is_first = np.ones(len(sorted_hashes) + 1, bool)
    is_first[1:-1] = sorted_hashes[1:] != sorted_hashes[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first)
    return sorted_hashes[unique_indices[:-1]], np.searchsorted(unique_indices, offsets)
