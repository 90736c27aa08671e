"""MinHash sketches of word shingles, with a sequential Bayesian test to prune candidate pairs.

The test follows Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast
similarity search" (2012), applied to signatures that keep two bits of each hash.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.ragged import (
    reduce_lists,
    to_list_array,
    matrix_to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from tallyhouse.llm.words import (
    deduplicate_hashes_per_text,
    odd_multipliers,
    rolling_hashes,
    splitmix64_mix,
    split_words,
)

SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, bands array<long>, signature array<long>, "
    "parities array<long>"
)

# Each signature batch packs 32 two-bit hashes into one long.
HASHES_PER_BATCH = 32
_RANDOM_COLLISION_RATE = 1 / 4
_LOW_BITS_MASK = 0x5555555555555555

# Parity bitmap size in longs. Each bit holds the parity of the shingle count in one hash bucket.
_PARITY_LONGS = 8


@dataclass(frozen=True)
class MinHash:
    """Similarity and recall settings for MinHash LSH near-duplicate detection.

    Texts are near duplicates if the Jaccard similarity of their ``shingle_words``-word shingle sets
    is at least ``threshold``. Half of ``miss_probability`` bounds the chance that a pair exactly at
    the threshold shares no band of ``band_rows`` hashes. The other half bounds the posterior
    probability that a pair pruned by the signature test was a true near duplicate.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    band_rows: int = 6

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        if min(self.shingle_words, self.band_rows) < 1:
            raise ValueError("shingle_words and band_rows must be positive")

    @property
    def bands(self) -> int:
        """The minimum number of LSH bands that satisfies ``miss_probability``."""
        band_miss_probability = 1 - self.threshold**self.band_rows
        return math.ceil(math.log(self.miss_probability / 2, band_miss_probability))

    @property
    def batches(self) -> int:
        """The number of signature batches needed to cover the hashes of all bands."""
        return math.ceil(self.bands * self.band_rows / HASHES_PER_BATCH)

    def shingle_sets(self, chunk: pa.RecordBatch) -> dict:
        """Return each ``doc_id`` with its full set of ``shingles`` as 64-bit hashes."""
        hashes, offsets = self._sets(chunk["text"])
        return {
            "doc_id": chunk["doc_id"],
            "shingles": to_list_array(hashes.view(np.int64), offsets),
        }

    def sketch(self, chunk: pa.RecordBatch) -> dict:
        """Compute each shingle set's size, 128-bit digest, band keys, signature and parities."""
        hashes, offsets = self._sets(chunk["text"])
        hashes32 = hashes.astype(np.uint32)
        permuted = np.empty(len(hashes), np.uint32)
        multipliers = odd_multipliers(self.batches * HASHES_PER_BATCH)
        min_hashes = [
            reduce_lists(
                np.minimum, np.multiply(hashes32, multiplier, out=permuted), offsets
            )
            for multiplier in multipliers.astype(np.uint32)
        ]
        mixed = splitmix64_mix(np.stack(min_hashes, axis=1) + multipliers)
        bands = mixed[:, : self.bands * self.band_rows].reshape(
            len(chunk), self.bands, -1
        )
        shifts = 2 * np.arange(HASHES_PER_BATCH, dtype=np.uint64)
        bit_fields = (mixed & 3).reshape(len(chunk), self.batches, -1) << shifts
        parities = np.zeros((len(chunk), _PARITY_LONGS), np.uint64)
        parity_indices = (
            parent_indices(offsets),
            (hashes >> 6).view(np.int64) % _PARITY_LONGS,
        )
        np.bitwise_xor.at(parities, parity_indices, 1 << (hashes & 63))
        return {
            "doc_id": chunk["doc_id"],
            "n_shingles": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(doc_hashes)
                for doc_hashes in np.split(hashes, offsets[1:-1])
            ],
            "bands": matrix_to_list_array(bands.sum(axis=2).view(np.int64)),
            "signature": matrix_to_list_array(bit_fields.sum(axis=2).view(np.int64)),
            "parities": matrix_to_list_array(parities.view(np.int64)),
        }

    def most_disagreements(self) -> list[int]:
        """Return the maximum cumulative hash mismatches allowed after each batch.

        Under a uniform prior on similarity, one more mismatch would push the posterior probability
        of meeting the threshold below that batch's share of ``miss_probability``.
        """
        similarity = (np.arange(2000) + 0.5) / 2000
        match_prob = similarity + (1 - similarity) * _RANDOM_COLLISION_RATE
        meets_threshold = similarity >= min(self.threshold, similarity[-1])
        limits = []
        for n_hashes in range(
            HASHES_PER_BATCH, (self.batches + 1) * HASHES_PER_BATCH, HASHES_PER_BATCH
        ):
            mismatches = np.arange(n_hashes + 1)[:, None]
            log_likelihood = mismatches * np.log1p(-match_prob) + (
                n_hashes - mismatches
            ) * np.log(match_prob)
            likelihood = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            posterior = likelihood[:, meets_threshold].sum(axis=1) / likelihood.sum(
                axis=1
            )
            limits.append(
                int((posterior[1:] >= self.miss_probability / 2 / self.batches).sum())
            )
        return limits

    def plausible(self, left: Column, right: Column) -> Column:
        """Check two signatures against each batch's mismatch limit, short-circuiting on failure."""
        is_candidate, mismatches = F.lit(True), F.lit(0)
        for batch, limit in enumerate(self.most_disagreements()):
            diff_bits = left[batch].bitwiseXOR(right[batch])
            mismatch_mask = diff_bits.bitwiseOR(
                F.shiftrightunsigned(diff_bits, 1)
            ).bitwiseAND(_LOW_BITS_MASK)
            mismatches += F.bit_count(mismatch_mask)
            is_candidate &= mismatches <= limit
        return is_candidate

    def within_reach(self, left: Column, right: Column) -> Column:
        """Check whether the upper bound on two sketches' Jaccard similarity meets the threshold.

        Each differing parity bit implies at least one differing shingle, so there are no false
        negatives (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
        """
        hamming_distance = sum(
            F.bit_count(left["parities"][i].bitwiseXOR(right["parities"][i]))
            for i in range(_PARITY_LONGS)
        )
        total_shingles = left["n_shingles"] + right["n_shingles"]
        return self.reached(
            total_shingles - hamming_distance, total_shingles + hamming_distance
        )

    def reached(self, count: Column, total: Column) -> Column:
        """Check ``count / total >= threshold`` using integer arithmetic to avoid rounding."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return (
            count.cast("long") * ratio.denominator
            >= total.cast("long") * ratio.numerator
        )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(pc.ascii_lower(texts))
        widths = np.clip(words.counts, 1, self.shingle_words)
        shingle_counts = words.counts - widths + 1
        starts = concat_ranges(words.offsets[:-1], shingle_counts)
        hashes = rolling_hashes(
            words.hashes(), starts, starts + np.repeat(widths, shingle_counts)
        )
        return deduplicate_hashes_per_text(hashes, lengths_to_offsets(shingle_counts))
