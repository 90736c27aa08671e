"""Pack documents into training sequences without splitting those that fit in one sequence.

Pieces of equal length are interchangeable, so Spark counts the pieces per length, the driver builds
a packing plan from those counts, and Spark assigns pieces to the plan's slots by rank. The plan's
size depends on the sequence length rather than the corpus size, and the plan is global rather than
per shard.

Planning first applies the reduction from Martello and Toth, "Lower bounds and reduction procedures
for the bin packing problem" (1990), then packs the remaining pieces with best-fit decreasing.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import quote_column_names
from tallyhouse.operators.ordering import assign_surrogate_keys
from tallyhouse.storage.scratch import stage

SEQUENCE_TOKENS = 4096

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


class PackingPattern(NamedTuple):
    """A number of ``sequences`` with the same ``contents``, given as ``(length, copies)`` pairs."""

    sequences: int
    contents: tuple[tuple[int, int], ...]


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Bin-pack the pieces, assigning each a ``sequence_id`` and a gapless ``offset``.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``, as returned by ``tokenize_pieces``.
    Other columns pass through, but existing ``sequence_id`` and ``offset`` columns are replaced.
    Ties are broken by ``doc_id`` and ``piece``. Duplicate rows each get a slot, and empty input
    returns no rows. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    sort_columns = ["length", "doc_id", "piece"]
    staged = stage(pieces.select(*sort_columns, F.struct("*").alias("row")), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(staged.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")

    fixed_patterns, remaining_counts = pack_dominant_sets(counts, capacity)
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(
            fixed_patterns + pack_best_fit_decreasing(remaining_counts, capacity)
        )
    )
    return (
        assign_surrogate_keys(staged, "rank", sort_columns, start=0)
        .join(F.broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            *[f"row.{name}" for name in quote_column_names(pieces.columns)],
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def pack_dominant_sets(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Return patterns guaranteed to be part of an optimal packing, and the remaining counts."""
    lengths = np.array(sorted(counts), int)
    remaining = np.array([counts[length] for length in lengths], int)
    fixed_patterns, changed = [], True
    while changed:
        changed = False
        for index in reversed(range(len(lengths))):
            while remaining[index] and (
                dominant_set := _find_dominant_set(lengths, remaining, index, capacity)
            ):
                # A set stays dominant as other pieces are removed, so pack all its copies at once.
                indices, copies = np.unique(
                    np.searchsorted(lengths, dominant_set), return_counts=True
                )
                n_sequences = int((remaining[indices] // copies).min())
                remaining[indices] -= n_sequences * copies
                fixed_patterns.append(
                    PackingPattern(
                        n_sequences, tuple(Counter(map(int, dominant_set)).items())
                    )
                )
                changed = True
    return fixed_patterns, {
        int(length): int(count) for length, count in zip(lengths, remaining) if count
    }


def _find_dominant_set(
    lengths: np.ndarray, counts: np.ndarray, index: int, capacity: int
) -> list[int]:
    """Find a set that dominates every other set containing a piece of ``lengths[index]``.

    Returns up to three lengths, starting with that piece, or an empty list if none is found.

    Set A dominates set B if B's pieces can be grouped so that each group fits in the space of a
    distinct piece of A. Swapping them then never requires an extra sequence.
    """
    piece_length = lengths[index]
    free_space = capacity - lengths[index]
    candidate_counts = counts[: np.searchsorted(lengths, free_space, "right")].copy()
    candidate_counts[index : index + 1] -= 1
    candidates = np.repeat(
        lengths[: len(candidate_counts)], np.minimum(candidate_counts, 3)
    )
    if len(candidates) == 0:
        return [piece_length]
    longest = candidates[-1]
    if longest == free_space:
        return [piece_length, longest]
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return []

    # At most two more pieces fit. A pair is dominated if its shorter piece also fits alongside the
    # longest candidate, or if its total length does not exceed that candidate's.
    n_shorter = np.searchsorted(candidates[:-1], free_space - longest, "right")
    longer = candidates[n_shorter:]
    pair_indices = np.searchsorted(longer, free_space - longer, "right") - 1
    has_pair = pair_indices > np.arange(len(longer))
    if (longer[has_pair] + longer[pair_indices[has_pair]] > longest).any():
        return []
    return [piece_length, longest, *candidates[:n_shorter][-1:]]


def pack_best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence with enough free space."""
    patterns_by_free_space: list[tuple[int, PackingPattern]] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(patterns_by_free_space, (length,))
            fits = index < len(patterns_by_free_space)
            free_space, pattern = (
                patterns_by_free_space.pop(index)
                if fits
                else (capacity, PackingPattern(remaining, ()))
            )
            # A sequence remains the best fit while it has space, so add as many copies as possible.
            copies = min(free_space // length, remaining)
            n_filled = min(pattern.sequences, remaining // copies)
            remaining -= n_filled * copies
            contents = (*pattern.contents, (length, copies))
            insort(
                patterns_by_free_space,
                (free_space - copies * length, PackingPattern(n_filled, contents)),
            )
            if fits and n_filled < pattern.sequences:
                insort(
                    patterns_by_free_space,
                    (
                        free_space,
                        PackingPattern(pattern.sequences - n_filled, pattern.contents),
                    ),
                )
    return [pattern for _, pattern in patterns_by_free_space]


def _build_slot_table(patterns: Sequence[PackingPattern]) -> pa.Table:
    """Map each length in each pattern to a range of ranks among all pieces sorted by length.

    The table size is bounded: each length adds at most three patterns, and each pattern has fewer
    than ``sqrt(2 * capacity)`` lengths.
    """
    slots, sequence_id = [], 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.contents:
            slots.append(
                (length, pattern.sequences * copies, copies, sequence_id, offset)
            )
            offset += length * copies
        sequence_id += pattern.sequences
    lengths, piece_counts, *placement_columns = (
        np.array(sorted(slots), np.int64).reshape(-1, 5).T
    )
    end_ranks = np.cumsum(piece_counts)
    return pa.table(
        [lengths, end_ranks - piece_counts, end_ranks, *placement_columns],
        names=_SLOT_COLUMNS,
    )
