"""Tests for sequence packing: optimality of the dominance reduction and token ID round trips."""

from __future__ import annotations

from collections import Counter
from functools import cache
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import frames, queries
from tallyhouse.llm.packing import (
    assemble_sequences,
    pack_best_fit_decreasing,
    pack_dominant_sets,
    pack_pieces,
)
from tallyhouse.llm.tokens import tokenize_pieces, get_tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS, create_corpus_df, generate_text
from tests.rows import create_df, values


def compute_min_sequence_count(lengths, capacity):
    @cache
    def solve(remaining):
        candidates = []
        for i, length in enumerate(remaining):
            num_sequences, fill = solve(remaining[:i] + remaining[i + 1 :])
            fits = fill + length <= capacity
            candidates.append(
                (num_sequences, fill + length) if fits else (num_sequences + 1, length)
            )
        return min(candidates, default=(0, capacity))

    return solve(tuple(sorted(lengths)))[0]


def contents(patterns):
    return [
        [length for length, copies in pattern.contents for _ in range(copies)]
        for pattern in patterns
        for _ in range(pattern.sequences)
    ]


def test_packing_dominant_sets_preserves_optimal_sequence_count():
    rng, size_counts = Random(1), Counter()
    for _ in range(600):
        lengths = [rng.randint(rng.choice([1, 8, 12]), 35) for _ in range(9)]
        fixed, remainder = pack_dominant_sets(Counter(lengths), 50)
        fixed, remaining_lengths = contents(fixed), list(Counter(remainder).elements())
        assert sorted(sum(fixed, remaining_lengths)) == sorted(lengths) and all(
            sum(seq) <= 50 for seq in fixed
        )
        assert len(fixed) + compute_min_sequence_count(
            remaining_lengths, 50
        ) == compute_min_sequence_count(lengths, 50)
        size_counts.update(map(len, fixed))
    assert min(size_counts[size] for size in (1, 2, 3)) > 20


def test_best_fit_on_length_histogram_matches_per_piece_best_fit():
    rng = Random(2)
    for _ in range(100):
        lengths, fills = rng.choices(rng.sample(range(1, 41), 6), k=60), []
        for length in sorted(lengths, reverse=True):
            best_fill = max((fill for fill in fills if fill + length <= 40), default=0)
            fills = list((Counter(fills) - Counter([best_fill])).elements()) + [
                best_fill + length
            ]
        assert sorted(
            map(sum, contents(pack_best_fit_decreasing(Counter(lengths), 40)))
        ) == sorted(fills)


def test_packing_plan_does_not_grow_with_piece_count():
    fixed, remainder = pack_dominant_sets({n: 10**12 // n for n in range(1, 513)}, 512)
    assert len(fixed + pack_best_fit_decreasing(remainder, 512)) <= 3 * 512


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_round_trip_through_packed_sequences(spark, monkeypatch, name):
    monkeypatch.setattr(frames, "CHUNK_BYTES", 500)
    texts = [
        *EDGE_CASE_TEXTS,
        "It's <|endoftext|>! a\x01b \x01 ΟΔΟΣ e ́",
        generate_text(0, 20_000),
    ]
    texts += [generate_text(i % 7, i) for i in range(40)] + ["tie"] * 30
    pieces_df = tokenize_pieces(
        create_corpus_df(spark, list(enumerate(texts))), get_tokenizer_path(name), 64, 1
    )
    packed_df = pack_pieces(pieces_df, 64)
    rows = values(
        packed_df, "doc_id", "piece", "start", "length", "sequence_id", "offset"
    )
    sequence_rows = values(assemble_sequences(packed_df), "sequence_id", "ids")
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids in sequence_rows
    }
    assert max(map(len, sequences.values())) == 64

    restored_ids = [[] for _ in texts]
    for doc_id, piece, start, length, sequence_id, offset in rows:
        assert start == 64 * piece == len(restored_ids[doc_id])
        restored_ids[doc_id] += sequences[sequence_id][offset : offset + length]
    encode = Tokenizer.from_file(get_tokenizer_path(name)).encode
    assert restored_ids == [
        encode(text or "", add_special_tokens=False).ids + [1] for text in texts
    ]


def test_packs_duplicate_pieces_and_rejects_oversized_pieces(spark):
    schema_ddl = (
        "doc_id long, piece int, length long, rank string, row string, offset string"
    )
    pieces_df = create_df(spark, schema_ddl, *[(None, 0, 4, "a", "b", "c")] * 3)
    placements = values(
        pack_pieces(pieces_df, 8), "rank", "row", "sequence_id", "offset"
    )
    assert (
        sorted(offset for *_, offset in placements) == [0, 0, 4]
        and len(set(placements)) == 3
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(pieces_df, 3)


def test_sample_corpus_sequence_count_is_near_lower_bound(spark, medium_dir):
    pieces_pdf = (
        queries.packed_sequences(spark, medium_dir).toPandas().sort_values("offset")
    )
    sequences = pieces_pdf.groupby("sequence_id")["length"]
    assert (sequences.cumsum() - pieces_pdf["length"] == pieces_pdf.offset).all()
    assert (
        sequences.sum().max() <= 4096
        and len(sequences) <= pieces_pdf["length"].sum() // 4096 + 2
    )
