"""Test the n-gram containment search against a brute-force reference."""

from __future__ import annotations

import re
from random import Random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import (
    ContainmentRule,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.llm.texts import EDGE_CASE_TEXTS, create_corpus_df, generate_text, words_of
from tests.rows import create_df, values


def benchmark(spark, items):
    return create_df(spark, "item_id long, text string", *items)


def brute_force_overlaps(docs, items):
    def get_shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    docs, items = (
        [(row_id, get_shingles(text)) for row_id, text in rows]
        for rows in (docs, items)
    )
    return sorted(
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in docs
        for item_id, item_shingles in items
        if item_shingles and 2 * len(item_shingles & doc_shingles) >= len(item_shingles)
    )


def test_partial_overlaps_match_brute_force_across_item_sizes_and_shards(spark):
    rng = Random(1)
    items = [
        (item_id, generate_text(item_id, size))
        for item_id, size in enumerate([4, 5, 6, 8, 14, 20, 37, 70, 300])
    ]
    docs = []
    for doc_id in range(300):
        item_words = words_of(rng.choice(items)[1])
        doc_words = item_words[: rng.randint(len(item_words) // 3, len(item_words))]
        doc_words.insert(
            rng.randint(0, len(doc_words)),
            generate_text(1000 + doc_id, rng.choice([1, 30, 2000])),
        )
        docs.append((doc_id, " ".join(doc_words)))
    rule = ContainmentRule(shard_hashes=400)
    leaks_df = find_leaks(
        create_corpus_df(spark, docs), benchmark(spark, [*items, (99, None)]), rule
    )
    expected = brute_force_overlaps(docs, items)
    assert (
        values(leaks_df, "doc_id", "item_id", "containment") == expected
        and len(expected) > 80
    )


@pytest.mark.usefixtures("as_if_large")
def test_checks_full_text_of_each_row_independently(spark):
    item_text = generate_text(1, 12)
    obfuscated_text = "word " * 1_000_000 + item_text.upper().replace(" ", ",\n")
    rows = [
        (1, obfuscated_text),
        (1, "clean"),
        (None, item_text),
        (None, "clean"),
        (2, item_text),
        (2, item_text),
    ]
    docs_df = create_corpus_df(spark, rows + [(3, text) for text in EDGE_CASE_TEXTS])
    benchmark_df = benchmark(spark, [(8, item_text), (7, item_text), (7, item_text)])
    results = values(flag_contaminated(docs_df, benchmark_df))
    assert [row for row in results if row[1]] == [
        (doc_id, True, [7, 8], 1) for doc_id in (None, 1, 2, 2)
    ]
    assert results[0] == (None, False, [], 0) and len(results) == len(rows) + len(
        EDGE_CASE_TEXTS
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and clean_df.count() == 2 + len(
        EDGE_CASE_TEXTS
    )


def test_empty_benchmark_flags_nothing(spark):
    flagged_df = flag_contaminated(
        create_corpus_df(spark, [(1, generate_text(1, 20))]), benchmark(spark, [])
    )
    assert values(flagged_df) == [(1, False, [], 0)]


def test_contamination_query_matches_brute_force(spark, small_dir):
    docs = values(queries.read_corpus(spark, small_dir), "doc_id", "text")
    expected = brute_force_overlaps(
        docs, values(queries.read_corpus(spark, small_dir, "benchmark"))
    )
    flagged_df = queries.benchmark_contamination(spark, small_dir)
    actual = values(flagged_df.selectExpr("doc_id", "explode(item_ids)"))
    assert actual == [leak[:2] for leak in expected] != []
