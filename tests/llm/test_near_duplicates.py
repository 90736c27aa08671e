"""Tests for near-duplicate grouping against a brute-force reference, and for Bayesian pruning."""

from __future__ import annotations

from itertools import combinations
from random import Random

from pyspark.sql import functions as F

from tallyhouse.llm import near_duplicates, queries, sql
from tallyhouse.llm.frames import map_text_chunks, select_doc_text
from tallyhouse.llm.minhash import SKETCH_SCHEMA, MinHash
from tallyhouse.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    create_corpus_df,
    generate_text,
    words_of,
)
from tests.rows import values


def brute_force_near_duplicates(rows, width):
    def get_shingles(text):
        words = words_of((text or "").encode().lower().decode())
        starts = range(max(len(words) - width + 1, 1))
        return {tuple(words[i : i + width]) for i in starts} - {()}

    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 5 * len(left & right) >= 4 * len(left | right):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    )


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = words_of(text)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = str(rng.random())
    return " ".join(words)


def test_groups_match_brute_force_for_chains_borderline_pairs_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_NODES", 8)
    rng = Random(1)
    chain_words = words_of(generate_text(1, 200))
    texts = [" ".join(chain_words[i : i + 100]) for i in range(0, 100, 10)]
    texts += [
        apply_random_edits(generate_text(2, 120), rng.randrange(1, 4), rng)
        for _ in range(120)
    ]
    texts += [
        generate_text(3, 60) + " " + generate_text(100 + i, 14) for i in range(60)
    ]
    texts += [generate_text(4, 30)] * 50 + [
        generate_text(4, 30).upper(),
        "É b",
        "é B",
        "é b",
        *EDGE_CASE_TEXTS * 2,
    ]
    # These two slices have Jaccard similarities to the full text of just below 0.8 and exactly 0.8.
    texts += [
        " ".join(words_of(generate_text(5, 104))[span])
        for span in (slice(83), slice(20, 104))
    ]
    texts.append(generate_text(5, 104))
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert values(
        group_near_duplicates(create_corpus_df(spark, rows))
    ) == brute_force_near_duplicates(rows, 5)


def test_large_group_needs_few_comparisons_per_document(spark, monkeypatch):
    pair_counts = []
    original_plausible_pairs = near_duplicates._plausible_pairs

    def spy_plausible_pairs(*args):
        pair_counts.append(original_plausible_pairs(*args).count())
        return original_plausible_pairs(*args)

    monkeypatch.setattr(near_duplicates, "_plausible_pairs", spy_plausible_pairs)
    rng = Random(2)
    rows = [
        (doc_id, apply_random_edits(generate_text(1, 200), 1, rng))
        for doc_id in range(1000)
    ]
    assert (
        values(group_near_duplicates(create_corpus_df(spark, rows)), "component_id")
        == [(0,)] * 1000
    )
    assert sum(pair_counts) < 25 * len(rows)


def test_drop_near_duplicates_preserves_columns_and_deduplicates_identical_rows(spark):
    long_text = generate_text(1, 200_000)
    short_text = generate_text(2, 30)
    rows = [
        (1, long_text),
        (2, long_text + " more"),
        (3, short_text),
        (3, short_text),
        (None, short_text),
        (4, None),
    ]
    docs_df = create_corpus_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id") == [(None,), (1,), (3,), (4,)]


def test_signatures_keep_pairs_at_threshold_and_prune_dissimilar_pairs(spark):
    minhash, rows = MinHash(shingle_words=1), []
    for i in range(300):
        words = words_of(generate_text(i, 100))
        rows += [
            (3 * i + variant, " ".join(words[:size]))
            for variant, size in enumerate((100, 80, 40))
        ]
    sketches_df = map_text_chunks(
        select_doc_text(create_corpus_df(spark, rows)), minhash.sketch, SKETCH_SCHEMA
    )
    triples_df = sketches_df.groupBy(F.expr("doc_id DIV 3")).agg(
        F.expr("sort_array(collect_list(struct(doc_id, signature))).signature AS own")
    )
    plausible_counts = [
        F.count_if(minhash.plausible(F.col("own")[0], F.col("own")[i])) for i in (1, 2)
    ]
    assert values(triples_df.agg(F.array(plausible_counts).alias("counts"))) == [
        ([300, 0],)
    ]


def test_lower_miss_probability_uses_more_bands_and_prunes_later():
    loose = MinHash(miss_probability=1e-2)
    strict = MinHash(miss_probability=1e-8)
    assert loose.bands < strict.bands
    assert all(map(int.__lt__, loose.most_disagreements(), strict.most_disagreements()))


def test_query_matches_reference_sql(spark, small_dir):
    groups_df = queries.near_duplicate_groups(spark, small_dir)
    assert_matches_sql(groups_df, sql.NEAR_DUPLICATE_GROUPS, small_dir)
