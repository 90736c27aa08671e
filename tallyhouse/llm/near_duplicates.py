"""Near-duplicate detection using MinHash LSH, a Bayesian filter and exact Jaccard verification.

Documents with identical shingle sets are collapsed into one node. Nodes that share a band are
candidates; their signatures are compared in batches inside the join. The remaining pairs are
verified exactly: first with a bound on their set difference, which avoids fetching the shingle sets
of pairs just below the threshold, and then on the full sets.

Buckets are never expanded into all pairs. Each pass samples a few pivot nodes per bucket, compares
them with the nodes in other components, and then removes them. A bucket is resolved once it has a
single component left, so a large near-duplicate cluster costs only a few comparisons per member.
The pivot count grows with each pass until all buckets are resolved, so no candidate is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    map_text_chunks,
    quote_column_names,
    stage_and_clean_shuffle,
    select_doc_text,
    uniform,
)
from tallyhouse.llm.minhash import SKETCH_SCHEMA, MinHash
from tallyhouse.operators.components import connected_components, relabel
from tallyhouse.storage.scratch import stage

# Expected number of pivots per bucket in the first pass, and its growth factor per pass.
INITIAL_PIVOTS = 4
PIVOT_GROWTH = 32

# Buckets are split into tiles of about this many nodes by this many pivots, one join key per tile.
TILE_NODES = 256

_MEMBER_COLUMNS = ("bucket", "doc_id", "component", "sketch")


def group_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle
    yields one shingle, and long texts are not truncated. A null or blank text has no shingles and
    matches nothing. Rows that share an id are treated as one document, matched on any of its texts.
    Rows with a null id match nothing and are kept, with a null ``component_id``. Other columns are
    ignored.
    """
    texts = select_doc_text(docs)
    sketches = stage(map_text_chunks(texts, minhash.sketch, SKETCH_SCHEMA), "sketches")
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    digest_groups = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("a"), F.count("*").alias("n")
    )
    exact_duplicates = stage(
        valid_sketches.join(
            stage(digest_groups.filter("n > 1"), "copied-sets"), "digest"
        )
        .filter("doc_id != a")
        .select("a", "doc_id", "digest"),
        "copies",
    )
    nodes = valid_sketches.join(exact_duplicates, ["doc_id", "digest"], "left_anti")
    labels = _find_components(
        nodes, exact_duplicates.selectExpr("a", "doc_id AS b"), texts, minhash
    )

    min_ids = stage(
        labels.groupBy("component").agg(F.min("node").alias("first")), "groups"
    )
    canonical_ids = labels.join(min_ids, "component").selectExpr(
        "node AS doc_id", "first"
    )
    return sketches.join(canonical_ids, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("first", "doc_id").alias("component_id"),
        F.expr("first IS NULL OR first = doc_id").alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Drop near duplicates and deduplicate on ``(doc_id, text)``, preserving all columns."""
    duplicate_ids = (
        group_near_duplicates(docs, minhash).filter("NOT kept").select("doc_id")
    )
    retained_docs = docs.join(
        stage_and_clean_shuffle(duplicate_ids, "near-copies"), "doc_id", "left_anti"
    )
    return retained_docs.dropDuplicates(["doc_id", "text"]).select(
        quote_column_names(docs.columns)
    )


def _find_components(
    nodes: DataFrame, known: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has a discovered or ``known`` edge."""
    members = stage_and_clean_shuffle(_find_candidate_buckets(nodes), "buckets")
    candidates = texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    shingle_sets = map_text_chunks(
        candidates, minhash.shingle_sets, "doc_id long, shingles array<long>"
    )
    shingle_sets = stage_and_clean_shuffle(shingle_sets, "shingle-sets")

    pivots = INITIAL_PIVOTS
    edges = _find_verified_edges(members, pivots, shingle_sets, minhash)
    labels = merges = connected_components(edges.unionByName(known))
    while not (members := _get_remaining_members(members, pivots, merges)).isEmpty():
        # Few nodes remain after a pass, so later passes shuffle only their shingle sets.
        remaining_nodes = members.select("doc_id", "component").distinct()
        shingle_sets = stage_and_clean_shuffle(
            shingle_sets.drop("component").join(remaining_nodes, "doc_id"),
            "shingle-sets",
        )
        eligible_nodes = stage_and_clean_shuffle(
            _filter_by_shingle_overlap(shingle_sets, minhash), "hopeful-nodes"
        )
        members = _find_unresolved_buckets(
            members.join(eligible_nodes, "doc_id", "left_semi")
        )
        if members.isEmpty():
            break
        pivots *= PIVOT_GROWTH
        merges = connected_components(
            _find_verified_edges(members, pivots, shingle_sets, minhash)
        )
        if not merges.isEmpty():
            new_labels = merges.join(labels, "node", "left_anti")
            labels = stage(
                relabel(labels, "component", merges).unionByName(new_labels), "labels"
            )
    return labels


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of LSH buckets with multiple nodes, each node in its own component."""
    sketch = F.struct("signature", "parities", "n_shingles").alias("sketch")
    node_buckets = nodes.select("doc_id", F.explode("bands").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.min("doc_id").alias("main"))
        .filter("size > 1")
    )
    return (
        node_buckets.join(
            stage_and_clean_shuffle(shared_buckets, "shared-bands"), "bucket"
        )
        .join(nodes.select("doc_id", sketch), "doc_id")
        .withColumns({"component": F.col("doc_id"), "main_size": F.lit(1)})
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets, with the largest component as ``main``."""
    members = members.select(*_MEMBER_COLUMNS)
    buckets = (
        members.groupBy("bucket", F.col("component").alias("main"))
        .agg(F.count("*").alias("main_size"))
        .groupBy("bucket")
        .agg(
            F.sum("main_size").alias("size"),
            F.max(F.struct("main_size", "main")).alias("top"),
        )
        .select("bucket", "size", "top.*")
        .filter("size > main_size")
    )
    buckets = stage_and_clean_shuffle(buckets, "bucket-sizes")
    return stage_and_clean_shuffle(members.join(buckets, "bucket"), "buckets")


def _is_pivot(pivots: int) -> Column:
    """Sample pivots consistently across buckets, so that bands produce the same candidate pairs."""
    return uniform("doc_id", F.lit(pivots)) * F.col("size") < pivots


def _get_remaining_members(
    members: DataFrame, pivots: int, merges: DataFrame
) -> DataFrame:
    """Drop this pass's pivots, apply its merges and return the members of unresolved buckets."""
    return _find_unresolved_buckets(
        relabel(members.filter(~_is_pivot(pivots)), "component", merges)
    )


def _filter_by_shingle_overlap(shingle_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the nodes that share enough shingles with the union of all other components.

    Only these nodes can gain an edge. This prunes, in linear time, large buckets of documents that
    share one passage but little else.
    """
    shingles = shingle_sets.select(
        "doc_id",
        "component",
        F.size("shingles").alias("n"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("component") != F.max("component")).alias("shared"))
        .filter("shared")
    )
    return (
        shingles.join(
            stage_and_clean_shuffle(shared_shingles, "shared-shingles"),
            "shingle",
            "left_semi",
        )
        .groupBy("doc_id", "n")
        .count()
        .filter(minhash.reached(F.col("count"), F.col("n")))
        .select("doc_id")
    )


def _plausible_pairs(members: DataFrame, pivots: int, minhash: MinHash) -> DataFrame:
    """Return the pivot-node pairs from different components that pass the sketch filters."""
    size = F.col("size")
    main_size = F.col("main_size")
    in_main = F.col("component") == F.col("main")
    # Split each bucket into two sides: its main component and the remaining nodes. The main side
    # is compared only with pivots from other components.
    main_side = F.col("main_side")
    side_nodes = F.when(main_side, main_size).otherwise(size - main_size)
    side_pivots = F.when(main_side, size - main_size).otherwise(size) * F.least(
        pivots / size, F.lit(1)
    )
    tile_rows, tile_columns = (
        F.ceil(count / TILE_NODES) for count in (side_nodes, side_pivots)
    )
    node = F.struct("doc_id", "component")

    tiled_nodes = members.withColumn("main_side", in_main).select(
        "bucket",
        main_side,
        F.pmod(F.xxhash64("doc_id"), tile_rows).alias("row"),
        F.explode(F.sequence(F.lit(0), tile_columns - 1)).alias("column"),
        node.alias("node"),
        F.col("sketch").alias("own"),
    )
    target_sides = F.when(in_main, F.lit([False])).otherwise(F.lit([False, True]))
    pivot_members = members.filter(_is_pivot(pivots)).withColumn(
        "main_side", F.explode(target_sides)
    )
    tiled_pivots = pivot_members.select(
        "bucket",
        main_side,
        F.explode(F.sequence(F.lit(0), tile_rows - 1)).alias("row"),
        F.pmod(F.xxhash64("doc_id"), tile_columns).alias("column"),
        node.alias("pivot"),
        F.col("sketch").alias("other"),
    )
    return (
        tiled_nodes.join(tiled_pivots, ["bucket", "main_side", "row", "column"])
        .filter("node.component != pivot.component")
        .filter(minhash.plausible(F.col("own.signature"), F.col("other.signature")))
        .filter(minhash.within_reach(F.col("own"), F.col("other")))
        .select(
            F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")
        )
        .selectExpr(
            "a.doc_id AS a_id",
            "b.doc_id AS b_id",
            "a.component AS a",
            "b.component AS b",
        )
        .distinct()
    )


def _find_verified_edges(
    members: DataFrame, pivots: int, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return one pass's edges ``(a, b)`` between components, verified on the full shingle sets."""
    pairs = stage_and_clean_shuffle(
        _plausible_pairs(members, pivots, minhash), "plausible-pairs"
    )
    shingle_sets = shingle_sets.select("doc_id", "shingles")
    return stage_and_clean_shuffle(
        pairs.join(shingle_sets.toDF("a_id", "a_set"), "a_id")
        .join(shingle_sets.toDF("b_id", "b_set"), "b_id")
        .withColumn("common", F.size(F.array_intersect("a_set", "b_set")))
        .filter(
            minhash.reached(
                F.col("common"), F.expr("size(a_set) + size(b_set) - common")
            )
        )
        .select("a", "b"),
        "links",
    )
