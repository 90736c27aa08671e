"""Finding benchmark items inside documents: a MinHash containment search, verified exactly.

A short item and a long document are dissimilar even if the one holds the other, so plain MinHash
would miss them. As in Zhu et al., "LSH Ensemble" (2016), the items are therefore partitioned by
size. For each partition a document is cut into blocks no larger than the partition's smallest item,
and an item is a candidate if one of its minimum hashes is also a block's.

If a document holds a share ``t`` of an item's shingles, each hash finds the pair with a probability
of at least ``t / 2``, however long the document is and wherever the shingles lie in it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import map_text_chunks, select_doc_text, valid_utf8_text
from tallyhouse.llm.ragged import (
    flatten_list_array,
    reduce_lists,
    to_list_array,
    matrix_to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from tallyhouse.llm.words import (
    deduplicate_hashes_per_text,
    odd_multipliers,
    split_normalized_words,
    rolling_hashes,
)
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.ordering import running_sum
from tallyhouse.storage.scratch import stage

_LEAK_SCHEMA = "doc_id long, text_hash long, item_id long, containment double"


@dataclass(frozen=True)
class ContainmentRule:
    """When a document leaks an item: if it has ``threshold`` of the item's distinct shingles.

    A shingle is ``shingle_words`` words, without regard to case and punctuation. An item with fewer
    words is no evidence of anything and never matches. A leak right at the threshold is missed with
    at most ``miss_probability``.

    The benchmark goes to the executors in shards of at most ``shard_hashes`` hashes plus one item,
    at up to 50 bytes a hash. Each shard takes one pass over the corpus, which isn't shuffled.
    """

    shingle_words: int = 5
    threshold: float = 0.5
    miss_probability: float = 1e-6
    shard_hashes: int = 4_000_000

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        if min(self.shingle_words, self.shard_hashes) < 1:
            raise ValueError("shingle_words and shard_hashes must be positive")

    @property
    def multipliers(self) -> np.ndarray:
        """One for each hash function that the miss probability calls for."""
        return odd_multipliers(
            math.ceil(math.log(self.miss_probability, 1 - self.threshold / 2))
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of the texts' shingles, in order, and each text's offsets."""
        words = split_normalized_words(texts)
        starts, offsets = words.windows(self.shingle_words)
        return (
            rolling_hashes(words.hashes(), starts, starts + self.shingle_words),
            offsets,
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Each ``doc_id`` and ``item_id`` with their exact ``containment``, where that is a leak.

    ``benchmark`` has ``item_id`` and ``text``. ``text_hash`` tells apart rows that share an id or
    have none. Null, empty and very short texts leak nothing; long ones are searched whole.
    """
    items = _shard_item_sketches(benchmark, rule)
    texts = select_doc_text(docs).withColumn("text_hash", F.xxhash64("text"))
    found = []
    for shard in range((items.agg(F.max("shard")).first()[0] or 0) + 1):
        index = _ShardIndex(items.filter(F.col("shard") == shard).toArrow(), rule)
        found.append(stage(map_text_chunks(texts, index.search, _LEAK_SCHEMA), "leaks"))
    return reduce(DataFrame.unionByName, found)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Per input row: ``doc_id``, ``contaminated``, ``item_ids`` and their top ``containment``.

    A clean row has no items and containment 0, as have all rows if the benchmark is empty. Each row
    is judged by its own text, even if its id is null or repeated. Other columns are ignored.
    """
    key = ["doc_id", "text_hash"]
    leaks = find_leaks(docs, benchmark, rule).groupBy(key)
    per_row = leaks.agg(
        F.collect_set("item_id").alias("items"), F.max("containment").alias("top")
    )
    rows = select_doc_text(docs).select("doc_id", F.xxhash64("text").alias("text_hash"))
    return join_null_safe(rows, per_row, key).select(
        "doc_id",
        F.col("top").isNotNull().alias("contaminated"),
        F.sort_array(F.coalesce("items", F.array())).alias("item_ids"),
        F.coalesce("top", F.lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """The rows that leak no item, with all their columns."""
    leaks = find_leaks(docs, benchmark, rule).selectExpr(
        "doc_id AS leak_id", "text_hash"
    )
    same_text = F.xxhash64(valid_utf8_text()) == leaks["text_hash"]
    return docs.join(
        leaks, F.col("doc_id").eqNullSafe(leaks["leak_id"]) & same_text, "left_anti"
    )


def _sketch_items(chunk: pa.RecordBatch, rule: ContainmentRule) -> dict:
    hashes, offsets = deduplicate_hashes_per_text(*rule.shingles(chunk["text"]))
    minima = [
        reduce_lists(np.minimum, hashes * multiplier, offsets)
        for multiplier in rule.multipliers
    ]
    return {
        "item_id": chunk["item_id"],
        "shingles": to_list_array(hashes.view(np.int64), offsets),
        "minima": matrix_to_list_array(np.stack(minima, axis=1).view(np.int64)),
    }


def _shard_item_sketches(benchmark: DataFrame, rule: ContainmentRule) -> DataFrame:
    """The items' sketches, in shards by size, so that a shard has few partitions."""
    sketches = map_text_chunks(
        benchmark.select(F.col("item_id").cast("long"), valid_utf8_text()),
        partial(_sketch_items, rule=rule),
        "item_id long, shingles array<long>, minima array<long>",
    )
    sized = stage(
        sketches.withColumn("size", F.size("shingles")).filter("size > 0"), "items"
    )
    summed = running_sum(
        sized, [], ["size", "item_id"], hashes=F.col("size") + F.size("minima")
    )
    return stage(
        summed.withColumn("shard", F.floor(F.col("hashes") / rule.shard_hashes)),
        "shards",
    )


class _SizePartition:
    """The minimum hashes of the items that have from ``block`` to ``2 * block - 1`` shingles."""

    def __init__(self, block: int, items: np.ndarray, minima: np.ndarray) -> None:
        order = np.argsort(minima, axis=None)
        self.block = block
        self.items = items[order // minima.shape[1]]
        self.offsets = run_offsets(minima.ravel()[order])
        self.keys = minima.ravel()[order[self.offsets[:-1]]]
        # Most lookups end at this table of the keys' low bits.
        self.present = np.zeros(1 << max(20, (16 * len(self.keys)).bit_length()), bool)
        self.present[self.keys & (len(self.present) - 1)] = True

    def find(self, minima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of the minima that are keys, and the numbers of those keys."""
        places = np.flatnonzero(self.present[minima & (len(self.present) - 1)])
        numbers = np.searchsorted(self.keys, minima[places])
        equal = self.keys.take(numbers, mode="clip") == minima[places]
        return places[equal], numbers[equal]

    def holders(self, numbers: np.ndarray) -> np.ndarray:
        """The items that have any of these keys."""
        numbers = np.unique(numbers)
        starts = self.offsets[numbers]
        return self.items[concat_ranges(starts, self.offsets[numbers + 1] - starts)]


class _ShardIndex:
    """One shard of the benchmark, as the tasks search it."""

    def __init__(self, items: pa.Table, rule: ContainmentRule) -> None:
        self.rule = rule
        self.item_ids = items["item_id"].combine_chunks()
        self.shingles, self.offsets = flatten_list_array(
            items["shingles"].combine_chunks()
        )
        self.sizes = np.diff(self.offsets)
        minima = flatten_list_array(items["minima"].combine_chunks())[0].reshape(
            -1, len(rule.multipliers)
        )
        blocks = 1 << np.log2(self.sizes).astype(int)
        self.partitions = [
            _SizePartition(
                int(block), np.flatnonzero(blocks == block), minima[blocks == block]
            )
            for block in np.unique(blocks)
        ]

    def search(self, chunk: pa.RecordBatch) -> dict:
        """The leaks of a chunk of documents."""
        hashes, offsets = self.rule.shingles(chunk["text"])
        texts, partitions, keys = self._collisions(hashes, offsets)
        rows, items, shares = [], [], []
        runs = run_offsets(texts)
        for hits in map(slice, runs, runs[1:]):
            text = texts[hits.start]
            holders = [
                partition.holders(keys[hits][partitions[hits] == number])
                for number, partition in enumerate(self.partitions)
            ]
            candidates = np.unique(np.concatenate(holders))
            contained = self._containment(
                candidates, hashes[offsets[text] : offsets[text + 1]]
            )
            leaked = contained >= self.rule.threshold
            rows += [text] * leaked.sum()
            items += candidates[leaked].tolist()
            shares += contained[leaked].tolist()
        return {
            **{
                name: chunk[name].take(np.array(rows, int))
                for name in ("doc_id", "text_hash")
            },
            "item_id": self.item_ids.take(np.array(items, int)),
            "containment": shares,
        }

    def _collisions(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The text, partition and key wherever a block's minimum is an item's, ordered by text."""
        # Each partition's blocks are made of those of the partition before it.
        layouts, finer = [], 1
        for partition in self.partitions:
            step = partition.block // finer
            finer = partition.block
            counts = -(-np.diff(offsets) // step)
            starts = concat_ranges(offsets[:-1], counts, step)
            offsets = lengths_to_offsets(counts)
            layouts.append((partition, starts, parent_indices(offsets)))

        found = [np.zeros((3, 0), int)]
        permuted = np.empty_like(hashes)
        for multiplier in self.rule.multipliers:
            minima = np.multiply(hashes, multiplier, out=permuted)
            for number, (partition, starts, texts) in enumerate(layouts):
                minima = np.minimum.reduceat(minima, starts)
                places, keys = partition.find(minima.view(np.int64))
                found.append(
                    np.stack([texts[places], np.full(len(keys), number), keys])
                )
        collisions = np.concatenate(found, axis=1)
        return collisions[:, np.argsort(collisions[0])]

    def _containment(self, items: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The exact share of each item's shingles that are among one document's hashes."""
        own = np.sort(hashes.view(np.int64))
        sizes = self.sizes[items]
        wanted = self.shingles[concat_ranges(self.offsets[items], sizes)]
        held = own.take(np.searchsorted(own, wanted), mode="clip") == wanted
        return reduce_lists(np.add, held, lengths_to_offsets(sizes)) / sizes
