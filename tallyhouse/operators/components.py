"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020), with
leaders chosen up to two hops away, so that a star of any size contracts in one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup
from tallyhouse.storage.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` and its ``component`` label for undirected edges ``(a, b)``.

    Each iteration merges every node into a nearby one, chosen by a reseeded hash, until no edges
    remain. Components shrink by a constant fraction regardless of shape, so even a long chain
    takes only O(log n) iterations. Each iteration is staged in shared storage to truncate lineage.
    """
    edges = stage(_simplify_edges(edges), "edges")
    mappings = []
    while not edges.isEmpty():
        leaders = stage(_choose_leaders(edges, seed=len(mappings)), "leaders")
        mappings.append(leaders)
        edges = stage(
            _simplify_edges(relabel(relabel(edges, "a", leaders), "b", leaders, edges)),
            "edges",
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for leaders in reversed(mappings):
        labels = stage(relabel(leaders, "component", labels), "labels")
    return labels.select("node", "component")


def relabel(
    df: DataFrame, column: str, labels: DataFrame, counted_in: DataFrame | None = None
) -> DataFrame:
    """Replace each value of ``column`` that is a ``node`` in ``labels`` with its ``component``."""
    mapping = labels.select(
        F.col("node").alias(column), F.col("component").alias("_moved")
    )
    joined_df = join_lookup(df, mapping, [column], counted_in=counted_in)
    return joined_df.withColumn(column, F.coalesce("_moved", column)).drop("_moved")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges.filter(F.col("a") != F.col("b")).select(endpoints).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader via its lowest-hash neighbour.

    The leader is the lowest-hash node among that neighbour and the nodes adjacent to it.
    """

    def build_sort_key(column: str):
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("hash"), F.col(column).alias("id")
        )

    symmetric_edges = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "other")
    )
    min_neighbours = stage(
        symmetric_edges.groupBy("node")
        .agg(F.min(build_sort_key("other")).alias("lowest"))
        .select(
            "node",
            "lowest.id",
            F.least("lowest", build_sort_key("node"))["id"].alias("component"),
        ),
        "neighbours",
    )
    leaders = min_neighbours.select(F.col("node").alias("id"), "component")
    return join_lookup(
        min_neighbours.select("node", "id"), leaders, ["id"], "inner"
    ).drop("id")
