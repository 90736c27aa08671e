"""Exact medians for groups too large to process in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.storage.scratch import stage

# Adjacent bins differ by about 0.1%, so a key has at most 1.5 million bins and usually only a few.
_BINS_PER_DOUBLING = 700


def lower_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``median`` and ``row_count`` per key for a column of positive, finite values.

    For an even count, the median is the lower of the two middle values. A histogram first locates
    the bin containing the median rank, so only the distinct values in that bin need sorting.
    """
    bin_index = F.floor(F.log2(value_col) * _BINS_PER_DOUBLING)
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("rows"))
    binned_counts = stage(value_counts.withColumn("cell", bin_index), "value-counts")
    contains_rank = (F.col("rank") - F.col("below")).between(1, F.col("rows"))

    key_window = Window.partitionBy(*keys)
    median_bins = (
        binned_counts.groupBy(*keys, "cell")
        .agg(F.sum("rows").alias("rows"))
        .withColumn("row_count", F.sum("rows").over(key_window))
        .withColumn(
            "below", F.sum("rows").over(key_window.orderBy("cell")) - F.col("rows")
        )
        .withColumn("rank", F.shiftright(F.col("row_count") + 1, 1))
        .filter(contains_rank)
        .select(
            *keys, "cell", "row_count", (F.col("rank") - F.col("below")).alias("rank")
        )
    )
    bin_window = Window.partitionBy(*keys, "cell").orderBy(value_col)
    return (
        binned_counts.join(median_bins, [*keys, "cell"])
        .withColumn("below", F.sum("rows").over(bin_window) - F.col("rows"))
        .filter(contains_rank)
        .select(*keys, F.col(value_col).alias("median"), "row_count")
    )
