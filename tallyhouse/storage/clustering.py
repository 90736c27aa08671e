"""Cluster files by product to enable data skipping with Parquet statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import repartition_by_range
from tallyhouse.storage.sinks import write_partitioned

ROWS_PER_FILE = 5_000_000


def write_clustered(
    df: DataFrame,
    path: str,
    partition_by: str = "extraction_date",
    sort_by: str = "product_id",
    rows_per_file: int = ROWS_PER_FILE,
    from_files: bool = False,
) -> None:
    """Overwrite a dataset with sorted files whose key ranges in a partition share only endpoints.

    A skewed date or product is split across tasks and files. Set ``from_files`` if ``df`` is read
    directly from Parquet: file position then breaks ties, spreading even exact duplicates evenly.
    """
    sort_columns = [partition_by, sort_by]
    tiebreaker = (
        F.hash("_metadata.file_path", "_metadata.row_index") if from_files else None
    )
    sorted_df = repartition_by_range(df, sort_columns, tiebreaker).sortWithinPartitions(
        sort_columns
    )
    write_partitioned(sorted_df, path, partition_by, maxRecordsPerFile=rows_per_file)


def describe_clustering(sales_df: DataFrame) -> DataFrame:
    """Return row, product, file and overlap counts per date for sales read directly from files.

    Two files overlap when each one's minimum product id is less than the other's maximum.
    """
    with_file_df = sales_df.select(
        "extraction_date", "product_id", F.col("_metadata.file_name").alias("file_name")
    )
    daily_stats_df = with_file_df.groupBy("extraction_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.min("product_id").alias("min_product_id"),
        F.max("product_id").alias("max_product_id"),
    )
    file_ranges_df = with_file_df.groupBy("extraction_date", "file_name").agg(
        F.min("product_id").alias("low"), F.max("product_id").alias("high")
    )
    return daily_stats_df.join(_count_overlaps(file_ranges_df), "extraction_date")


def _count_overlaps(file_ranges_df: DataFrame) -> DataFrame:
    """Count overlaps with a sweep line: a file's product id range overlaps those open at its start."""

    def make_event(column: str, delta: int):
        return F.struct(F.col(column).alias("at"), F.lit(delta).alias("step"))

    events = F.when(
        F.col("low") < F.col("high"),
        F.array(make_event("low", 1), make_event("high", -1)),
    )
    preceding_window = (
        Window.partitionBy("extraction_date")
        .orderBy("at", "step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        file_ranges_df.select(
            "extraction_date", F.inline(events.otherwise(F.array(make_event("low", 0))))
        )
        .withColumn(
            "open_files", F.coalesce(F.sum("step").over(preceding_window), F.lit(0))
        )
        .filter(F.col("step") >= 0)
        .groupBy("extraction_date")
        .agg(
            F.count("*").alias("file_count"),
            F.sum("open_files").alias("overlapping_files"),
        )
    )
