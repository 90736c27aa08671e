"""Storage jobs that run on a snapshot of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.snapshot import read_input
from tallyhouse.storage.clustering import describe_clustering, write_clustered
from tallyhouse.storage.scratch import new_scratch_path


def write_clustered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the sales history clustered by product, and return clustering statistics per date."""
    extracted_df = read_input(spark, data_dir, "sales_extracted")
    path = new_scratch_path(spark, "clustered-sales")
    write_clustered(extracted_df, path, from_files=True)
    return describe_clustering(spark.read.schema(extracted_df.schema).parquet(path))
