"""Test which rows are repartitioned before a date-partitioned write."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyhouse.sizes import ROWS_PER_TASK_SETTING
from tallyhouse.storage.bulk import bulk_settings, repartition_stored_rows
from tests.rows import session_settings, values


def test_repartitioning_stages_only_late_arriving_rows(spark, tmp_path):
    day_expr = "if(id % 5 = 0, nullif(id DIV 5 % 40 + 10, 17), id DIV 1000) AS day"
    spark.range(10_000, numPartitions=10).selectExpr("id", day_expr).write.parquet(
        f"{tmp_path}/rows"
    )
    df = spark.read.parquet(f"{tmp_path}/rows").filter("id > 0")
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "1000"}), bulk_settings(spark):
        repartitioned_df = repartition_stored_rows(df, "day")
        day_partition_pairs = set(
            values(repartitioned_df.select("day", F.spark_partition_id()))
        )
    staged_files = set(repartitioned_df.inputFiles()) - set(df.inputFiles())
    assert (
        spark.read.parquet(*staged_files).count() == 1999
        and len(day_partition_pairs) <= 90
    )
    assert values(repartitioned_df) == values(df)
