"""Tests for query plans on tables too large to fit in a single task."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import cleaning
from tallyhouse.operators.shares import split_for_aggregation, split_by_key_skew
from tallyhouse.operators.skew import ROWS_PER_SLICE_SETTING
from tallyhouse.plans.transform import transform_sales
from tallyhouse.sizes import ROWS_PER_TASK_SETTING
from tallyhouse.storage.bulk import (
    CODEC_SETTING,
    SPLIT_SETTING,
    bulk_settings,
    repartition_for_bulk_write,
)
from tests.rows import (
    NAN,
    extracted,
    create_df,
    lookup,
    get_physical_plan,
    sale,
    session_settings,
    values,
)


@pytest.fixture(autouse=True)
def small_tasks(spark: SparkSession) -> Iterator[None]:
    limits = {ROWS_PER_TASK_SETTING: "100", ROWS_PER_SLICE_SETTING: "40"}
    with session_settings(
        spark, {**limits, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


def count_rows_per_task(df: DataFrame) -> list[int]:
    table = df.withColumn("task", F.spark_partition_id()).toArrow()
    return table["task"].value_counts().field("counts").to_pylist()


def test_staged_sales_are_not_reshuffled_for_running_totals_or_lookup_join(spark):
    sales_df = extracted(
        spark, *[sale(i % 50 if i % 3 else 0, price=i + 0.5) for i in range(300)]
    )
    regular_split, hot_split = split_by_key_skew(sales_df, "product_id")
    assert values(regular_split.rows.union(hot_split.rows)) == values(sales_df)
    tables_before = spark.catalog.listTables()
    staged_split = regular_split.staged(
        cleaning.clean_sales(regular_split.rows, dealt_out=True), "sales"
    )
    detail_df = transform_sales(staged_split.rows, lookup(spark, (1, "Tools", "Acme")))
    # The only exchange is on the lookup side of the join.
    assert get_physical_plan(detail_df).count("Exchange") == 1
    assert len(values(detail_df)) == 196 and spark.catalog.listTables() == tables_before


@pytest.mark.parametrize(
    "day", ["nullif(id % 40, 7)", "id DIV 50"], ids=["mixed", "in_order"]
)
def test_bulk_write_limits_file_count_without_shuffle(spark, day):
    df = spark.range(2000, numPartitions=10).selectExpr("id", f"{day} AS day")
    with bulk_settings(spark):
        partitioned_df = repartition_for_bulk_write(df, "day")
        output_files = set(values(partitioned_df.select("day", F.spark_partition_id())))
    assert (
        "Exchange" not in get_physical_plan(partitioned_df) and len(output_files) <= 80
    )
    assert values(partitioned_df) == values(df)


def test_session_settings_are_restored_when_last_bulk_context_exits(spark):
    first_context = bulk_settings(spark)
    second_context = bulk_settings(spark)
    with session_settings(spark, {SPLIT_SETTING: "64m"}):
        with first_context:
            second_context.__enter__()
        active_settings = [
            spark.conf.get(name) for name in (SPLIT_SETTING, CODEC_SETTING)
        ]
        second_context.__exit__(None, None, None)
        restored_settings = [
            spark.conf.get(name) for name in (SPLIT_SETTING, CODEC_SETTING)
        ]
    assert active_settings == ["3200", "zstd"] and restored_settings == [
        "64m",
        "snappy",
    ]
    with session_settings(spark, {CODEC_SETTING: "gzip"}), bulk_settings(spark):
        assert spark.conf.get(CODEC_SETTING) == "gzip"


@pytest.mark.parametrize("count", [1000, 4000])
def test_deduplication_task_size_does_not_grow_with_table_size(spark, count):
    df = spark.range(count, numPartitions=2).selectExpr("id", "id / 2 AS price")
    deduplicated_df = cleaning.drop_duplicates(df)
    post_shuffle_plan, pre_shuffle_plan = get_physical_plan(deduplicated_df).split(
        "Exchange"
    )
    assert "Aggregate" in post_shuffle_plan and "Aggregate" not in pre_shuffle_plan
    task_sizes = count_rows_per_task(deduplicated_df)
    assert sum(task_sizes) == count and max(task_sizes) < 150


def test_heavily_duplicated_row_is_deduplicated_map_side(spark):
    df = spark.range(1500, numPartitions=10).selectExpr(
        "if(id % 3 = 0, null, id) AS `a.b`"
    )
    assert (
        max(
            size
            for split_df in split_for_aggregation(df)
            for size in count_rows_per_task(split_df)
        )
        < 150
    )
    assert values(cleaning.drop_duplicates(df)) == values(df.distinct())


def test_signed_zeros_and_nans_are_deduplicated_in_large_tables(spark):
    records = [(i, price) for i in range(30) for price in (0.0, -0.0, NAN, NAN, None)]
    assert (
        cleaning.drop_duplicates(
            create_df(spark, "no int, price double", *records)
        ).count()
        == 90
    )
