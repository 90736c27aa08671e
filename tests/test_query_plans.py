"""Tests for query plan scalability: predicate pushdown, shuffle count and skew handling."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.monitoring import queries as monitoring
from tallyhouse.operators.enrichment import enrich_products
from tallyhouse.operators.ordering import running_sum
from tallyhouse.operators.rules import add_running_total
from tallyhouse.operators.skew import ROWS_PER_SLICE_SETTING
from tallyhouse.plans.transform import transform_sales
from tallyhouse.reports import queries as reports
from tallyhouse.snapshot import read_lookup, read_sales
from tests.rows import get_physical_plan, session_settings

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_pushed_filters(df):
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}
    ):
        return " ".join(
            re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", get_physical_plan(df))
        )


def test_filters_are_pushed_down_to_scan(spark, small_dir):
    assert "GreaterThanOrEqual(price,0.0)" in get_pushed_filters(
        read_sales(spark, small_dir)
    )
    job_status_df = monitoring.job_status_summary(spark, small_dir)
    assert "GreaterThanOrEqual(start_timestamp" in get_pushed_filters(job_status_df)
    bridge_df = reports.revenue_change_bridge(spark, small_dir)
    assert "GreaterThanOrEqual(extraction_date,2024-01-01)" in get_pushed_filters(
        bridge_df
    )


def test_large_lookup_join_avoids_broadcast_and_shares_window_shuffle(spark, small_dir):
    with session_settings(spark, NO_BROADCAST_SETTINGS):
        plan = get_physical_plan(
            transform_sales(read_sales(spark, small_dir), read_lookup(spark, small_dir))
        )
    # One shuffle to deduplicate, one to partition by product, and one for the lookup table.
    assert plan.count("Exchange") == 3 and "Broadcast" not in plan


@pytest.mark.parametrize(
    "operator",
    [
        lambda sales_df, _: add_running_total(sales_df, order_by="batch"),
        lambda sales_df, _: running_sum(
            sales_df, ["product_id"], ["id"], total="total_amount"
        ),
        enrich_products,
    ],
    ids=["running_total", "running_sum", "enrichment"],
)
def test_hot_key_is_split_across_partitions(spark, operator):
    sales_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id % 999) AS product_id",
        "id % 50 AS batch",
        "1D AS total_amount",
    )
    lookup_df = spark.range(999).selectExpr(
        "id AS product_id", "'a' AS category", "'b' AS supplier"
    )
    settings = {
        **NO_BROADCAST_SETTINGS,
        ROWS_PER_SLICE_SETTING: "500",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        result = (
            operator(sales_df, lookup_df)
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )
    partition_sizes = result["task"].value_counts().field("counts").to_pylist()
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 12_000
