"""Test that results stay correct when shuffle files are lost mid-stage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

import pytest
from pyspark.sql import SparkSession

from tallyhouse.plans import queries as jobs
from tallyhouse.plans.sql import TRANSFORMED_SALES
from tallyhouse.warehouse import queries as warehouse
from tallyhouse.warehouse.sql import FACT_KEYS
from tests.comparison import assert_matches_sql
from tests.rows import session_settings


@contextmanager
def losing_shuffle_files(spark: SparkSession) -> Iterator[set[int]]:
    """Simulate executor loss by unregistering all shuffle output once per partly complete stage."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark.sparkContext.statusTracker()
    cores = spark.sparkContext.defaultParallelism
    interrupted_stages, stop_event = set(), Event()

    def monitor_stages() -> None:
        while not stop_event.wait(0.02):
            for stage_id in set(tracker.getActiveStageIds()) - interrupted_stages:
                stage = tracker.getStageInfo(stage_id)
                if stage and 0 < stage.numCompletedTasks < stage.numTasks - cores:
                    interrupted_stages.add(stage_id)
                    spark_env.mapOutputTracker().removeOutputsOnExecutor(
                        spark_env.executorId()
                    )

    multi_wave_settings = {
        "spark.sql.shuffle.partitions": str(3 * cores),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    monitor_thread = Thread(target=monitor_stages)
    monitor_thread.start()
    try:
        with session_settings(spark, multi_wave_settings):
            yield interrupted_stages
    finally:
        stop_event.set()
        monitor_thread.join()


@pytest.mark.usefixtures("as_if_large")
def test_salted_joins_running_totals_and_keys_are_correct_after_shuffle_loss(
    spark, odd_dir
):
    with losing_shuffle_files(spark) as interrupted_stages:
        assert_matches_sql(
            jobs.transform_sales_data(spark, odd_dir), TRANSFORMED_SALES, odd_dir
        )
        assert_matches_sql(
            warehouse.assign_fact_keys(spark, odd_dir), FACT_KEYS, odd_dir
        )
    assert interrupted_stages
