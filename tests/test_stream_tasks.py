"""Tests for streaming jobs on micro-batches too large for a single task."""

from __future__ import annotations

import re

from tallyhouse.streaming import sales
from tests.rows import extracted, january, lookup, sale, values
from tests.writes import MANY_SALES, writes_with


def test_daily_summary_aggregates_micro_batch_within_buckets(spark, tmp_path):
    job = sales.DailySummaryStream(
        spark, str(tmp_path), lookup(spark, (1, "Tools", "Acme"))
    )
    with writes_with(spark, "daily_revenue") as writes:
        job.take(extracted(spark, *MANY_SALES), 0)
    # Only the hot key's partial sums need a shuffle.
    shuffle_pattern = r"Exchange hashpartitioning\(product_id#\w+, extraction_date"
    non_skewed_plan, _ = re.split(shuffle_pattern, writes[0].plan)
    assert "Bucketed: true" in non_skewed_plan
    assert values(job.read(), "extraction_date", "category", "daily_revenue") == [
        (january(1), "Unknown", 3600.0),
        (january(2), "Tools", 208.0),
        (january(2), "Unknown", 3452.0),
    ]


def test_running_totals_partition_count_scales_with_row_count(spark, tmp_path):
    job = sales.RunningTotalsStream(spark, str(tmp_path))
    with writes_with(spark, "last_delivery") as writes:
        job.take(extracted(spark, *MANY_SALES, *map(sale, range(20, 60))), 0)
    repartition_pattern = (
        r"Exchange hashpartitioning\(product_id#\w+, \d+\), REPARTITION_BY_NUM"
    )
    batches_plan, totals_plan = [
        write.plan for write in writes if re.search(repartition_pattern, write.plan)
    ]
    assert "Aggregate" in batches_plan and "Window" in totals_plan
    assert "ENSURE_REQUIREMENTS" not in batches_plan + totals_plan
    stored_df = job.read().filter("product_id < 2")
    assert values(stored_df, "product_id", "running_total") == [
        (0, 1404.0),
        (0, 2624.0),
        (1, 208.0),
    ]
