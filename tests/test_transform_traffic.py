"""Tests for the transform's staging writes and shuffles."""

from __future__ import annotations

from tallyhouse.plans.transform import run_transform
from tests.rows import extracted, lookup, nightly_run_time, sale, values
from tests.writes import MANY_SALES, writes_with


def test_new_batches_are_staged_without_derived_columns(spark, deployment):
    lookup_df = lookup(spark, (1, "Tools", "Acme"))
    deployment.extracted.append(
        extracted(spark, sale(1, extraction_timestamp=nightly_run_time(1, 1)))
    )
    run_transform(deployment, lookup_df, nightly_run_time(1))
    deployment.extracted.append(extracted(spark, *MANY_SALES))
    with writes_with(spark, "running_total") as writes:
        run_transform(deployment, lookup_df, nightly_run_time(2), only_new=True)
    staging_write, publish_write = writes
    assert not {"total_amount", "discount_tier", "extraction_day"} & set(
        staging_write.columns
    )
    assert publish_write.columns == deployment.transformed.schema.names
    detail_df = deployment.transformed.read().filter("price = 62")
    columns = [
        "total_amount",
        "price_category",
        "discount_tier",
        "extraction_day",
        "running_total",
    ]
    assert values(detail_df, *columns) == [(62.0, "Medium", "Basic", 2, 218.0)]


def test_product_aggregation_and_enrichment_shuffle_only_hot_keys(spark, deployment):
    deployment.extracted.append(extracted(spark, *MANY_SALES))
    with writes_with(spark, "last_extracted") as writes:
        run_transform(
            deployment,
            lookup(spark, (0, "Parts", "x"), (1, "Tools", "x")),
            nightly_run_time(2),
        )
    aggregate_plans = [write.plan for write in writes if "Aggregate" in write.plan]
    # Only the hot key's partial sums need a shuffle.
    assert sorted(plan.count("Exchange") for plan in aggregate_plans) == [0, 1]
    summary_df = deployment.product_summary.read()
    totals = values(summary_df, "product_id", "category", "product_total_revenue")
    assert totals[:2] == [(0, "Parts", 2624.0), (1, "Tools", 208.0)]
    assert len(totals) == 20 and sum(revenue for *_, revenue in totals) == 7260.0
