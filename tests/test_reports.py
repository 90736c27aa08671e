"""Tests comparing exact reports with reference SQL and approximate reports with exact results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.reports import estimates, queries, sampling, sql
from tallyhouse.snapshot import read_input
from tallyhouse.sql import STAGE_CTES
from tests.comparison import assert_matches_sql, run_sql
from tests.rows import get_physical_plan, values

SQL_BY_QUERY = {
    queries.top_products: sql.TOP_PRODUCTS,
    queries.top_products_by_category: sql.TOP_PRODUCTS_BY_CATEGORY,
    queries.product_abc_classes: sql.ABC_CLASSES,
    queries.sales_calendar_rollup: sql.CALENDAR_ROLLUP,
    queries.supplier_monthly_revenue: sql.SUPPLIER_MONTHS,
    queries.category_revenue_trend: sql.REVENUE_TREND,
    queries.sales_by_day_type: sql.DAY_TYPES,
    queries.late_sales_by_sale_date: sql.LATE_SALES,
    queries.price_tier_mix: sql.TIER_MIX,
    queries.revenue_change_bridge: sql.REVENUE_BRIDGE,
    queries.product_identity_groups: sql.IDENTITY_GROUPS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


def test_approx_distinct_products_are_within_five_percent(spark, medium_dir):
    join_keys = ["period_level", "period_start", "source_system", "row_count"]
    exact_pdf = run_sql(sql.DISTINCT_PRODUCTS, medium_dir).to_pandas()
    approx_pdf = (
        queries.approx_distinct_products(spark, medium_dir).toArrow().to_pandas()
    )
    joined_pdf = exact_pdf.merge(approx_pdf, on=join_keys)
    assert len(joined_pdf) == len(exact_pdf) == len(approx_pdf)
    assert (
        abs(joined_pdf.approx_products - joined_pdf.products)
        <= np.maximum(joined_pdf.products / 20, 2)
    ).all()


def test_sketches_have_bounded_size_and_merge_without_double_counting(spark):
    sales_df = spark.range(900_000).selectExpr(
        "id % 400000 AS product_id",
        "date_add('2024-01-01', int(id % 3)) AS extraction_date",
        "'sales_db' AS source_system",
    )
    sketches_df = estimates.product_sketches(sales_df)
    assert sketches_df.agg(F.max(F.length("products"))).first()[0] < 17_000
    period_counts_df = estimates.distinct_products(sketches_df).drop("row_count")
    month_row = period_counts_df.where("period_level = 'month'").first()
    assert month_row.approx_products == pytest.approx(400_000, rel=0.05)
    duplicate_sketches_df = estimates.product_sketches(
        sales_df.union(sales_df).coalesce(1)
    )
    assert values(
        estimates.distinct_products(duplicate_sketches_df).drop("row_count")
    ) == values(period_counts_df)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, medium_dir):
    finite_amounts_sql = (
        f"WITH {STAGE_CTES} SELECT * FROM enriched WHERE isfinite(total_amount)"
    )
    amounts_by_category = (
        run_sql(finite_amounts_sql, medium_dir)
        .to_pandas()
        .groupby("category")
        .total_amount
    )
    quantiles = queries.approx_amount_quantiles(spark, medium_dir).collect()
    assert len(quantiles) == 3 * len(amounts_by_category)
    for category, percentile, count, amount in quantiles:
        ranks = 1 + np.flatnonzero(
            np.sort(amounts_by_category.get_group(category)) == amount
        )
        assert count == len(amounts_by_category.get_group(category))
        assert abs(ranks - count * percentile / 100).min() <= count / 1000 + 1


def test_frequent_products_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    product_id_expr = "CASE WHEN r < 3333 THEN -1 WHEN r < 3383 THEN -2 WHEN r < 3422 THEN -3 ELSE id END"
    sales_df = (
        spark.range(1_000_000)
        .withColumn("r", F.col("id") % 10_000)
        .selectExpr(
            f"{product_id_expr} AS product_id", "date '2024-01-31' AS extraction_date"
        )
    )
    counts = dict(
        values(estimates.frequent_products(sales_df), "product_id", "approx_rows")
    )
    assert counts == pytest.approx({-1: 333_300, -2: 5_000}, abs=1_000)


def test_frequent_products_are_within_error_bounds_on_sample_data(spark, medium_dir):
    exact_pdf = run_sql(sql.PRODUCT_MONTHS, medium_dir).to_pandas()
    approx_pdf = (
        queries.approx_frequent_products(spark, medium_dir).toArrow().to_pandas()
    )
    joined_pdf = exact_pdf.merge(
        approx_pdf, how="left", on=["month_start", "product_id", "month_rows"]
    )
    share = joined_pdf.product_rows / joined_pdf.month_rows
    is_reported = joined_pdf.approx_rows.notna()
    assert is_reported.sum() == len(approx_pdf)
    assert is_reported[share >= 0.005].all() and not is_reported[share < 0.004].any()
    assert (
        abs(joined_pdf.approx_rows - joined_pdf.product_rows) / joined_pdf.month_rows
    ).max() <= 0.001


def test_audit_sample_covers_all_strata_matches_source_and_is_unbiased(
    spark, medium_dir
):
    stratum_columns = ["extraction_date", "discount_tier"]
    sales_pdf = run_sql(
        f"WITH {STAGE_CTES} SELECT * FROM sales", medium_dir
    ).to_pandas()
    amounts_by_stratum = sales_pdf.groupby(stratum_columns).total_amount
    sales_pdf["stratum_rows"] = amounts_by_stratum.transform("size")
    sales_pdf["share_below"] = (
        amounts_by_stratum.rank() - 0.5
    ) / sales_pdf.stratum_rows
    sample_pdf = queries.audit_sample(spark, medium_dir).toArrow().to_pandas()
    assert (
        sample_pdf.groupby(stratum_columns)
        .size()
        .equals(amounts_by_stratum.size().clip(upper=20))
    )
    matched_pdf = sample_pdf.merge(sales_pdf.drop_duplicates(list(sample_pdf.columns)))
    assert len(matched_pdf) == len(sample_pdf)
    assert abs(matched_pdf.share_below.mean() - 0.5) <= 1.5 / len(sample_pdf) ** 0.5


def test_audit_sample_depends_on_seed_but_not_row_order(spark, odd_dir):
    extracted_df = read_input(spark, odd_dir, "sales_extracted")
    sample = values(sampling.audit_sample(extracted_df, size=3))
    assert values(sampling.audit_sample(extracted_df.repartition(5), size=3)) == sample
    assert values(sampling.audit_sample(extracted_df, size=3, seed=2)) != sample


@pytest.mark.parametrize(
    "query", [queries.audit_sample, queries.top_products_by_category]
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, query):
    plan_lines = get_physical_plan(query(spark, small_dir)).splitlines()
    assert any(
        "WindowGroupLimit" in line and line.endswith("Partial") for line in plan_lines
    )
