"""Test deterministic model columns against SQL and predictions on held-out or synthetic data."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.models import categories, forecast, job_runs, queries, segments, sql
from tallyhouse.models.price_bands import fit_price_bands
from tallyhouse.models.rule_suggestions import suggest_quality_rules
from tallyhouse.models.unusual_days import score_unusual_product_days
from tallyhouse.operators.rules import add_total_amount
from tallyhouse.schemas import JOB_LOG, QUALITY_LOG, literal_frame
from tallyhouse.snapshot import read_input, read_lookup, read_sales
from tallyhouse.sql import STAGE_CTES
from tests.comparison import assert_matches_sql, run_sql
from tests.rows import (
    extracted,
    create_df,
    january,
    make_quality_log_entry,
    make_job_log_entry,
    lookup,
    nightly_run_time,
    sale,
    values,
)

# Maps each query to its reference SQL and prediction columns.
SQL_BY_QUERY = {
    queries.price_elasticity: (sql.PRICE_ELASTICITY, []),
    queries.forecast_category_revenue: (sql.FORECAST_DAYS, ["forecast_revenue"]),
    queries.predict_product_category: (
        sql.CATEGORY_LABELS,
        ["predicted_category", "confidence"],
    ),
    queries.segment_products: (sql.PRODUCT_MEASURES, ["segment"]),
    queries.predict_run_duration: (sql.RUN_DURATIONS, ["predicted_seconds"]),
    queries.predict_run_failure: (sql.RUN_OUTCOMES, ["failure_risk"]),
}


def run_and_verify_query(query, spark, data_dir):
    reference_sql, prediction_columns = SQL_BY_QUERY[query]
    return assert_matches_sql(
        query(spark, data_dir), reference_sql, data_dir, prediction_columns
    ).to_pandas()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_edge_cases_match_reference_sql_and_have_valid_predictions(
    spark, odd_dir, query
):
    predictions = (
        run_and_verify_query(query, spark, odd_dir)[SQL_BY_QUERY[query][1]]
        .select_dtypes("number")
        .to_numpy()
    )
    assert np.isfinite(predictions).all() and (predictions >= 0).all()


def test_price_elasticity_matches_reference_sql(spark, medium_dir):
    assert (
        run_and_verify_query(
            queries.price_elasticity, spark, medium_dir
        ).elasticity.median()
        < 0
    )


def test_price_bands_match_reference_k_means(spark, data_dir):
    prices = run_sql(f"WITH {STAGE_CTES} SELECT price FROM priced", data_dir)[
        "price"
    ].to_numpy()
    log_prices, labels = np.log(prices), np.digitize(prices, [50, 200])
    for _ in range(50):
        labels_desc = np.unique(labels)[::-1]
        centroids = np.array(
            [log_prices[labels == label].mean() for label in labels_desc]
        )
        labels = labels_desc[abs(log_prices[:, None] - centroids).argmin(axis=1)]
    fitted_bands = {
        row[0]: row[1:] for row in queries.fit_price_bands(spark, data_dir).collect()
    }
    assert len(fitted_bands) == len(np.unique(labels))
    for label in np.unique(labels):
        band_prices = prices[labels == label]
        expected = (
            len(band_prices),
            band_prices.min(),
            band_prices.max(),
            np.exp(np.log(band_prices).mean()),
        )
        assert fitted_bands[("Low", "Medium", "High")[label]] == pytest.approx(
            expected, rel=1e-9
        )


def test_empty_price_band_is_dropped(spark):
    sales_df = extracted(spark, *[sale(price=price) for price in (49, 50, 199, 200)])
    bands = values(
        fit_price_bands(sales_df), "price_category", "min_price", "max_price"
    )
    assert bands == [("High", 199, 200), ("Low", 49, 50)]


def test_forecast_beats_last_week_baseline_without_data_leakage(spark, medium_dir):
    forecast_pdf = run_and_verify_query(
        queries.forecast_category_revenue, spark, medium_dir
    )
    errors = (
        forecast_pdf[["forecast_revenue", "baseline_revenue"]]
        .sub(forecast_pdf.actual_revenue, axis=0)
        .abs()
    )
    assert errors.forecast_revenue.sum() < 0.9 * errors.baseline_revenue.sum()

    cutoff_date = date(2024, 2, 18)
    train_df = read_sales(spark, medium_dir).where(
        F.col("extraction_date") <= cutoff_date
    )
    holidays_df = read_input(spark, medium_dir, "holiday_calendar")
    lookup_df = read_lookup(spark, medium_dir)
    train_only_pdf = forecast.forecast_category_revenue(
        train_df, lookup_df, holidays_df, cutoff_date
    ).toPandas()
    assert sorted(train_only_pdf.forecast_revenue) == sorted(
        forecast_pdf.forecast_revenue
    )


def test_category_classifier_meets_accuracy_threshold_on_held_out_products(
    spark, medium_dir
):
    products_pdf = run_and_verify_query(
        queries.predict_product_category, spark, medium_dir
    )
    train_pdf, test_pdf = (
        products_pdf[products_pdf.data_split == split] for split in ("train", "test")
    )
    assert (test_pdf.predicted_category == test_pdf.known_category).mean() >= 0.75
    assert set(products_pdf.predicted_category) <= set(train_pdf.known_category)
    assert products_pdf.confidence.between(0, 1).all()


def test_category_classifier_ignores_held_out_labels_and_handles_null_names(spark):
    names = {1: "claw hammer", 2: "toy car", 3: "toy train", 5: " HAMMER ", 7: None}
    sales_df = extracted(
        spark, *[sale(product, name, None) for product, name in names.items()]
    )
    lookup_df = lookup(
        spark, (1, "Tools", ""), (2, "Toys", ""), (3, "Toys", ""), (5, "Secret", "")
    )
    predictions_df = categories.predict_product_category(sales_df, lookup_df).where(
        "product_id > 3"
    )
    assert values(predictions_df, "product_id", "predicted_category") == [
        (5, "Tools"),
        (7, "Toys"),
    ]


def test_segments_are_compact_ordered_and_independent_of_partitioning(
    spark, medium_dir
):
    products_pdf = run_and_verify_query(queries.segment_products, spark, medium_dir)
    features = np.log1p(products_pdf[list(segments.FEATURES)])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(products_pdf.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(features)), products_pdf.segment - 1]
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert products_pdf.groupby("segment").revenue.mean().is_monotonic_increasing
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= 0.4 * (features.to_numpy() ** 2).sum()

    rerun_df = segments.segment_products(read_sales(spark, medium_dir).repartition(3))
    expected = sorted(zip(products_pdf.product_id, products_pdf.segment))
    assert values(rerun_df, "product_id", "segment") == expected


def test_predicted_durations_beat_job_type_mean_baseline(spark, medium_dir):
    runs_pdf = run_and_verify_query(
        queries.predict_run_duration, spark, medium_dir
    ).dropna()
    predictions = runs_pdf[["predicted_seconds", "baseline_seconds"]]
    errors = np.log(predictions.div(runs_pdf.actual_seconds, axis=0)).abs().mean()
    assert errors.predicted_seconds <= 0.5 * errors.baseline_seconds


def test_failure_risk_meets_auc_threshold(spark, medium_dir):
    runs_pdf = run_and_verify_query(queries.predict_run_failure, spark, medium_dir)
    failed_scores, success_scores = (
        runs_pdf.failure_risk[runs_pdf.is_failed == flag].to_numpy()
        for flag in (True, False)
    )
    assert (np.sign(failed_scores[:, None] - success_scores).mean() + 1) / 2 >= 0.65


def test_failure_risk_ignores_outcomes_of_runs_with_same_start_time(spark):
    def predict_risks(*statuses):
        history = [
            make_job_log_entry(i, i, "failed" if i % 8 < 3 else "success")
            for i in range(48)
        ]
        concurrent_runs = [
            make_job_log_entry(100 + i, 60, status) for i, status in enumerate(statuses)
        ]
        job_log_df = literal_frame(spark, history + concurrent_runs, JOB_LOG)
        return values(
            job_runs.predict_run_failure(job_log_df, nightly_run_time(1, 3)),
            "log_id",
            "failure_risk",
        )

    assert predict_risks("success", "success") == predict_risks("failed", "failed")


def test_detects_exactly_the_injected_anomalies(spark):
    def make_daily_sales(product, day):
        count = {(1, 5): 60, (2, 9): 0}.get((product, day), 12 + day % 3)
        price = {(3, 12): 1000, (4, 15): None}.get(
            (product, day), 10 if day < 8 else 25
        )
        return [sale(product, price=price, day=day)] * count

    rows = [
        row
        for product in range(30)
        for day in range(1, 22)
        for row in make_daily_sales(product, day)
    ]
    anomalies_df = score_unusual_product_days(extracted(spark, *rows))
    assert values(
        anomalies_df, "unusual_rank", "product_id", "extraction_date", "signal"
    ) == [
        (1, 3, january(12), "price"),
        (2, 1, january(5), "volume"),
        (3, 2, january(9), "volume"),
        (4, 4, january(15), "missing"),
    ]


def test_suggested_rules_trigger_only_on_injected_anomalies(spark):
    rng = Random(1)
    rows = [
        sale(price=None if day == 20 else 10, day=day)
        for day in range(1, 31)
        for _ in range(3 if day == 10 else rng.randrange(40, 50))
    ]
    counts = ["n/a", "900", *[str(rng.randrange(5, 10)) for _ in range(20)]]
    checks = [
        make_quality_log_entry(day, 1440 * day, expected_value="0", actual_value=count)
        for day, count in enumerate(counts)
    ]
    quality_log_df = literal_frame(spark, checks, QUALITY_LOG)
    rules = suggest_quality_rules(extracted(spark, *rows), quality_log_df).collect()
    violation_days = {
        rule.check_name: rule.days_tripped for rule in rules if rule.days_tripped
    }
    assert violation_days == {"min_rows": 1, "price_null_share": 1, "repeated_keys": 1}
    assert "transaction_id" not in {rule.column_name for rule in rules}
    assert all((rule.on_breach == "fail") == (rule.days_tripped == 0) for rule in rules)


def test_forecast_learns_from_old_holiday_and_covers_sparse_categories(spark):
    cutoff_date = date(2024, 1, 31)
    holidays = [cutoff_date - timedelta(200), cutoff_date + timedelta(3)]
    days = [cutoff_date - timedelta(offset) for offset in range(250)]
    rows = [
        sale(extraction_date=day)
        for day in days
        for _ in range(2 if day in holidays else 8)
    ]
    rows += [sale(2, price=1, extraction_date=day) for day in days[4::9]]
    lookup_df = lookup(spark, (1, "Steady", ""), (2, "Sparse", ""))
    sales_df = add_total_amount(extracted(spark, *rows))
    holiday_rows = zip(holidays)
    forecast_df = forecast.forecast_category_revenue(
        sales_df,
        lookup_df,
        create_df(spark, "holiday_date date", *holiday_rows),
        cutoff_date,
    )
    revenue = {row[:2]: row.forecast_revenue for row in forecast_df.collect()}
    assert revenue["Steady", holidays[1] + timedelta(7)] == pytest.approx(80, rel=0.05)
    assert revenue["Steady", holidays[1]] < 40 and min(revenue.values()) > 0


def test_anomaly_scoring_starts_at_product_launch_and_reports_disappearance_once(spark):
    active_days = {
        0: range(12, 22),
        1: range(1, 9),
        **dict.fromkeys(range(2, 20), range(1, 22)),
    }
    rows = [
        sale(product, day=day) for product, days in active_days.items() for day in days
    ] * 12
    anomalies_df = score_unusual_product_days(extracted(spark, *rows, sale(99, day=3)))
    assert values(anomalies_df, "product_id", "extraction_date", "signal") == [
        (1, january(9), "disappearance")
    ]


def test_confidence_is_numerically_stable_for_very_long_names(spark):
    words = [f"w{i}" for i in range(2500)]
    names = {1: words[:1500], 2: words[1500:], 3: words}
    sales_df = extracted(
        spark, *[sale(product, " ".join(name)) for product, name in names.items()]
    )
    predictions_df = categories.predict_product_category(
        sales_df, lookup(spark, (1, "A", ""), (2, "B", ""))
    )
    assert values(predictions_df, "product_id", "predicted_category", "confidence")[
        2
    ] == (3, "A", 1)
