"""Queries that fit each model to a snapshot of the input tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import utc
from tallyhouse.models import (
    categories,
    elasticity,
    forecast,
    job_runs,
    price_bands,
    rule_suggestions,
    segments,
    unusual_days,
)
from tallyhouse.snapshot import read_amounts, read_input, read_lookup

# By default, the two weeks before the nightly run are held out for evaluation.
HOLD_OUT_FROM = utc(2024, 2, 19)


def fit_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the Low, Medium and High price categories to observed prices."""
    return price_bands.fit_price_bands(read_input(spark, data_dir, "sales_extracted"))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity of demand per category from within-product price changes."""
    extracted = read_input(spark, data_dir, "sales_extracted")
    return elasticity.price_elasticity(extracted, read_lookup(spark, data_dir))


def forecast_category_revenue(
    spark: SparkSession, data_dir: str, train_before: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Forecast two weeks of daily revenue per category, with actuals for comparison."""
    return forecast.forecast_category_revenue(
        read_amounts(spark, data_dir),
        read_lookup(spark, data_dir),
        read_input(spark, data_dir, "holiday_calendar"),
        through=train_before.date() - timedelta(days=1),
    )


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from names and prices to fill gaps in the lookup table."""
    extracted = read_input(spark, data_dir, "sales_extracted")
    return categories.predict_product_category(extracted, read_lookup(spark, data_dir))


def segment_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into five segments by revenue, sales frequency and price level."""
    return segments.segment_products(read_amounts(spark, data_dir))


def predict_run_duration(
    spark: SparkSession, data_dir: str, train_before: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Predict each recent run's duration, for more precise alerting than a fixed threshold."""
    return job_runs.predict_run_duration(
        read_input(spark, data_dir, "etl_job_log"), train_before
    )


def predict_run_failure(
    spark: SparkSession, data_dir: str, train_before: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Predict each recent run's failure risk at start time from its job's history."""
    return job_runs.predict_run_failure(
        read_input(spark, data_dir, "etl_job_log"), train_before
    )


def score_unusual_product_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product days with anomalous volume, price or completeness, highest score first."""
    return unusual_days.score_unusual_product_days(
        read_input(spark, data_dir, "sales_extracted")
    )


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new checks per source and column, and new thresholds for existing checks."""
    extracted = read_input(spark, data_dir, "sales_extracted")
    quality_log = read_input(spark, data_dir, "data_quality_log")
    return rule_suggestions.suggest_quality_rules(extracted, quality_log)
