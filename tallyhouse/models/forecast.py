"""Daily revenue forecasts per category.

Daily revenue is modelled as a category level times a daily index. The index is shared by all
categories and captures weekday, holiday and trend effects. Both are fitted to the full history
with recency weighting and an absolute error loss, so the forecast is robust to outliers such as a
missing batch or a misplaced decimal point.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import is_finite
from tallyhouse.operators.calendar import build_date_range
from tallyhouse.operators.ordering import running_sum
from tallyhouse.operators.summaries import sales_totals
from tallyhouse.storage.scratch import stage
from tallyhouse.warehouse.dimensions import add_date_attributes

# L2 regularization strength. Keeps the index nearly flat when there is little history.
_SHRINKAGE = 0.5


def _fit_least_absolute_deviations(
    design: np.ndarray, target: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted, L2-regularized LAD regression by iteratively reweighted least squares."""
    penalty = np.sqrt(_SHRINKAGE) * np.eye(design.shape[1])
    zeros = np.zeros(design.shape[1])
    errors = np.ones(len(target))
    for _ in range(50):
        scales = np.sqrt(weights / errors)
        system = np.vstack([design * scales[:, None], penalty]), np.append(
            target * scales, zeros
        )
        coefficients = np.linalg.lstsq(*system, rcond=None)[0]
        errors = np.maximum(np.abs(target - design @ coefficients), 0.01)
    return coefficients


def fit_daily_index(
    daily: DataFrame, holidays: DataFrame, through: date, horizon: int, half_life: float
) -> DataFrame:
    """Fit an ``index`` for each sales or forecast ``day``, given as an offset from ``through``.

    Weekday and holiday effects are estimated from transaction counts, which are less noisy than
    revenue. Average sale amount contributes only a trend. The table has at most one row per date.
    """
    totals = (
        daily.filter("day <= 0")
        .groupBy(F.col("extraction_date").alias("date_key"))
        .agg(
            F.sum("revenue").alias("revenue"), F.sum("transaction_count").alias("sales")
        )
    )
    forecast_range = (through + timedelta(1), through + timedelta(horizon))
    future_dates = build_date_range(daily.sparkSession, *forecast_range, "date_key")
    calendar = add_date_attributes(
        totals.unionByName(future_dates, allowMissingColumns=True), holidays
    )
    with_offsets = calendar.withColumn("day", F.date_diff("date_key", F.lit(through)))
    days = with_offsets.fillna(0).toArrow().sort_by("day")
    indexes = pa.table(
        {"day": days["day"], "index": np.exp(_fit_log_index(days, half_life))}
    )
    return daily.sparkSession.createDataFrame(indexes)


def _fit_log_index(days: pa.Table, half_life: float) -> np.ndarray:
    sales = days["sales"].to_numpy()
    revenue = days["revenue"].to_numpy()
    is_valid = (revenue > 0) & np.isfinite(revenue)
    # Recency doubles as the trend feature. It flattens for old dates, limiting their leverage.
    recency = 2 ** (days["day"].to_numpy() / half_life)
    trend = np.column_stack([np.ones(len(days)), 4 * (recency - 1)])
    weekdays = np.eye(7)[days["day_of_week"].to_numpy() - 1]
    calendar = np.column_stack([trend, weekdays, days["is_holiday"].to_numpy()])

    def fit_predict(design: np.ndarray, values: np.ndarray) -> np.ndarray:
        log_values = np.log(values / np.median(values)) if len(values) else values
        return design @ _fit_least_absolute_deviations(
            design[is_valid], log_values, recency[is_valid]
        )

    return fit_predict(calendar, sales[is_valid]) + fit_predict(
        trend, revenue[is_valid] / sales[is_valid]
    )


def _estimate_category_levels(
    daily: DataFrame, indexes: DataFrame, half_life: float
) -> DataFrame:
    """Estimate each category's level from the weighted median of its index-adjusted revenue.

    The median is scaled by its weighted share of trading days with sales since its first sale.
    """
    past = indexes.filter("day <= 0")
    last_day = past.agg(F.max("day")).first()[0]
    weighted = past.withColumn(
        "weight", F.pow(2, (F.col("day") - F.lit(last_day)) / half_life)
    )
    trading_days = running_sum(weighted, [], [F.desc("day")], weight_since="weight")

    # One row per category and date, so window partitions are bounded by the number of dates.
    value = F.col("revenue") / F.col("index")
    window = Window.partitionBy("category")
    is_upper_half = 2 * F.sum("weight").over(window.orderBy(value)) >= F.sum(
        "weight"
    ).over(window)
    active_share = F.try_divide(F.sum("weight"), F.max("weight_since"))
    return (
        daily.join(F.broadcast(trading_days), "day")
        .withColumn("upper", F.when(is_upper_half, value))
        .groupBy("category")
        .agg((F.min("upper") * active_share).alias("level"))
    )


def forecast_category_revenue(
    sales: DataFrame,
    lookup: DataFrame,
    holidays: DataFrame,
    through: date,
    horizon: int = 14,
    index_half_life: float = 180,
    level_half_life: float = 10,
) -> DataFrame:
    """Forecast ``horizon`` days of revenue for each category with sales on or before ``through``.

    Sample weights halve every ``index_half_life`` days for the index, and every
    ``level_half_life`` days for the levels. The result also includes actual revenue and a seasonal
    naive baseline: the same weekday of the last training week.
    """
    is_valid = is_finite("total_amount") & (
        F.col("extraction_date") <= through + timedelta(horizon)
    )
    totals = sales_totals(
        sales.filter(is_valid), ["category", "extraction_date"], lookup
    )
    with_offsets = totals.withColumn(
        "day", F.date_diff("extraction_date", F.lit(through))
    )
    daily = stage(with_offsets.drop("units", "largest_amount"), "daily-revenue")
    indexes = fit_daily_index(daily, holidays, through, horizon, index_half_life)
    future_indexes = [
        row["index"] for row in indexes.filter("day > 0").orderBy("day").collect()
    ]

    # The last training week and the forecast horizon fit in one small map per category.
    entries = F.collect_list(F.when(F.col("day") > -7, F.struct("day", "revenue")))
    series = daily.groupBy("category").agg(F.map_from_entries(entries).alias("series"))

    def get_revenue(day: Column) -> Column:
        return F.ifnull(F.try_element_at("series", day), F.lit(0))

    step = F.col("step")
    return (
        _estimate_category_levels(daily, indexes, level_half_life)
        .join(series, "category")
        .select("*", F.posexplode(F.lit(future_indexes)).alias("step", "index"))
        .select(
            "category",
            F.date_add(F.lit(through), step + 1).alias("forecast_date"),
            get_revenue(step + 1).alias("actual_revenue"),
            get_revenue(step % 7 - 6).alias("baseline_revenue"),
            F.round(F.col("level") * F.col("index"), 2).alias("forecast_revenue"),
        )
    )
