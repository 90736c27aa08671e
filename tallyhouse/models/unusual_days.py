"""Detect daily anomalies in a product's volume, price or missing values against its own history.

Each signal is an approximate z-score, so all signals can be ranked together. A product is scored
on every day from its first record to its last, plus one more day if it then disappears.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import has_real_price
from tallyhouse.operators.ordering import assign_surrogate_keys, running_sum
from tallyhouse.storage.scratch import stage

_DATE_COLUMN = "extraction_date"

# Number of sales days on each side of the current day in the rolling median price window.
_NEIGHBOURS = 3

# Approximate variation in log price caused by ordinary discounts.
_PRICE_NOISE = 0.2


def _aggregate_product_days(extracted: DataFrame) -> DataFrame:
    is_incomplete = F.isnull("product_name") | F.isnull("price") | F.isnan("price")
    return (
        extracted.filter(F.col("product_id").isNotNull())
        .groupBy("product_id", _DATE_COLUMN)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_incomplete).alias("incomplete_rows"),
            F.avg(F.when(has_real_price(), F.log("price"))).alias("log_price"),
        )
    )


def _add_expected_values(observed: DataFrame) -> DataFrame:
    """Add expected values, fill date gaps and flag the day after a product's last as ``is_gone``.

    Expected row counts scale with the daily total, so a small batch doesn't cause false positives.
    Days with no extracted data are ignored.
    """
    totals = stage(
        observed.groupBy(_DATE_COLUMN).agg(F.sum("row_count").alias("day_rows")),
        "day-rows",
    )
    days = stage(
        running_sum(
            totals, [], [_DATE_COLUMN], day_no=F.lit(1), rows_so_far="day_rows"
        ),
        "days",
    )
    total_rows = days.agg(F.sum("day_rows")).first()[0] or 0

    # One row per product and date, so the number of dates bounds the window and broadcast sizes.
    product_window = Window.partitionBy("product_id")
    ordered_window = product_window.orderBy("day_no")
    rolling_window = ordered_window.rowsBetween(-_NEIGHBOURS, _NEIGHBOURS)
    sorted_log_prices = F.sort_array(F.collect_list("log_price").over(rolling_window))
    rows_before = F.min(F.col("rows_so_far") - F.col("day_rows")).over(product_window)
    gap_end = F.ifnull(F.lead("day_no").over(ordered_window) - 1, F.col("day_no") + 1)
    daily_metrics = F.struct(
        "row_count",
        "incomplete_rows",
        "log_price",
        F.get(sorted_log_prices, F.shiftright(F.size(sorted_log_prices), 1)).alias(
            "usual_log_price"
        ),
    )
    product_stats = observed.join(F.broadcast(days), _DATE_COLUMN).select(
        "product_id",
        daily_metrics.alias("seen"),
        F.sequence("day_no", gap_end).alias("covered"),
        F.max("day_no").over(product_window).alias("last_day_no"),
        F.sum("row_count").over(product_window).alias("product_rows"),
        F.sum("incomplete_rows").over(product_window).alias("product_incomplete"),
        (F.max("rows_so_far").over(product_window) - rows_before).alias("span_rows"),
        (total_rows - F.max("rows_so_far").over(product_window)).alias("later_rows"),
    )
    # Fill gaps by exploding the preceding observed day, so the generated rows are never shuffled.
    return (
        product_stats.select("*", F.posexplode("covered").alias("days_since", "day_no"))
        .withColumn("seen", F.when(F.col("days_since") == 0, F.col("seen")))
        .select("*", "seen.*")
        .fillna(0, ["row_count", "incomplete_rows"])
        .join(F.broadcast(days), "day_no")
        .selectExpr(
            "*",
            "day_no > last_day_no AS is_gone",
            "product_rows * (day_rows / span_rows) AS expected_rows",
            "row_count * (product_incomplete / product_rows) AS expected_incomplete",
        )
    )


def _poisson_score(observed: str, expected: str) -> Column:
    """Approximate a Poisson count's z-score using the variance-stabilizing Anscombe transform."""
    return 2 * (F.sqrt(F.col(observed) + 0.375) - F.sqrt(F.col(expected) + 0.375))


def _disappearance_score() -> Column:
    """Score how unlikely an active product is to have no rows after its last observed day."""
    deviance = (
        2
        * (F.col("product_rows") - 1)
        * F.log1p(F.col("later_rows") / F.col("span_rows"))
    )
    # Convert -2 log(p) to a z-score using the standard normal tail approximation.
    return F.sqrt(F.greatest(deviance - F.log1p(2 * F.pi() * deviance), F.lit(0)))


def score_unusual_product_days(extracted: DataFrame, min_score: float = 3) -> DataFrame:
    """Return product days whose strongest ``signal`` scores at least ``min_score``, ranked from 1."""
    price_shift = F.ifnull(F.col("log_price") - F.col("usual_log_price"), F.lit(0))
    is_gone = F.col("is_gone")
    scores = {
        "volume": F.when(is_gone, 0).otherwise(
            _poisson_score("row_count", "expected_rows")
        ),
        "disappearance": F.when(is_gone, _disappearance_score()).otherwise(0),
        "price": price_shift / _PRICE_NOISE,
        "missing": F.greatest(
            _poisson_score("incomplete_rows", "expected_incomplete"), F.lit(0)
        ),
    }
    scored = _add_expected_values(
        stage(_aggregate_product_days(extracted), "product-days")
    ).select(
        "product_id",
        _DATE_COLUMN,
        "row_count",
        F.round("expected_rows", 2).alias("expected_rows"),
        "incomplete_rows",
        F.round(F.exp("log_price"), 4).alias("typical_price"),
        F.round(F.exp("usual_log_price"), 4).alias("usual_price"),
        *[F.round(score, 4).alias(f"{name}_score") for name, score in scores.items()],
        F.greatest(*map(F.abs, scores.values())).alias("score"),
    )
    signal = F.coalesce(
        *[F.when(F.abs(f"{n}_score") == F.col("score"), n) for n in scores]
    )
    anomalies = (
        scored.filter(F.col("score") >= min_score)
        .withColumn("score", F.round("score", 4))
        .withColumn("signal", signal)
    )
    order_by = [F.desc("score"), "product_id", _DATE_COLUMN]
    return assign_surrogate_keys(
        stage(anomalies, "unusual-days"), "unusual_rank", order_by
    )
