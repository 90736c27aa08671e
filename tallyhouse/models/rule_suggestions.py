"""Suggest data quality checks and thresholds from historical data and logged check results.

Each metric is computed daily. Its threshold is a Tukey fence, three interquartile ranges beyond
the quartile, which is robust to outliers in the history. If more than 5% of days would breach it,
as with rare errors in small batches, it is widened to the 5th or 95th percentile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import is_finite
from tallyhouse.functions.parsing import parse_date, parse_number
from tallyhouse.functions.times import utc_date
from tallyhouse.operators.cleaning import has_real_price
from tallyhouse.quality.checks import BUSINESS_RULE, COUNT, FAIL, NULL_CHECK, WARNING
from tallyhouse.schemas import SALES_RECORD

AT_LEAST, AT_MOST = ">=", "<="

_RULE_KEYS = (
    "origin",
    "subject",
    "column_name",
    "check_name",
    "check_type",
    "comparison",
)

# A rule breached on at most this fraction of past days is reliable enough to fail a run.
_HARD_RULE_SHARE = 0.02

# A column whose median null rate exceeds this is treated as not supplied by the source.
_MISSING_COLUMN_SHARE = 0.5


def _metric_struct(
    column: str, name: str, check_type: str, comparison: str, value: Column
) -> Column:
    labels = zip(_RULE_KEYS[2:], (column, name, check_type, comparison))
    fields = [F.lit(label).alias(field) for field, label in labels]
    return F.struct(*fields, F.round(value.cast("double"), 6).alias("value"))


def _share(condition: Column) -> Column:
    return F.count_if(condition) / F.count("*")


def compute_batch_metrics(extracted: DataFrame) -> DataFrame:
    """Compute one metric ``value`` per source, day and candidate rule in a single scan."""
    is_invalid_date = (
        F.col("date_created").isNotNull() & parse_date("date_created").isNull()
    )
    typical_price = F.exp(F.avg(F.when(has_real_price(), F.log("price"))))
    violations = {
        ("price", "negative"): F.col("price") < 0,
        ("price", "non_finite"): ~is_finite("price"),
        ("quantity", "negative"): F.col("quantity") < 0,
        ("date_created", "unreadable"): is_invalid_date,
    }
    metrics = [
        _metric_struct("*", "min_rows", COUNT, AT_LEAST, F.count("*")),
        _metric_struct("*", "max_rows", COUNT, AT_MOST, F.count("*")),
        _metric_struct(
            "price", "min_typical_price", BUSINESS_RULE, AT_LEAST, typical_price
        ),
        _metric_struct(
            "price", "max_typical_price", BUSINESS_RULE, AT_MOST, typical_price
        ),
        *[
            _metric_struct(
                column,
                f"{column}_null_share",
                NULL_CHECK,
                AT_MOST,
                _share(F.isnull(column)),
            )
            for column in SALES_RECORD.names
        ],
        *[
            _metric_struct(
                column,
                f"{column}_{violation}_share",
                BUSINESS_RULE,
                AT_MOST,
                _share(condition),
            )
            for (column, violation), condition in violations.items()
        ],
    ]
    return (
        extracted.groupBy(F.col("source_system").alias("subject"), "extraction_date")
        .agg(F.array(metrics).alias("measures"))
        .select(F.lit("batches").alias("origin"), "subject", F.inline("measures"))
    )


def aggregate_logged_metrics(quality_log: DataFrame) -> DataFrame:
    """Return the worst numeric result of each logged check per table and day."""
    actual_value = parse_number("actual_value")
    comparison = F.when(F.col("expected_value").startswith(">"), AT_LEAST).otherwise(
        AT_MOST
    )
    worst = F.when(F.col("comparison") == AT_LEAST, F.min(actual_value)).otherwise(
        F.max(actual_value)
    )
    return (
        quality_log.dropna(subset=["expected_value", "check_timestamp"])
        .filter(is_finite(actual_value))
        .withColumns(
            {
                "origin": F.lit("quality_log"),
                "subject": F.col("table_name"),
                "column_name": F.lit("*"),
                "comparison": comparison,
            }
        )
        .groupBy(*_RULE_KEYS, utc_date("check_timestamp"))
        .agg(worst.alias("value"))
        .select(*_RULE_KEYS, "value")
    )


def suggest_quality_rules(
    extracted: DataFrame, quality_log: DataFrame, min_days: int = 7
) -> DataFrame:
    """Return one row per suggested rule, with the number of past days that would have breached it.

    ``origin`` is ``batches`` for a new rule on a source, or ``quality_log`` for a new threshold on
    an existing table check. ``subject`` is the name of that source or table.
    """
    daily_metrics = compute_batch_metrics(extracted).unionByName(
        aggregate_logged_metrics(quality_log)
    )
    # One value per rule and day, so each collected list is bounded by the number of dates.
    rules = daily_metrics.groupBy(*_RULE_KEYS).agg(
        F.collect_list("value").alias("values"),
        F.percentile("value", [0.05, 0.25, 0.5, 0.75, 0.95]).alias("quantiles"),
    )
    p05, p25, median, p75, p95 = (F.col("quantiles")[index] for index in range(5))
    is_lower_bound = F.col("comparison") == AT_LEAST
    # Use a multiplicative lower fence, since an additive one would often be negative.
    lower_bound = F.least(F.when(p25 > 0, p25 * F.pow(p25 / p75, 3)), p05)
    upper_bound = F.greatest(p75 + 3 * (p75 - p25), p95)
    threshold = F.round(F.when(is_lower_bound, lower_bound).otherwise(upper_bound), 6)

    def breaches_threshold(value: Column) -> Column:
        return F.when(is_lower_bound, value < F.col("threshold")).otherwise(
            value > F.col("threshold")
        )

    is_missing_column = F.col("check_name").endswith("_null_share") & (
        median > _MISSING_COLUMN_SHARE
    )
    is_hard_rule = F.col("days_tripped") <= F.col("days_observed") * _HARD_RULE_SHARE
    return (
        rules.filter((F.size("values") >= min_days) & ~is_missing_column)
        .withColumns({"threshold": threshold, "usual_value": F.round(median, 6)})
        .withColumn("days_observed", F.size("values"))
        .withColumn("days_tripped", F.size(F.filter("values", breaches_threshold)))
        .withColumn("on_breach", F.when(is_hard_rule, FAIL).otherwise(WARNING))
        .drop("values", "quantiles")
    )
