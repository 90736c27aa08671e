"""Gap filling for daily time series, and grouping by calendar period."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F


def date_span(
    df: DataFrame, date_col: str = "extraction_date"
) -> tuple[date | None, date | None]:
    """Return the earliest and latest date in a column, or ``(None, None)`` for empty input."""
    return tuple(df.agg(F.min(date_col), F.max(date_col)).first())


def build_date_range(
    spark: SparkSession, start: date | None, end: date | None, date_col: str
) -> DataFrame:
    """Return one row per date from ``start`` to ``end`` inclusive, or no rows if either is None."""
    num_days = (end - start).days + 1 if start and end else 0
    offsets = spark.range(num_days, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(date_col)
    )


def fill_calendar(
    daily_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    start: date | Column | None,
    end: date | None,
) -> DataFrame:
    """Fill in each key's missing dates from ``start`` to ``end``; added rows have null values.

    ``daily_df`` must have at most one row per key and date, all within the range, which bounds the
    size of each window partition. ``start`` may be a column, evaluated on the key's earliest row.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    ranges_df = daily_df.withColumns(
        {
            "_from": F.when(
                F.lag(date_col).over(window).isNull(), F.lit(start)
            ).otherwise(F.col(date_col)),
            "_to": F.coalesce(F.date_sub(F.lead(date_col).over(window), 1), F.lit(end)),
        }
    )
    value_cols = [name for name in daily_df.columns if name not in (*keys, date_col)]
    return ranges_df.withColumn("_day", F.explode(F.sequence("_from", "_to"))).select(
        *keys,
        F.col("_day").alias(date_col),
        *[
            F.when(F.col("_day") == F.col(date_col), F.col(name)).alias(name)
            for name in value_cols
        ],
    )


def group_by_period_with_totals(
    df: DataFrame, date_col: str, levels: Sequence[str], label_col: str
) -> GroupedData:
    """Group by each period containing ``date_col``, per ``label_col`` and in total (null label).

    Supported ``levels`` are ``day``, ``week``, ``month``, ``quarter``, ``year`` and ``all`` (which
    has a null ``period_start``). Unlike grouping sets, this preserves the partitioning of ``df``.
    """

    def build_period(level: str) -> Column:
        start_overrides = {"day": F.col(date_col), "all": F.lit(None).cast("date")}
        start = start_overrides.get(level, F.trunc(date_col, level))
        return F.struct(F.lit(level).alias("period_level"), start.alias("period_start"))

    return (
        df.select("*", F.inline(F.array([build_period(level) for level in levels])))
        .withColumn(label_col, F.explode(F.array(label_col, F.lit(None))))
        .groupBy("period_level", "period_start", label_col)
    )
