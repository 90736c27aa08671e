"""As-of and interval joins that avoid a per-key Cartesian product."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import epoch_period_index, seconds_between
from tallyhouse.operators.ordering import running_max

# Maps bucket width in seconds to the number of salts for a key's events in such a bucket. Widths
# range from 17 minutes to more than the largest possible gap between two timestamps.
_BUCKET_PARTS = {2**10: 1, 2**14: 1, 2**18: 8, 2**24: 64, 2**45: 256}


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    output_col: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    The match is added as the struct ``output_col``, which is null for unmatched rows. Timestamp
    ties are broken by the remaining right columns, in order, taking the greatest. Null keys and
    timestamps never match.
    """
    payload_cols = [
        right_time,
        *(c for c in right.columns if c not in (*on, right_time)),
    ]
    candidates = right.dropna(subset=[*on, right_time]).select(
        *on, F.col(right_time).alias("_time"), F.struct(payload_cols).alias(output_col)
    )
    timeline = left.withColumn("_time", F.col(left_time)).unionByName(
        candidates, allowMissingColumns=True
    )
    timeline = timeline.withColumn("_asks", F.col(output_col).isNull())
    matched = running_max(timeline, on, ["_time", "_asks"], **{output_col: output_col})
    return matched.filter("_asks").select(*left.columns, output_col)


def interval_join(
    intervals: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    start_col: str,
    end_col: str,
    time_col: str,
) -> DataFrame:
    """Join each interval to same-key events between ``start_col`` and ``end_col``, inclusive.

    Each interval is assigned to one or two time buckets of the smallest width that fits it, and
    each event to its bucket at every width, so only rows close in time are compared. Wide buckets
    are salted to spread a hot key's events across tasks; only the rare long intervals are
    replicated for every salt. Both sides may be streaming DataFrames.
    """
    duration = seconds_between(start_col, end_col)
    width = F.coalesce(
        *[F.when(duration <= seconds, seconds) for seconds in _BUCKET_PARTS]
    )
    num_salts = F.create_map(*map(F.lit, chain(*_BUCKET_PARTS.items())))[
        F.col("_width")
    ]
    buckets = F.array(
        epoch_period_index(start_col, F.col("_width")),
        epoch_period_index(end_col, F.col("_width")),
    )
    bucketed_intervals = (
        intervals.filter(F.col(start_col) <= F.col(end_col))
        .withColumn("_width", width)
        .withColumn("_bucket", F.explode(F.array_distinct(buckets)))
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    )
    salt = F.pmod(F.hash(*events.columns), num_salts)
    bucketed_events = events.withColumn(
        "_width", F.explode(F.lit(list(_BUCKET_PARTS)))
    ).withColumns(
        {"_bucket": epoch_period_index(time_col, F.col("_width")), "_salt": salt}
    )
    bucket_keys = ["_width", "_bucket", "_salt"]
    candidates = bucketed_intervals.join(bucketed_events, [*on, *bucket_keys])
    return candidates.filter(
        F.col(time_col).between(F.col(start_col), F.col(end_col))
    ).drop(*bucket_keys)
