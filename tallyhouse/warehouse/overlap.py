"""Compare an incoming batch with stored facts to decide which rows to load and which to replace.

Backfilled facts represent different sales from extracted ones, so they are never matched or replaced.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.lineage import union_sources
from tallyhouse.storage.tables import PartitionedTable
from tallyhouse.warehouse.constraints import is_accepted
from tallyhouse.warehouse.specs import BACKFILLED_BY, HASHED_COLUMNS


class IncrementalBatch(NamedTuple):
    """A batch's remaining rows, its original row count per date, and the dates it replaces."""

    rows: DataFrame
    offered: dict[date | None, int]
    replace_days: set[date]


def was_extracted() -> Column:
    """Return a predicate matching facts loaded by the extract rather than a backfill."""
    return ~F.col("created_by").eqNullSafe(BACKFILLED_BY)


def is_superseded(replace_days: Collection[date]) -> Column:
    """Return a predicate matching stored facts replaced by a reload of ``replace_days``."""
    return F.col("extraction_date").isin(list(replace_days)) & was_extracted()


def drop_already_loaded(screened: DataFrame, facts: DataFrame) -> IncrementalBatch:
    """Drop valid rows that match a stored fact. The resulting batch is append-only."""
    batch_stats = _collect_daily_stats(screened)
    stored = _with_empty_reasons(facts)
    changed_stats = _find_changed_days(
        batch_stats, _collect_daily_stats(_filter_to_time_range(stored, batch_stats))
    )
    existing = _filter_to_time_range(stored, changed_stats).drop("extraction_date")
    return _build_incremental_batch(
        screened,
        batch_stats,
        {row.extraction_date for row in changed_stats},
        existing,
        set(),
    )


def against_whole_days(
    screened: DataFrame, table: PartitionedTable, replace_days: Collection[date] = ()
) -> IncrementalBatch:
    """Drop already loaded rows from a batch of full daily snapshots, reading only their partitions.

    If a stored fact is missing from the batch or occurs a different number of times, its date is
    treated as re-extracted, regardless of timestamps. It is replaced, along with ``replace_days``.
    """
    day = F.col("extraction_date")
    batch_stats = _collect_daily_stats(screened)
    stored = _with_empty_reasons(
        table.read_partitions(row.extraction_date for row in batch_stats)
    )
    stored_stats = _collect_daily_stats(stored)
    changed_days = {
        row.extraction_date for row in _find_changed_days(batch_stats, stored_stats)
    }
    candidate_days = changed_days & {row.extraction_date for row in stored_stats} - set(
        replace_days
    )
    overwrite_days = set(replace_days)
    if candidate_days:
        sides = [
            stored.withColumn("old", F.lit(True)),
            screened.withColumn("old", F.lit(False)),
        ]
        combined = union_sources(sides).filter(is_accepted() & day.isin(candidate_days))
        old_count = F.count_if("old").alias("old")
        new_count = F.count_if(~F.col("old")).alias("new")
        row_counts = combined.groupBy(day, *HASHED_COLUMNS).agg(old_count, new_count)
        overwrite_days |= table.partitions_of(
            row_counts.filter("old > 0 AND old <> new")
        )
    existing = stored.filter(day.isin(candidate_days - overwrite_days))
    return _build_incremental_batch(
        screened, batch_stats, changed_days | overwrite_days, existing, overwrite_days
    )


def _with_empty_reasons(facts: DataFrame) -> DataFrame:
    """Select extracted facts and add an empty ``reasons`` so that they match only valid rows."""
    reasons = F.lit("").alias("reasons")
    return facts.filter(was_extracted()).select(
        *HASHED_COLUMNS, "extraction_date", reasons
    )


def _find_changed_days(batch_stats: list[Row], stored_stats: list[Row]) -> list[Row]:
    """Return batch stats for days whose row count or checksum differs from the stored facts."""
    fingerprints = {row.extraction_date: row.content for row in stored_stats}
    return [
        row
        for row in batch_stats
        if row.content != fingerprints.get(row.extraction_date)
    ]


def _build_incremental_batch(
    screened: DataFrame,
    batch_stats: list[Row],
    changed_days: set[date],
    existing: DataFrame,
    replace_days: set[date],
) -> IncrementalBatch:
    """Anti-join only rejected rows and ``changed_days``, as a batch may repeat the full history."""
    candidates = screened.filter(
        F.col("extraction_date").isin(changed_days) | ~is_accepted()
    )
    new_rows = join_lookup(
        candidates, existing.distinct(), existing.columns, "left_anti"
    )
    return IncrementalBatch(
        new_rows, {row.extraction_date: row.rows for row in batch_stats}, replace_days
    )


def _collect_daily_stats(screened: DataFrame) -> list[Row]:
    """Collect each date's row count, time range and ``content`` (valid row count and checksum)."""
    row_hash = F.when(is_accepted(), F.xxhash64(*HASHED_COLUMNS))
    micros = F.unix_micros("extraction_timestamp")
    return (
        screened.groupBy("extraction_date")
        .agg(
            F.count("*").alias("rows"),
            F.array_compact(F.array(F.min(micros), F.max(micros))).alias("span"),
            F.struct(F.count(row_hash), F.sum(row_hash.cast("decimal(28,0)"))).alias(
                "content"
            ),
        )
        .collect()
    )


def _filter_to_time_range(facts: DataFrame, daily_stats: Collection[Row]) -> DataFrame:
    """Filter facts to the time range of ``daily_stats``; facts outside it cannot match."""
    timestamps = [ts for row in daily_stats for ts in row.span]
    if not timestamps:
        return facts.limit(0)
    bounds = (
        F.timestamp_micros(F.lit(micros))
        for micros in (min(timestamps), max(timestamps))
    )
    return facts.filter(F.col("extraction_timestamp").between(*bounds))
