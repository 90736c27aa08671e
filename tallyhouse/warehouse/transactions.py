"""Deduplicate re-extracted sales by storing only the latest version of each transaction."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schemas import SALES_EXTRACTED, SALES_RECORD, align_to_schema, schema_of
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import scratch_scope, stage
from tallyhouse.storage.sinks import repartition_for_write
from tallyhouse.storage.tables import PartitionedTable

_KEY_COLUMNS = ("source_system", "transaction_id")

# Versions of a transaction are compared on these columns, in order; the greatest is kept.
_PRECEDENCE_COLUMNS = (
    "extraction_timestamp",
    "product_id",
    "product_name",
    "price",
    "quantity",
    "date_created",
)

_STORED_SCHEMA = schema_of(
    SALES_RECORD,
    source_system="string",
    extraction_timestamp="timestamp",
    first_extracted="timestamp",
    first_id="long",
)


def get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return the latest version of each transaction, with its earliest ``first_extracted``."""
    latest_df = versions_df.groupBy(*_KEY_COLUMNS).agg(
        F.max(F.struct(*_PRECEDENCE_COLUMNS)).alias("winner"),
        F.min("first_extracted").alias("first_extracted"),
    )
    return latest_df.select(*_KEY_COLUMNS, "winner.*", "first_extracted")


@dataclass(frozen=True)
class TransactionTable:
    """A table with one row per source system and transaction ID.

    It is range-partitioned by ID, with each partition named after its lower bound. A batch
    rewrites only the affected partitions and splits any that exceed ``rows_per_range``. Source
    IDs increase over time, so only the few partitions holding recent IDs are affected.
    """

    spark: SparkSession
    root: str
    rows_per_range: int = 5_000_000

    def read(self) -> DataFrame:
        """Return the stored transactions, with their values as extracted."""
        columns = [
            *_KEY_COLUMNS,
            *_PRECEDENCE_COLUMNS[1:],
            "extraction_timestamp",
            "first_extracted",
        ]
        return self._table.read().select(columns)

    @property
    def unidentified(self) -> PartitionedTable:
        """Rows quarantined for a null ``transaction_id``, partitioned by batch."""
        schema = schema_of(SALES_EXTRACTED, batch="string")
        return PartitionedTable(
            self.spark, f"{self.root}/unidentified", schema, "batch"
        )

    def merge(self, extracted_df: DataFrame, batch: str) -> None:
        """Merge a batch into the table. Merges are idempotent and order-independent."""
        has_id = F.col("transaction_id").isNotNull()
        with scratch_scope(self.spark):
            run_concurrently(
                self.spark,
                lambda: self.unidentified.write_partition(
                    batch, extracted_df.filter(~has_id)
                ),
                lambda: self._upsert(extracted_df.filter(has_id)),
            )

    def _upsert(self, df: DataFrame) -> None:
        updates_df = align_to_schema(
            df.withColumn("first_extracted", F.col("extraction_timestamp")),
            _STORED_SCHEMA,
        )
        lower_bounds = {int(bound) for bound in self._table.revisions()}
        min_id = updates_df.agg(F.min("transaction_id")).first()[0]
        if min_id is None:
            return
        lower_bounds.add(min({min_id, *lower_bounds}))
        affected_partitions = self._table.partitions_of(
            _assign_range_partitions(updates_df, lower_bounds)
        )
        combined_df = self._table.read_partitions(affected_partitions).unionByName(
            updates_df
        )
        latest_df = stage(get_latest_versions(combined_df), "transactions")
        lower_bounds |= self._splits(_assign_range_partitions(latest_df, lower_bounds))
        output_df = repartition_for_write(
            _assign_range_partitions(latest_df, lower_bounds),
            "first_id",
            ["transaction_id"],
        )
        self._table.replace_partitions(output_df, stale=affected_partitions)

    def _splits(self, partitioned_df: DataFrame) -> set[int]:
        """Return the IDs at which to split oversized partitions into roughly half-full ones."""
        counts_df = partitioned_df.groupBy("first_id").count()
        oversized = dict(
            counts_df.filter(F.col("count") > self.rows_per_range).collect()
        )
        num_partitions = 2 * sum(oversized.values()) // self.rows_per_range
        if not num_partitions:
            return set()
        quantiles = [i / num_partitions for i in range(1, num_partitions)]
        split_points = F.percentile_approx(
            "transaction_id", quantiles, 100 * num_partitions
        )
        return set(
            partitioned_df.filter(F.col("first_id").isin(list(oversized)))
            .agg(split_points)
            .first()[0]
        )

    @property
    def _table(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.root}/latest", _STORED_SCHEMA, "first_id"
        )


def _assign_range_partitions(df: DataFrame, lower_bounds: Collection[int]) -> DataFrame:
    """Set ``first_id`` to the greatest lower bound <= ``transaction_id``, using binary search."""
    sorted_bounds = F.lit(np.array(sorted(lower_bounds), np.int64))
    steps = F.lit(
        [1 << power for power in reversed(range(len(lower_bounds).bit_length()))]
    )

    def advance_index(index: Column, step: Column) -> Column:
        can_advance = F.get(sorted_bounds, index + step) <= F.col("transaction_id")
        return F.when(can_advance, index + step).otherwise(index)

    return df.withColumn(
        "first_id", F.get(sorted_bounds, F.aggregate(steps, F.lit(0), advance_index))
    )
