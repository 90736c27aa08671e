"""Detection of hot keys, which have too many rows for a single task.

Joins and windows handle these few keys separately and use Spark's cheaper default plan for the rest.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schemas import quoted

# A key with more rows than this threshold is hot and is split into slices of about this size.
ROWS_PER_SLICE_SETTING = "spark.tallyhouse.rowsPerSlice"
ROWS_PER_SLICE = 100_000

# Caps the broadcast list of hot keys. Any key beyond the cap is processed unsplit and accounts for
# less than 0.01% of the rows.
MAX_BUSY_KEYS = 10_000

# Sampling this many rows per slice estimates a key's row count to within about 10%.
_SAMPLES_PER_SLICE = 200


def rows_per_slice(spark: SparkSession) -> int:
    """Return the maximum number of rows a single task should process for one key."""
    return int(spark.conf.get(ROWS_PER_SLICE_SETTING, str(ROWS_PER_SLICE)))


def hashable_non_float_columns(rows: DataFrame) -> list[str]:
    """Return the names of hashable columns that contain no floating-point values."""
    return [
        name for name, dtype in rows.dtypes if not re.search("double|float|map", dtype)
    ]


def deterministic_salt(rows: DataFrame) -> Column:
    """Return a per-row salt that is stable across task retries.

    Shuffling on a non-deterministic salt would drop some rows and duplicate others on retry. This
    rules out row position, and also doubles, whose last digit may depend on summation order.
    Exact duplicates are distinguished by partition ID.
    """
    return (
        F.hash(F.lit(0), *hashable_non_float_columns(rows)).cast("bigint")
        + F.spark_partition_id()
    )


@dataclass(frozen=True, eq=False)
class HotKeys:
    """Hot-key hashes, each with the number of slices to split that key's rows into."""

    key_hash: Column
    listed: DataFrame

    def only(self, rows: DataFrame) -> DataFrame:
        """Return the rows with hot keys."""
        return self._join(rows, "left_semi")

    def without(self, rows: DataFrame) -> DataFrame:
        """Return the rows with non-hot keys."""
        return self._join(rows, "left_anti")

    def salt(self, rows: DataFrame) -> DataFrame:
        """Add ``_salt`` to distribute each hot key's rows across its slices. Other keys get 0."""
        salt = F.pmod(deterministic_salt(rows), F.ifnull("_slices", F.lit(1))).cast(
            "int"
        )
        return self._join(rows, "left").select(*rows.columns, salt.alias("_salt"))

    def repeat(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per possible ``_salt`` value for its key."""
        salts = F.sequence(F.lit(0), F.ifnull("_slices", F.lit(1)) - 1)
        return self._join(rows, "left").select(
            *rows.columns, F.explode(salts).alias("_salt")
        )

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(F.broadcast(self.listed), self.key_hash == F.col("_key"), how)


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], slice_size: int | None = None
) -> HotKeys | None:
    """Detect hot keys by sampling only the key columns. Return None if there are none.

    Most keys are rare, so an exact count would shuffle almost as many rows as the input. The
    estimate only selects each key's plan; every row is still processed and results are unaffected.
    """
    spark = rows.sparkSession
    slice_size = slice_size or rows_per_slice(spark)
    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_size)
    typed_keys = [
        F.col(quoted(name)).try_cast(rows.schema[name].dataType) for name in keys
    ]
    key_hash = F.xxhash64(F.lit(0), *typed_keys)
    top_keys = (
        rows.sample(samples_per_slice / slice_size, seed=0)
        .groupBy(key_hash.alias("_key"))
        .agg(F.ceil(F.count("*") / samples_per_slice).cast("int").alias("_slices"))
        .filter("_slices > 1")
        .orderBy(F.desc("_slices"), "_key")
        .limit(MAX_BUSY_KEYS)
        .toArrow()
    )
    return (
        HotKeys(key_hash, spark.createDataFrame(top_keys))
        if top_keys.num_rows
        else None
    )
