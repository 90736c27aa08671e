"""Capture a job's writes with size thresholds lowered to simulate large tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import SparkSession

from tallyhouse.operators.skew import ROWS_PER_SLICE_SETTING
from tallyhouse.sizes import ROWS_PER_TASK_SETTING
from tests.rows import get_physical_plan, sale, session_settings

# With the settings below, these rows span multiple tasks and product 0 is a hot key.
MANY_SALES = [
    sale(i % 20 if i % 3 else 0, price=i + 1.0, day=1 + i % 2) for i in range(120)
]

_SETTINGS = {
    ROWS_PER_TASK_SETTING: "100",
    ROWS_PER_SLICE_SETTING: "60",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class CapturedWrite(NamedTuple):
    """The columns and physical plan of a written DataFrame."""

    columns: list[str]
    plan: str


@contextmanager
def writes_with(spark: SparkSession, column: str) -> Iterator[list[CapturedWrite]]:
    """Capture writes of DataFrames containing the given column, forcing large-table query plans."""
    captured_writes = []
    dataframe_cls = type(spark.range(0))
    original_write_getter = dataframe_cls.write.fget

    def capture_write(df):
        if column in df.columns:
            captured_writes.append(CapturedWrite(df.columns, get_physical_plan(df)))
        return original_write_getter(df)

    with patch.object(
        dataframe_cls, "write", property(capture_write)
    ), session_settings(spark, _SETTINGS):
        yield captured_writes
