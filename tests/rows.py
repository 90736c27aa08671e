"""Helpers for building small test inputs. All names, messages and numbers in the tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.functions.times import utc
from tallyhouse.operators.cleaning import standardize_sales
from tallyhouse.operators.enrichment import enrich_products
from tallyhouse.operators.rules import label_sales
from tallyhouse.operators.skew import ROWS_PER_SLICE_SETTING
from tallyhouse.snapshot import INPUT_SCHEMAS

NAN, INFINITY = float("nan"), float("inf")

# Disable automatic broadcast joins and treat any key with more than three rows as a hot key.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    ROWS_PER_SLICE_SETTING: "3",
}

CSV_HEADER = ",".join(schemas.SALES_RECORD.names)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def crash_at(owner: object, function: str, after_call: bool = False) -> Iterator[None]:
    """Patch a function to raise, after running it if ``after_call``, and expect the block to fail."""
    original = getattr(owner, function)

    def crash(*args, **kwargs):
        if after_call:
            original(*args, **kwargs)
        raise RuntimeError("simulated crash")

    with patch.object(owner, function, crash), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


def nightly_run_time(day: int, hour: int = 2) -> datetime:
    """Return the UTC timestamp of a nightly run in January 2024."""
    return utc(2024, 1, day, hour)


def january(day: int) -> date:
    """Return a date in January 2024."""
    return date(2024, 1, day)


def sale(product_id=1, name="bolt", price=10.0, quantity=1, day=1, **others) -> dict:
    """Build a sales record extracted by a nightly run in January 2024."""
    return {
        "product_id": product_id,
        "product_name": name,
        "price": price,
        "quantity": quantity,
        "extraction_timestamp": nightly_run_time(day),
        "extraction_job": "extract-sales-data",
        "source_system": "sales_db",
        "extraction_date": january(day),
        **others,
    }


def make_job_log_entry(
    log_id: int, offset_minutes: float, status="success", minutes=1, **others
) -> dict:
    """Build a job log entry that starts ``offset_minutes`` after the first scheduled nightly run."""
    start = nightly_run_time(1) + timedelta(minutes=offset_minutes)
    return {
        "log_id": log_id,
        "job_name": "load-sales-data",
        "job_type": "load",
        "start_timestamp": start,
        "end_timestamp": (
            None if minutes is None else start + timedelta(minutes=minutes)
        ),
        "status": status,
        "environment": "prod",
        **others,
    }


def make_quality_log_entry(
    quality_id: int, offset_minutes: float | None, status="fail", **others
) -> dict:
    """Build a data quality log entry for the same job as ``make_job_log_entry``."""
    return {
        "quality_id": quality_id,
        "job_name": "load-sales-data",
        "table_name": "sales_fact",
        "check_name": "repeated_keys",
        "check_type": "duplicate_check",
        "status": status,
        "check_timestamp": (
            None
            if offset_minutes is None
            else nightly_run_time(1) + timedelta(minutes=offset_minutes)
        ),
        "environment": "prod",
        **others,
    }


def create_df(spark: SparkSession, schema_ddl: str, *rows: Sequence) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``id long, name string``."""
    schema = StructType.fromDDL(schema_ddl)
    return schemas.literal_frame(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    )


def extracted(spark: SparkSession, *sales: dict) -> DataFrame:
    """Create an extracted sales DataFrame from ``sale`` records."""
    return schemas.literal_frame(spark, sales, schemas.SALES_EXTRACTED)


def lookup(spark: SparkSession, *rows: Sequence) -> DataFrame:
    """Create a product lookup DataFrame of IDs, categories and suppliers."""
    return create_df(spark, "product_id long, category string, supplier string", *rows)


def transformed(
    spark: SparkSession, *sales: dict, listed: Sequence[Sequence] = ()
) -> DataFrame:
    """Transform ``sale`` records into input for the load step, without deduplicating them."""
    labeled_df = label_sales(standardize_sales(extracted(spark, *sales)))
    return enrich_products(labeled_df, lookup(spark, *listed))


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples, nulls first. Timestamps are in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    tuples = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def write_rows(path: Path, rows: Sequence[dict], schema: StructType) -> str:
    """Write one Parquet file without Spark."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)
    return str(path)


def write_snapshot(folder: Path, **tables: Sequence[dict]) -> str:
    """Write a snapshot with the given rows. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def data_files(folder: str) -> dict[str, int]:
    """Map each Parquet file under a folder to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
