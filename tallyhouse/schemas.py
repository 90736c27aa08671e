"""Schemas of the input and published tables, and helpers to build small DataFrames from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType


def schema_of(base: StructType | None = None, /, **column_types: str) -> StructType:
    """Build a flat, nullable schema from the fields of ``base`` plus one per keyword argument."""
    schema = StructType(list(base or []))
    for name, data_type in column_types.items():
        schema.add(name, data_type)
    return schema


SALES_RECORD = schema_of(
    transaction_id="long",
    product_id="long",
    product_name="string",
    price="double",
    quantity="integer",
    date_created="string",
)

SALES_EXTRACTED = schema_of(
    SALES_RECORD,
    extraction_timestamp="timestamp",
    extraction_job="string",
    source_system="string",
    extraction_date="date",
)

SALES_TRANSFORMED = schema_of(
    SALES_EXTRACTED,
    total_amount="double",
    price_category="string",
    discount_tier="string",
    running_total="double",
    extraction_year="integer",
    extraction_month="integer",
    extraction_day="integer",
    category="string",
    supplier="string",
)

DAILY_SALES = schema_of(
    extraction_date="date",
    category="string",
    daily_revenue="double",
    daily_transaction_count="long",
    daily_avg_transaction="double",
    daily_max_transaction="double",
    aggregation_level="string",
)

PRODUCT_SALES = schema_of(
    product_id="long",
    product_name="string",
    category="string",
    product_total_revenue="double",
    product_transaction_count="long",
    product_avg_transaction="double",
    aggregation_level="string",
)

CSV_LINES = schema_of(
    file_name="string", line_no="long", arrived_at="timestamp", line_text="string"
)

API_PAGES = schema_of(page_id="long", fetched_at="timestamp", body="string")

PRODUCT_LOOKUP = schema_of(product_id="long", category="string", supplier="string")

_PRODUCT = schema_of(
    product_id="long",
    product_name="string",
    category="string",
    supplier="string",
    price_category="string",
)

STORED_PRODUCTS = schema_of(
    _PRODUCT,
    created_timestamp="timestamp",
    updated_timestamp="timestamp",
    is_active="boolean",
)

PRODUCT_SUBMISSIONS = schema_of(_PRODUCT, entry_no="long")

FACT_STAGING = schema_of(
    sales_id="long",
    product_id="long",
    product_name="string",
    price="double",
    quantity="long",
    total_amount="double",
    extraction_timestamp="timestamp",
    extraction_date="string",
)

JOB_LOG = schema_of(
    log_id="long",
    job_name="string",
    job_type="string",
    start_timestamp="timestamp",
    end_timestamp="timestamp",
    status="string",
    records_processed="long",
    error_message="string",
    environment="string",
    created_by="string",
)

QUALITY_LOG = schema_of(
    quality_id="long",
    job_name="string",
    table_name="string",
    check_name="string",
    check_type="string",
    expected_value="string",
    actual_value="string",
    status="string",
    check_timestamp="timestamp",
    environment="string",
)

PERFORMANCE_METRICS = schema_of(
    metric_id="long",
    log_id="long",
    job_name="string",
    environment="string",
    execution_date="date",
    duration_seconds="long",
    records_per_second="decimal(10,2)",
    cpu_usage_percent="decimal(5,2)",
    memory_usage_mb="integer",
    created_timestamp="timestamp",
)

HOLIDAYS = schema_of(holiday_date="date", holiday_name="string")


def quoted(name: str) -> str:
    """Quote and escape an identifier for use in Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def extend_schema(schema: StructType, df: DataFrame) -> StructType:
    """Return ``schema`` with any additional columns from ``df`` appended."""
    existing_names = {name.lower() for name in schema.names}
    new_fields = [
        field
        for field in df.schema.toNullable()
        if field.name.lower() not in existing_names
    ]
    return StructType(
        [*schema, *(StructField(field.name, field.dataType) for field in new_fields)]
    )


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with nulls."""
    existing_names = {name.lower() for name in df.columns}

    def build_cast_expr(field: StructField) -> str:
        value = quoted(field.name) if field.name.lower() in existing_names else "NULL"
        return (
            f"CAST({value} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        )

    return df.selectExpr(*map(build_cast_expr, schema))


def literal_frame(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame without starting Python workers.

    Intended for a small number of records, such as log entries or settings.
    """
    table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it can eliminate joins."""
    return align_to_schema(spark.range(0).select().limit(0), schema)
