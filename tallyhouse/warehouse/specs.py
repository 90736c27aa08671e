"""Warehouse table definitions: data types, constraints, defaults and keys.

Parquet enforces none of these, so ``constraints`` validates rows before they are written.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import StructType

from tallyhouse.functions.money import AMOUNT_TYPE
from tallyhouse.schemas import schema_of

# Sentinel default that resolves to the timestamp of the run that writes the row.
RUN_TIME = object()

# ``created_by`` values for regular rows and for facts backfilled from another system.
CREATED_BY = "tallyhouse"
BACKFILLED_BY = "backfill"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints. ``max_length`` is measured in code points."""

    name: str
    data_type: str
    required: bool = False
    max_length: int | None = None
    non_negative: bool = False
    default: object = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition: columns, unique ``key`` and optional surrogate key (``serial``)."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    serial: str | None = None

    @property
    def schema(self) -> StructType:
        """The Spark schema of the stored table."""
        return schema_of(**{field.name: field.data_type for field in self.fields})

    def only(self, columns: list[str]) -> TableSpec:
        """Return a copy of this spec with only the fields named in ``columns``."""
        return replace(self, fields=tuple(f for f in self.fields if f.name in columns))


_PRODUCT_ID = Field("product_id", "long", required=True)
_PRODUCT_NAME = Field("product_name", "string", required=True, max_length=255)
_CATEGORY = Field("category", "string", max_length=100)
_SUPPLIER = Field("supplier", "string", max_length=255)
_PRICE_CATEGORY = Field("price_category", "string", max_length=50)
_EXTRACTION_DATE = Field("extraction_date", "date", required=True)
_SUMMARY_ID = Field("summary_id", "long", required=True)
_CREATED_TIMESTAMP = Field("created_timestamp", "timestamp", default=RUN_TIME)
_UPDATED_TIMESTAMP = Field("updated_timestamp", "timestamp", default=RUN_TIME)
_IS_ACTIVE = Field("is_active", "boolean", default=True)

# Columns that were not in the original fact table schema.
REPORTING_FIELDS = (
    _PRICE_CATEGORY,
    Field("discount_tier", "string", max_length=50),
    _CATEGORY,
    _SUPPLIER,
)

# Columns hashed to detect a redelivered sale.
HASHED_COLUMNS = (
    "product_id",
    "product_name",
    "price",
    "quantity",
    "extraction_timestamp",
)

SALES_FACT = TableSpec(
    "sales_fact",
    (
        Field("sales_id", "long", required=True),
        _PRODUCT_ID,
        _PRODUCT_NAME,
        Field("price", "decimal(10,2)", required=True, non_negative=True),
        Field("quantity", "integer", required=True, non_negative=True),
        Field("total_amount", AMOUNT_TYPE, required=True, non_negative=True),
        Field("extraction_timestamp", "timestamp", required=True),
        _EXTRACTION_DATE,
        Field("load_timestamp", "timestamp", default=RUN_TIME),
        Field("record_hash", "string", required=True, max_length=64),
        _IS_ACTIVE,
        Field("created_by", "string", max_length=100, default=CREATED_BY),
        *REPORTING_FIELDS,
    ),
    key=("sales_id",),
    serial="sales_id",
)

PRODUCT_DIM = TableSpec(
    "product_dim",
    (
        _PRODUCT_ID,
        _PRODUCT_NAME,
        _CATEGORY,
        _SUPPLIER,
        _PRICE_CATEGORY,
        _CREATED_TIMESTAMP,
        _UPDATED_TIMESTAMP,
        _IS_ACTIVE,
    ),
    key=("product_id",),
)

DATE_DIM = TableSpec(
    "date_dim",
    (
        Field("date_key", "date", required=True),
        Field("year", "integer", required=True),
        Field("month", "integer", required=True),
        Field("day", "integer", required=True),
        Field("quarter", "integer", required=True),
        Field("month_name", "string", required=True, max_length=20),
        Field("day_of_week", "integer", required=True),
        Field("day_name", "string", required=True, max_length=20),
        Field("is_weekend", "boolean", default=False),
        Field("is_holiday", "boolean", default=False),
    ),
    key=("date_key",),
)

DAILY_SUMMARY = TableSpec(
    "daily_sales_summary",
    (
        _SUMMARY_ID,
        _EXTRACTION_DATE,
        replace(_CATEGORY, required=True),
        Field("daily_revenue", "decimal(15,2)", required=True),
        Field("daily_transaction_count", "integer", required=True),
        Field("daily_avg_transaction", AMOUNT_TYPE, required=True),
        Field("daily_max_transaction", AMOUNT_TYPE, required=True),
        Field("aggregation_level", "string", max_length=50, default="daily"),
        _CREATED_TIMESTAMP,
    ),
    key=("extraction_date", "category"),
    serial="summary_id",
)

PRODUCT_SUMMARY = TableSpec(
    "product_sales_summary",
    (
        _SUMMARY_ID,
        _PRODUCT_ID,
        _PRODUCT_NAME,
        _CATEGORY,
        Field("product_total_revenue", "decimal(15,2)", required=True),
        Field("product_transaction_count", "integer", required=True),
        Field("product_avg_transaction", AMOUNT_TYPE, required=True),
        Field("aggregation_level", "string", max_length=50, default="product"),
        _CREATED_TIMESTAMP,
        _UPDATED_TIMESTAMP,
    ),
    key=("product_id",),
    serial="summary_id",
)

# Names of the five tables in a warehouse export.
EXPORT_NAMES = {
    SALES_FACT: "stored_sales_fact",
    PRODUCT_DIM: "stored_product_dim",
    DATE_DIM: "stored_date_dim",
    DAILY_SUMMARY: "stored_daily_summary",
    PRODUCT_SUMMARY: "stored_product_summary",
}
