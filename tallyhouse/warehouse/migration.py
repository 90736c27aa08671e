"""Schema migration for fact tables created before the reporting columns existed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.rules import add_discount_tier, add_price_category
from tallyhouse.storage import catalog
from tallyhouse.warehouse.specs import REPORTING_FIELDS, SALES_FACT


def create_fact_table(
    spark: SparkSession, database: str, root: str, schema: StructType
) -> str:
    """Create the warehouse database and fact table if they don't exist; return the table name."""
    catalog.create_database(spark, database, root)
    name = catalog.table_name(database, SALES_FACT.name)
    catalog.create_table(spark, name, f"{root}/{SALES_FACT.name}", schema)
    return name


def add_reporting_columns(spark: SparkSession, table: str) -> list[str]:
    """Add any missing reporting columns to the table and return their names.

    This is idempotent and only updates catalog metadata, regardless of table size.
    """
    reporting_spec = SALES_FACT.only([field.name for field in REPORTING_FIELDS])
    return catalog.evolve_schema(spark, table, reporting_spec.schema)


def append_labeled_facts(facts: DataFrame, table: str) -> None:
    """Append legacy-schema facts to a migrated table, adding price category and discount tier."""
    catalog.append_to_table(add_discount_tier(add_price_category(facts)), table)
