"""Warehouse storage layout and the shared upsert for dimension and summary tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.merge import upsert
from tallyhouse.operators.ordering import generate_unique_key, get_max_key
from tallyhouse.schemas import schema_of
from tallyhouse.storage.catalog import create_database, table_name
from tallyhouse.storage.files import HighWaterMark, DurableJsonValue
from tallyhouse.storage.tables import PartitionedTable, VersionedTable
from tallyhouse.warehouse.constraints import column_defaults, require_valid
from tallyhouse.warehouse.specs import SALES_FACT, TableSpec

QUARANTINE_SCHEMA = schema_of(
    extraction_date="date", reasons="string", given_values="string", batch="string"
)


@dataclass(frozen=True)
class Warehouse:
    """A star schema stored under ``root``, and registered in the catalog if ``database`` is set."""

    spark: SparkSession
    root: str
    database: str | None = None

    def __post_init__(self) -> None:
        if self.database:
            create_database(self.spark, self.database, self.root)

    @property
    def sales_fact(self) -> PartitionedTable:
        """The fact table, partitioned by extraction date."""
        path, catalog_name = self._place(SALES_FACT)
        return PartitionedTable(
            self.spark, path, SALES_FACT.schema, "extraction_date", catalog_name
        )

    @property
    def fact_keys(self) -> HighWaterMark:
        """The highest ``sales_id`` allocated so far, even if its row has since been replaced."""
        return HighWaterMark(self.spark, f"{self.root}/progress/fact_keys")

    @property
    def stored_fact_keys(self) -> HighWaterMark:
        """The highest ``sales_id`` across completed loads."""
        return HighWaterMark(self.spark, f"{self.root}/progress/stored_fact_keys")

    @property
    def published_facts(self) -> DurableJsonValue:
        """The revisions of the fact table's date partitions as of the last load."""
        return DurableJsonValue(self.spark, f"{self.root}/progress/published_facts")

    def table(self, spec: TableSpec) -> VersionedTable:
        """Return the versioned dimension or summary table for ``spec``."""
        path, catalog_name = self._place(spec)
        return VersionedTable(self.spark, path, spec.schema, catalog_name)

    def quarantine(self, spec: TableSpec) -> PartitionedTable:
        """Return the table of rejected rows for ``spec``, partitioned by batch."""
        path = f"{self.root}/quarantine/{spec.name}"
        return PartitionedTable(self.spark, path, QUARANTINE_SCHEMA, "batch")

    def set_aside(self, spec: TableSpec, batch: str, rejected_df: DataFrame) -> None:
        """Quarantine a batch's rejected rows with their reasons and original values as JSON."""
        values_json = F.to_json(
            "given", {"ignoreNullFields": "false", "timeZone": "UTC"}
        )
        self.quarantine(spec).write_partition(
            batch, rejected_df.withColumn("given_values", values_json)
        )

    def upsert(
        self,
        spec: TableSpec,
        updates_df: DataFrame,
        run_time: datetime,
        filter_existing: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert one row per key into a dimension or summary table, overwriting existing values.

        Inserted rows get the column defaults and a surrogate key above the current maximum.
        Existing rows keep theirs, and ``updated_timestamp`` is set only when a value changes, so
        the upsert is idempotent. ``filter_existing`` optionally filters the existing rows first.
        A failure leaves the current table version unchanged.
        """
        table = self.table(spec)
        existing_df = table.read()
        on_insert = column_defaults(spec, run_time)
        if spec.serial:
            max_key = get_max_key(existing_df, spec.serial) if table.version() else 0
            on_insert[spec.serial] = generate_unique_key(max_key)
        table.write(
            upsert(
                filter_existing(existing_df) if filter_existing else existing_df,
                require_valid(updates_df, spec),
                spec.key,
                on_insert,
                on_change={"updated_timestamp": timestamp_literal(run_time)},
            )
        )

    def _place(self, spec: TableSpec) -> tuple[str, str | None]:
        catalog_name = table_name(self.database, spec.name) if self.database else None
        return f"{self.root}/{spec.name}", catalog_name
