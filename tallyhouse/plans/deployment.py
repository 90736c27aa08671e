"""Table locations for an environment. Jobs exchange data only through these tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.monitoring.logs import JobRun, RunLogs
from tallyhouse.sources.intake import source_quarantine
from tallyhouse.storage.bulk import bulk_settings
from tallyhouse.storage.catalog import create_database, table_name
from tallyhouse.storage.scratch import new_scratch_path, scratch_scope
from tallyhouse.storage.tables import PartitionedTable, VersionedTable
from tallyhouse.warehouse.store import Warehouse

EXTRACTED_TABLE = "sales_extracted"
TRANSFORMED_TABLE = "sales_transformed"


@dataclass(frozen=True)
class Deployment:
    """An environment's catalog database, three storage roots and name.

    Warehouse tables are registered in a second database with a ``_dw`` suffix. Logs are stored
    under the warehouse root, unless ``logs_root`` is set to share them across deployments.
    """

    spark: SparkSession
    database: str
    data_root: str
    processed_root: str
    warehouse_root: str
    environment: str
    logs_root: str | None = None

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, database: str, environment: str
    ) -> Deployment:
        """Create a deployment with all three storage locations under ``root``."""
        roots = (f"{root}/{zone}" for zone in ("data", "processed", "warehouse"))
        return cls(spark, database, *roots, environment)

    @classmethod
    def scratch(cls, spark: SparkSession, environment: str = "prod") -> Deployment:
        """Create an empty deployment in the cluster's shared scratch directory."""
        database = f"sales_{uuid4().hex[:12]}"
        return cls.under(
            spark, new_scratch_path(spark, "deployment"), database, environment
        )

    @cached_property
    def extracted(self) -> PartitionedTable:
        """All raw extracted batches. The schema evolves to include every source column seen."""
        path = f"{self.data_root}/{EXTRACTED_TABLE}"
        return replace(
            self._by_date(EXTRACTED_TABLE, path, schemas.SALES_EXTRACTED), widens=True
        )

    @cached_property
    def source_rejects(self) -> PartitionedTable:
        """The CSV lines and API pages rejected by each daily extract."""
        return source_quarantine(self.spark, f"{self.data_root}/source_rejects")

    @cached_property
    def transformed(self) -> PartitionedTable:
        """The cleaned, labelled and enriched sales."""
        path = f"{self.processed_root}/{TRANSFORMED_TABLE}"
        table = self._by_date(TRANSFORMED_TABLE, path, schemas.SALES_TRANSFORMED)
        return replace(table, widens=True)

    @cached_property
    def daily_summary(self) -> PartitionedTable:
        """The transformed sales aggregated by date and category."""
        table = "daily_sales_summary"
        return self._by_date(
            table, f"{self.processed_root}/{table}", schemas.DAILY_SALES
        )

    @cached_property
    def product_summary(self) -> VersionedTable:
        """The transformed sales aggregated by product, name and category."""
        table = "product_sales_summary"
        path = f"{self.processed_root}/{table}"
        return VersionedTable(
            self.spark, path, schemas.PRODUCT_SALES, self._name(table)
        )

    @cached_property
    def warehouse(self) -> Warehouse:
        """The star schema warehouse."""
        return Warehouse(self.spark, self.warehouse_root, f"{self.database}_dw")

    @cached_property
    def logs(self) -> RunLogs:
        """The job log, data quality log and performance metrics."""
        return RunLogs(self.spark, self.logs_root or self.warehouse_root)

    @contextmanager
    def job_run(self, job_name: str, job_type: str) -> Iterator[JobRun]:
        """Record the enclosed block as a job run and clean up its intermediate tables on exit."""
        with self.logs.record_job_run(job_name, job_type, self.environment) as run:
            with scratch_scope(self.spark), bulk_settings(self.spark):
                yield run

    def _by_date(self, table: str, path: str, schema: StructType) -> PartitionedTable:
        return PartitionedTable(
            self.spark, path, schema, "extraction_date", self._name(table)
        )

    def _name(self, table: str) -> str:
        create_database(self.spark, self.database, self.processed_root)
        return table_name(self.database, table)
