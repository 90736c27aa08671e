"""Read the five warehouse tables as a star schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage.files import exists
from tallyhouse.warehouse.specs import EXPORT_NAMES, SALES_FACT, TableSpec
from tallyhouse.warehouse.store import Warehouse


class MissingTableError(RuntimeError):
    """Raised when a required warehouse table is missing."""


@dataclass(frozen=True)
class StarSchema:
    """The DataFrame (``rows``) and source table name (``names``) for each table spec."""

    rows: dict[TableSpec, DataFrame]
    names: dict[TableSpec, str]


def read_star_schema(spark: SparkSession, location: str) -> StarSchema:
    """Read a warehouse from its native layout or from ``stored_<table>.parquet`` exports."""
    warehouse = Warehouse(spark, location)
    exports = EXPORT_NAMES.items()
    paths = {spec: f"{location}/{name}.parquet" for spec, name in exports}
    dfs = {
        s: spark.read.schema(s.schema).parquet(p)
        for s, p in paths.items()
        if exists(spark, p)
    }
    names = dict(exports) if dfs else {spec: spec.name for spec in paths}
    if not dfs:
        tables = {spec: warehouse.table(spec) for spec in paths if spec != SALES_FACT}
        dfs = {spec: table.read() for spec, table in tables.items() if table.version()}
        if warehouse.sales_fact.exists():
            dfs[SALES_FACT] = warehouse.sales_fact.read()
    if missing_tables := [name for spec, name in names.items() if spec not in dfs]:
        raise MissingTableError(f"{location} has no table {', '.join(missing_tables)}")
    return StarSchema(dfs, names)
