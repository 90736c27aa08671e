"""External Parquet tables in the session catalog, stored at caller-specified paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.schemas import align_to_schema, quoted
from tallyhouse.storage.files import resolve_hadoop_path, qualify_path
from tallyhouse.storage.sinks import repartition_for_write


def table_name(*parts: str) -> str:
    """Return the quoted SQL identifier for a database or a database-qualified table."""
    return ".".join(map(quoted, parts))


def _location_clause(spark: SparkSession, path: str) -> str:
    escaped = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"


def create_database(spark: SparkSession, database: str, path: str) -> None:
    """Create the database at ``path`` if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {table_name(database)} {_location_clause(spark, path)}"
    )


def create_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: str | None = None,
) -> bool:
    """Create an external table at ``path`` if it does not exist. Return whether it was created."""
    if spark.catalog.tableExists(name):
        return False
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        file_system.mkdirs(hadoop_path)
    partition_clause = (
        f"PARTITIONED BY ({table_name(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet "
        f"{partition_clause} {_location_clause(spark, path)}"
    )
    return True


def evolve_schema(spark: SparkSession, name: str, schema: StructType) -> list[str]:
    """Add any columns in ``schema`` that are missing from the table, and return their names.

    No files are rewritten: the new columns are null for existing rows.
    """
    existing_columns = {column.lower() for column in spark.table(name).columns}
    missing = StructType(
        [field for field in schema if field.name.lower() not in existing_columns]
    )
    if missing.names:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({missing.toNullable().toDDL()})")
    return missing.names


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: str | None = None,
) -> None:
    """Create or update the table to point at ``path``, adding any new columns and partitions."""
    if not create_table(spark, name, path, schema, partition_by):
        spark.sql(f"ALTER TABLE {name} SET {_location_clause(spark, path)}")
        evolve_schema(spark, name, schema)
    if partition_by:
        spark.catalog.recoverPartitions(name)


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Refresh and read a catalog table, so that it reflects the current files."""
    name = table_name(database, table)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def write_table(
    df: DataFrame,
    database: str,
    table: str,
    path: str,
    partition_by: str | None = None,
    mode: str = "overwrite",
) -> None:
    """Write the data files and register the table in the catalog in one step."""
    output_df = repartition_for_write(df, partition_by) if partition_by else df
    output_df.write.saveAsTable(
        table_name(database, table),
        format="parquet",
        mode=mode,
        partitionBy=partition_by,
        path=qualify_path(df.sparkSession, path),
        partitionOverwriteMode="static",
    )


def append_to_table(df: DataFrame, name: str) -> None:
    """Append rows by column name. Missing columns are null; unknown ones raise ``ValueError``."""
    schema = df.sparkSession.table(name).schema
    unknown_columns = [column for column in df.columns if column not in schema.names]
    if unknown_columns:
        raise ValueError(f"{name} has no column named {', '.join(unknown_columns)}")
    align_to_schema(df, schema).write.insertInto(name)
