"""Intermediate tables staged in shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.storage.files import resolve_hadoop_path, qualify_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a session within one JVM may do without. It gets a folder that goes when the process ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's directory in shared storage."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_root(spark)}/tallyhouse/{app_id}/{prefix}-{uuid4().hex}"


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` in shared storage and read it back, truncating its lineage.

    Outside a ``scratch_scope`` the files are not deleted, since the result may be read at any time.
    """
    path = _staging_folder(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_in_buckets(df: DataFrame, prefix: str, key: str, buckets: int) -> DataFrame:
    """Stage a DataFrame partitioned by ``key`` as a bucketed table to preserve its partitioning.

    Bucketing metadata requires the catalog, so an external table is created and then dropped as
    soon as it has been resolved.
    """
    spark = df.sparkSession
    table_name = f"tallyhouse_staged_{uuid4().hex}"
    path = qualify_path(spark, _staging_folder(spark, prefix))
    try:
        df.write.bucketBy(buckets, key).sortBy(key).saveAsTable(
            table_name, "parquet", path=path
        )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def stage_in_parts(
    df: DataFrame, prefix: str, part_id: Column, num_parts: int
) -> list[DataFrame]:
    """Stage ``df`` partitioned by the zero-based ``part_id`` and return one DataFrame per part."""
    tagged_df = df.withColumn("_part", part_id)
    path = _staging_folder(df.sparkSession, prefix)
    tagged_df.write.parquet(path, partitionBy="_part")
    staged_df = df.sparkSession.read.schema(tagged_df.schema).parquet(path)
    return [
        staged_df.filter(staged_df["_part"] == i).drop("_part")
        for i in range(num_parts)
    ]


def _staging_folder(spark: SparkSession, prefix: str) -> str:
    scope_dir = _SCOPE.get()
    return (
        f"{scope_dir}/{prefix}-{uuid4().hex}"
        if scope_dir
        else new_scratch_path(spark, prefix)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write data staged inside the block to a dedicated directory and delete it on exit."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _SCOPE.set(scope_dir)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        file_system, hadoop_path = resolve_hadoop_path(spark, scope_dir)
        file_system.delete(hadoop_path, True)
