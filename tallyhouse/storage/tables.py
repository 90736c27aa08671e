"""Partitioned and versioned Parquet tables with safe updates. Both assume a single writer.

Tables that grow with sales volume are partitioned, and updates rewrite only affected partitions.
Dimensions and summaries are written as a new version while the current one remains readable.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.schemas import align_to_schema, empty_frame, quoted, extend_schema
from tallyhouse.storage.catalog import register_table
from tallyhouse.storage.files import (
    HighWaterMark,
    DurableJsonValue,
    exists,
    read_json,
    write_json,
)
from tallyhouse.storage.sinks import overwrite_partitions, write_parquet

PartitionValue = date | int | str

# Lets in-flight reads of a version finish while the next two versions are written.
RETAINED_VERSIONS = 3

# Spark's directory name placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def compute_partition_revisions(files: Iterable[str]) -> dict[str, str]:
    """Group data files by partition value and return a hash of each partition's file names.

    Spark never reuses a file name, so the hash changes whenever the partition is written.
    """
    file_names = defaultdict(list)
    for path in sorted(files):
        *_, partition_dir, file_name = path.split("/")
        file_names[partition_dir.partition("=")[2]].append(file_name)
    return {
        value: sha256("/".join(names).encode()).hexdigest()
        for value, names in file_names.items()
    }


def find_changed_dates(
    previous: Mapping[str, str], current: Mapping[str, str]
) -> set[date | None]:
    """Return the partition dates added, rewritten or removed between two sets of revisions."""
    changed = {value for value, _ in previous.items() ^ current.items()}
    return {
        None if value == _NULL_PARTITION else date.fromisoformat(value)
        for value in changed
    }


@dataclass(frozen=True)
class PartitionedTable:
    """A dataset partitioned by one column, registered in the catalog if it has a ``name``.

    Writes do not repartition the input; call ``sinks.repartition_for_write`` first. Columns not in
    ``schema`` are dropped unless ``widens`` enables schema evolution. In that case they are added
    permanently and read as null for existing rows, whose files are not rewritten.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str
    name: str | None = None
    widens: bool = False

    def stored_schema(self) -> StructType:
        """Return the declared schema, followed by any columns added through schema evolution."""
        schema_json = self._layout.read() if self.widens else None
        return StructType.fromJson(schema_json) if schema_json else self.schema

    def revisions(self) -> dict[str, str]:
        """Map each partition value, as a string, to its revision hash. No data file is opened."""
        return compute_partition_revisions(self.read().inputFiles())

    def files_with(
        self, condition: Column, values: Collection[PartitionValue]
    ) -> list[str]:
        """Return the data files in the given partitions that have a row matching ``condition``."""
        matching_df = self.read_partitions(values).filter(condition)
        return [
            path
            for (path,) in matching_df.select(F.input_file_name()).distinct().collect()
        ]

    def exists(self) -> bool:
        """Return whether the table's path exists."""
        return exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._read_folders([self.path])

    def read_partitions(self, values: Iterable[PartitionValue]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        return self._read_folders(map(self._folder, values))

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._fit(df).write.parquet(self.path, "append", self.partition_by)
        self.register()

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Existing rows remain readable until the write ends."""
        self.replace_partitions(df, self.partitions_of(self.read()))

    def replace_partitions(
        self, df: DataFrame, stale: Collection[PartitionValue] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any other ``stale`` partitions.

        A failed write leaves the table unchanged, and ``df`` may be read from the table itself.
        """
        df, observation = self._fit(df), Observation()
        if stale:
            df = df.observe(
                observation, F.collect_set(self.partition_by).alias("partitions")
            )
        overwrite_partitions(df, self.path, self.partition_by)
        if stale:
            for value in set(stale) - set(observation.get["partitions"]):
                self._write_folder(value, empty_frame(self.spark, self.schema))
        self.register()

    def write_partition(self, value: PartitionValue, df: DataFrame) -> None:
        """Overwrite a single partition with ``df``, even if ``df`` is empty."""
        self._write_folder(value, df)
        self.register()

    def has_written(self, value: PartitionValue) -> bool:
        """Return whether ``write_partition`` completed for this partition value."""
        return exists(self.spark, f"{self._folder(value)}/_SUCCESS")

    def discard(self, condition: Column) -> None:
        """Delete rows matching ``condition``, rewriting only the affected partitions."""
        affected = self.partitions_of(self.read().filter(condition))
        if affected:
            retained_df = self.read_partitions(affected).filter(
                ~F.coalesce(condition, F.lit(False))
            )
            self.replace_partitions(retained_df, affected)

    def partitions_of(self, df: DataFrame) -> set[PartitionValue]:
        """Return the distinct partition values in ``df``."""
        return {value for (value,) in df.select(self.partition_by).distinct().collect()}

    def register(self) -> None:
        """Register a named table and its partitions in the catalog. Called after every write."""
        if self.name:
            schema = self.stored_schema()
            register_table(self.spark, self.name, self.path, schema, self.partition_by)

    @property
    def _layout(self) -> DurableJsonValue:
        return DurableJsonValue(self.spark, f"{self.path}/_layout")

    def _fit(self, df: DataFrame) -> DataFrame:
        """Align ``df`` to the table schema, evolving the schema first if ``widens`` is set."""
        schema = self.stored_schema()
        if self.widens:
            _reject_lossy_casts(df, schema[len(self.schema) :])
            if (evolved_schema := extend_schema(schema, df)) != schema:
                self._layout.write((schema := evolved_schema).jsonValue())
        return align_to_schema(df, schema)

    def _read_folders(self, paths: Iterable[str]) -> DataFrame:
        existing_paths = [path for path in paths if exists(self.spark, path)]
        schema = self.stored_schema()
        if not existing_paths:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*existing_paths).selectExpr(*map(quoted, schema.names))

    def _write_folder(self, value: PartitionValue, df: DataFrame) -> None:
        write_parquet(self._fit(df).drop(self.partition_by), self._folder(value))

    def _folder(self, value: PartitionValue) -> str:
        return f"{self.path}/{self.partition_by}={_NULL_PARTITION if value is None else value}"


def _reject_lossy_casts(df: DataFrame, added_fields: StructType) -> None:
    """Raise if a column added through schema evolution would need a lossy cast.

    Such columns keep their initial type, and Spark would truncate 1.5 to fit an integer column.
    """
    if added_fields.names:
        stored_df = empty_frame(df.sparkSession, added_fields)
        coerced_df = stored_df.unionByName(df, allowMissingColumns=True)
        for (name, stored_type), (_, common_type) in zip(
            stored_df.dtypes, coerced_df.dtypes
        ):
            if stored_type not in (common_type, "string"):
                raise ValueError(
                    f"Column {name} is stored as {stored_type} and can't take {common_type}"
                )


@dataclass(frozen=True)
class VersionedTable:
    """A dataset replaced in full on each write. A version is committed only once fully written."""

    spark: SparkSession
    path: str
    schema: StructType
    name: str | None = None

    def version(self) -> int:
        """Return the current version, which equals the number of successful writes."""
        return self._versions().value()

    def read(self) -> DataFrame:
        """Read the latest version."""
        version = self.version()
        if not version:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder(version))

    def note(self) -> dict | None:
        """Return the metadata stored with the latest version, if any."""
        return read_json(self.spark, f"{self._folder(self.version())}/_note.json")

    def write(self, df: DataFrame, note: dict | None = None) -> None:
        """Write ``df`` as the next version. It may be derived from the current version."""
        version = self.version() + 1
        write_parquet(align_to_schema(df, self.schema), self._folder(version))
        if note is not None:
            write_json(self.spark, f"{self._folder(version)}/_note.json", note)
        self._versions().advance(version)
        if self.name:
            register_table(self.spark, self.name, self._folder(version), self.schema)

    def _versions(self) -> HighWaterMark:
        return HighWaterMark(self.spark, f"{self.path}/versions")

    def _folder(self, version: int) -> str:
        return f"{self.path}/copy-{version % RETAINED_VERSIONS}"
