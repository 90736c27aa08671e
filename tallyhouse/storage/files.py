"""Hadoop file system helpers, and progress tracking with marker files."""

from __future__ import annotations

import json
import random
import time
from contextlib import closing
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_entry_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def write_json(spark: SparkSession, path: str, value: object) -> None:
    """Write ``value`` to a small JSON file, overwriting any existing file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(json.dumps(value).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a value stored by ``write_json``, or return None if the file does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


@dataclass(frozen=True)
class HighWaterMark:
    """A durable, monotonically increasing integer that starts at 0.

    Each value is stored as the name of an empty marker file, so a crash can't leave a partial write.
    """

    spark: SparkSession
    folder: str

    def value(self) -> int:
        """Return the highest value recorded so far."""
        names = list_entry_names(self.spark, self.folder)
        return max((int(name) for name in names if name.isdigit()), default=0)

    def advance(self, value: int) -> bool:
        """Advance the mark to ``value``. Return False if it is already at or above that value."""
        if value <= self.value():
            return False
        file_system, marker_path = resolve_hadoop_path(
            self.spark, f"{self.folder}/{value}"
        )
        file_system.create(marker_path, False).close()
        return True


@dataclass(frozen=True)
class DurableJsonValue:
    """A small durable JSON value. An update becomes visible only once it is fully written."""

    spark: SparkSession
    folder: str

    def read(self) -> Any:
        """Return the last committed value, or None if there is none."""
        return read_json(
            self.spark, self._file(HighWaterMark(self.spark, self.folder).value())
        )

    def write(self, value: object) -> None:
        """Write ``value`` and commit it as the next version."""
        version_mark = HighWaterMark(self.spark, self.folder)
        next_version = version_mark.value() + 1
        write_json(self.spark, self._file(next_version), value)
        version_mark.advance(next_version)

    def _file(self, version: int) -> str:
        return f"{self.folder}/copy-{version % 2}.json"


@dataclass(frozen=True)
class IdRangeAllocator:
    """Allocates id ranges to concurrent writers, which may run on different machines.

    A writer records its range in the name of an empty marker file, and keeps it only if it then
    finds no overlapping range. In a conflict, at least one writer sees the other and retries. This
    needs no lock or atomic create, which object stores lack; id gaps occur only after a conflict.
    """

    spark: SparkSession
    folder: str

    def highest(self) -> int | None:
        """Return the highest id in any recorded range, or None if there are no ranges."""
        return max((last_id for _, last_id in self._ranges()), default=None)

    def announce(self, first_id: int, last_id: int) -> None:
        """Write a marker file reserving the ids from ``first_id`` to ``last_id``, inclusive."""
        file_system, marker_path = resolve_hadoop_path(
            self.spark, f"{self.folder}/{first_id}_{last_id}_{uuid4().hex}"
        )
        file_system.create(marker_path, False).close()

    def claim(self, count: int, above: int) -> int:
        """Allocate ``count`` unique consecutive ids greater than ``above`` and return the first."""
        while count:
            first_id, last_id = above + 1, above + count
            self.announce(first_id, last_id)
            if (
                sum(low <= last_id and first_id <= high for low, high in self._ranges())
                == 1
            ):
                break
            time.sleep(random.random() / 4)
            above = self.highest()
        return above + 1

    def _ranges(self) -> list[tuple[int, ...]]:
        return [
            tuple(map(int, name.split("_")[:2]))
            for name in list_entry_names(self.spark, self.folder)
        ]
