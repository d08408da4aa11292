"""File utilities for any Hadoop-compatible file system. None of them delete or overwrite data."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession

_COMMIT_MARKER = "_COMMITTED"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_relative_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob, relative to ``folder``, or an empty list if the folder is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    if not (statuses := file_system.globStatus(hadoop_path)):
        return []
    # Fetching one joined string from the JVM is much faster than a Py4J call per path.
    jvm_paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    joined_paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        jvm_paths
    ).mkString("\n")
    return sorted(
        "/".join(path.split("/")[-1 - pattern.count("/") :])
        for path in joined_paths.splitlines()
    )


def read_lines(spark: SparkSession, path: str) -> list[str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode().splitlines()


def write_lines(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write("".join(f"{line}\n" for line in lines).encode())


def version_number(path: str) -> int:
    return int(path.rpartition("version=")[2].split("-")[0])


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of versioned outputs with atomic commits.

    Each version is written to a new subfolder and committed by adding an empty marker file. An interrupted job
    leaves an uncommitted subfolder, which readers ignore. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def latest(self, max_version: int | None = None) -> str | None:
        """Return the path of the latest committed version, optionally capped at ``max_version``, or ``None``."""
        names = [
            name
            for name in self._names()
            if max_version is None or version_number(name) <= max_version
        ]
        paths = (f"{self.path}/{name}" for name in reversed(names))
        return next(
            (path for path in paths if exists(self.spark, f"{path}/{_COMMIT_MARKER}")),
            None,
        )

    def add(self, write_fn: Callable[[str], None]) -> str:
        """Write a new version with ``write_fn``, commit it and return its path."""
        next_version = max(map(version_number, self._names()), default=0) + 1
        path = f"{self.path}/version={next_version:010d}-{uuid.uuid4().hex[:8]}"
        write_fn(path)
        write_lines(self.spark, f"{path}/{_COMMIT_MARKER}", [])
        return path

    def _names(self) -> list[str]:
        return glob_relative_paths(self.spark, self.path, "version=*")
