"""Directory utilities built on the Hadoop FileSystem API, so paths resolve as they do in Spark.

This is the only module that deletes anything, and it only deletes directories it has just created.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, such as ``hdfs://host/data``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    return [entry.getPath().getName() for entry in entries]


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they don't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, folder: str, target: str) -> None:
    """Move ``folder`` to ``target``, which must not already exist."""
    make_dirs(spark, target.rpartition("/")[0])
    file_system, source = _resolve_hadoop_path(spark, folder)
    if exists(spark, target) or not file_system.rename(
        source, _resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"{folder} couldn't be moved to {target}")


def partition_dir_name(spark: SparkSession, column: str, value: str) -> str:
    """Return the directory name Spark uses for a partition column value."""
    catalog_utils = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    )
    return catalog_utils.getPartitionPathString(column, value)


@contextmanager
def temporary_dir(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete it on exit."""
    folder = f"{parent}/temporary-{uuid.uuid4().hex}"
    make_dirs(spark, folder)
    try:
        yield folder
    finally:
        _remove_dir(spark, folder)


class VersionedDataset:
    """A dataset that is replaced by writing a new version directory (``v1``, ``v2``, ...).

    The current version is the highest published one, or ``v0`` if there is none. Publishing creates
    a single empty marker file, so a failure at any point leaves either the old data or the new.
    """

    _MARKER = "_PUBLISHED"
    # Also retain the previous version for in-flight readers.
    _KEPT = 2

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._made_here: list[int] = []

    def location(self, version: int) -> str:
        return f"{self._folder}/v{version}"

    def current(self) -> int:
        return next(filter(self._is_published, self._newest_first()), 0)

    def begin(self) -> int:
        """Create the directory for a new version and return the version number."""
        version = max(self._newest_first(), default=0) + 1
        make_dirs(self._spark, self.location(version))
        self._made_here.append(version)
        return version

    def adopt(self, source_dir: str) -> int:
        """Move ``source_dir`` into a new version, or begin an empty one if it doesn't exist."""
        if not exists(self._spark, source_dir):
            return self.begin()
        version = max(self._newest_first(), default=0) + 1
        move(self._spark, source_dir, self.location(version))
        self._made_here.append(version)
        return version

    def publish(self, version: int) -> None:
        """Make ``version`` current and delete expired versions created by this instance."""
        file_system, marker = _resolve_hadoop_path(
            self._spark, f"{self.location(version)}/{self._MARKER}"
        )
        file_system.create(marker, False).close()
        for expired_version in list(filter(self._is_published, self._made_here))[
            : -self._KEPT
        ]:
            _remove_dir(self._spark, self.location(expired_version))
            self._made_here.remove(expired_version)

    def superseded(self) -> list[str]:
        """Return the paths of all versions before the current one, for a retention policy."""
        current = self.current()
        return [
            self.location(version)
            for version in self._newest_first()
            if version < current
        ]

    def _newest_first(self) -> list[int]:
        matches = (
            re.fullmatch(r"v([0-9]+)", name)
            for name in list_dir(self._spark, self._folder)
        )
        return sorted((int(match[1]) for match in matches if match), reverse=True)

    def _is_published(self, version: int) -> bool:
        return exists(self._spark, f"{self.location(version)}/{self._MARKER}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _remove_dir(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)
