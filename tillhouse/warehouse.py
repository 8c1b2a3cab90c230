"""The warehouse: Parquet tables in the Spark catalog, stored under one root directory.

Plain Parquet tables have no transactions, so a table is never overwritten in place. A replacement
is staged as a new external table ``<name>_v<n>``, can be validated there, and is published by
pointing the view ``<name>`` at it. An interrupted job leaves either the old or the new version,
and a table can be rebuilt from its own data. Only one job at a time may write to a table.
"""

import operator
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import folders
from tillhouse.runtime import append_options, observe, concurrent_output_writers
from tillhouse.tables import Table


class TableStore(ABC):
    """Abstract interface for reading tables."""

    spark: SparkSession

    @abstractmethod
    def holds(self, table: Table) -> bool:
        """Return whether the table exists in this store."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared columns."""

    def read_all(self, *tables: Table) -> list[DataFrame]:
        return [self.read(table) for table in tables]


@dataclass(frozen=True)
class UncommittedVersion:
    """A staged table version that has been written but is not yet visible to readers."""

    table: Table
    version: int
    row_count: int


class Warehouse(TableStore):
    """Manage the tables under ``root``, registered in namespaces such as ``<prefix>oltp``.

    All state is stored under ``root``, so a new session discovers the tables without a shared
    metastore. Warehouses that share a catalog need different prefixes.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = folders.qualify_path(spark, root)
        self.prefix = prefix
        self._registered: set[str] = set()
        # Jobs read a table from multiple threads; the lock prevents a race to create its view.
        self._registering = threading.Lock()
        self._versions: dict[str, folders.VersionedDataset] = {}

    def create(self, *tables: Table) -> None:
        """Create any missing namespaces and empty tables with their declared schemas."""
        for table in tables:
            self._live(table)

    def holds(self, table: Table) -> bool:
        return folders.exists(self.spark, get_table_dir(self.root, table))

    def read(self, table: Table) -> DataFrame:
        """Read the current version, or return an empty DataFrame if the table doesn't exist."""
        if folders.exists(self.spark, get_table_dir(self.root, table)):
            return self._scan(table, self._live(table))
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{name}`"
            for name, dtype in table.columns.items()
        )
        return self.spark.range(0).selectExpr(*null_exprs).where("false")

    def append(self, table: Table, rows: DataFrame) -> int:
        """Append ``rows`` as new files and return the number of rows written."""
        return self._write_counted(table, self._live(table), rows)

    @contextmanager
    def append_afterwards(
        self, table: Table, condition: Column, rows: DataFrame, **metrics: Column
    ) -> Iterator[tuple[DataFrame, dict[str, Any]]]:
        """Like ``scratch_table``, but append rows matching ``condition`` to ``table`` on success.

        The staged files are moved as is, so those rows are written only once. They must match
        the table's column types and belong to partitions that don't exist in it yet.
        """
        observed_df, observation = observe(rows, **metrics)
        flagged_df = observed_df.withColumn("_kept", condition.eqNullSafe(True))
        with folders.temporary_dir(self.spark, self.root) as staging_dir:
            with concurrent_output_writers(rows.sparkSession):
                writer = flagged_df.write.partitionBy("_kept", table.partition_by)
                writer.parquet(
                    staging_dir, mode="append", compression=table.compression
                )
            staged_df = rows.sparkSession.read.schema(flagged_df.schema).parquet(
                staging_dir
            )
            yield staged_df.drop("_kept"), observation.get
            matched_dir = f"{staging_dir}/_kept=true"
            version = self._live(table)
            location = self.versions(table).location(version)
            for name in folders.list_dir(self.spark, matched_dir):
                folders.move(self.spark, f"{matched_dir}/{name}", f"{location}/{name}")
            self._sync_partitions(table, version)

    def replace(self, table: Table, rows: DataFrame) -> int:
        """Replace the table's data with ``rows``, keeping its schema, and return the row count."""
        staged = self.draft(table, rows)
        self.publish(staged)
        return staged.row_count

    def draft(self, table: Table, rows: DataFrame) -> UncommittedVersion:
        """Stage the table's next version without making it visible to readers."""
        version = self.versions(table).begin()
        return UncommittedVersion(
            table, version, self._write_counted(table, version, rows)
        )

    def draft_together(
        self, rows: DataFrame, conditions: Mapping[Table, Column], **metrics: Column
    ) -> tuple[list[UncommittedVersion], dict[str, Any]]:
        """Stage several unpartitioned, unbucketed tables in one pass, routing rows by condition.

        The conditions must be mutually exclusive. Return the staged versions and the values of
        the ``metrics`` aggregates, computed over the rows that match any condition.
        """
        column_exprs: dict[str, list[Column]] = {"_table": []}
        for table, condition in conditions.items():
            column_exprs["_table"].append(F.when(condition, table.name))
            for name, dtype in table.columns.items():
                column_exprs.setdefault(name, []).append(
                    F.when(condition, F.col(name).cast(dtype))
                )
        count_exprs = {
            table.name: F.count_if(condition) for table, condition in conditions.items()
        }
        matched_df = rows.where(reduce(operator.or_, conditions.values()))
        observed_df, observation = observe(matched_df, **count_exprs, **metrics)
        routed_df = observed_df.select(
            *(F.coalesce(*exprs).alias(name) for name, exprs in column_exprs.items())
        )
        with folders.temporary_dir(
            self.spark, self.root
        ) as staging_dir, concurrent_output_writers(rows.sparkSession):
            routed_df.write.parquet(staging_dir, mode="append", partitionBy="_table")
            metric_values = dict(observation.get)
            staged_versions = []
            for table in conditions:
                version = self.versions(table).adopt(
                    f"{staging_dir}/_table={table.name}"
                )
                staged_versions.append(
                    UncommittedVersion(table, version, metric_values.pop(table.name))
                )
        return staged_versions, metric_values

    def add_files(self, staged: UncommittedVersion, source_dir: str) -> None:
        """Move Parquet files into a staged version without updating its row count.

        The table must be unpartitioned and unbucketed, and the files must match its column types.
        """
        location = self.versions(staged.table).location(staged.version)
        for name in folders.list_dir(self.spark, source_dir):
            folders.move(self.spark, f"{source_dir}/{name}", f"{location}/{name}")

    def read_draft(self, staged: UncommittedVersion) -> DataFrame:
        return self._scan(staged.table, staged.version)

    def publish(self, *staged_versions: UncommittedVersion) -> None:
        """Make each staged version current and drop the previous version from the catalog."""
        for staged in staged_versions:
            dataset = self.versions(staged.table)
            previous_version = dataset.current()
            dataset.publish(staged.version)
            self._point_view(staged.table, staged.version, previous_version)

    def move_partition(self, table: Table, partition_value: str, target: Table) -> None:
        """Move one partition's files, if any, to a table with the same partitioning."""
        partition_dir = folders.partition_dir_name(
            self.spark, table.partition_by, partition_value
        )
        versions = {t: self._live(t) for t in (table, target)}
        src, dst = (
            f"{self.versions(t).location(versions[t])}/{partition_dir}"
            for t in versions
        )
        if folders.exists(self.spark, src):
            folders.move(self.spark, src, dst)
        for t, version in versions.items():
            self._sync_partitions(t, version)

    def versions(self, table: Table) -> folders.VersionedDataset:
        """Return the table's versioned dataset.

        Version directories left by earlier runs are never deleted here.
        """
        table_dir = get_table_dir(self.root, table)
        return self._versions.setdefault(
            table_dir, folders.VersionedDataset(self.spark, table_dir)
        )

    def _name(self, table: Table, version: int | None = None) -> str:
        return f"{self.prefix}{table}" + ("" if version is None else f"_v{version}")

    def _live(self, table: Table) -> int:
        """Return the table's current version, creating the table and its view if needed."""
        version = self.versions(table).current()
        with self._registering:
            if self._name(table) not in self._registered:
                folders.make_dirs(self.spark, self.versions(table).location(version))
                self._point_view(table, version)
                self._registered.add(self._name(table))
        return version

    def _point_view(
        self, table: Table, version: int, previous_version: int | None = None
    ) -> None:
        target = self._register(table, version)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._name(table)} AS SELECT * FROM {target}"
        )
        if previous_version is not None:
            self.spark.sql(
                f"DROP TABLE IF EXISTS {self._name(table, previous_version)}"
            )
            self._registered.discard(self._name(table, previous_version))

    def _register(self, table: Table, version: int) -> str:
        """Register the version as an external table in the catalog and return its name."""
        name = self._name(table, version)
        if name not in self._registered:
            self._create_namespace(table.namespace)
            location = self.versions(table).location(version)
            folders.make_dirs(self.spark, location)
            self.spark.sql(_build_create_table_sql(name, table, location))
            if table.partition_by:
                self.spark.catalog.recoverPartitions(name)
            self._registered.add(name)
        return name

    def _sync_partitions(self, table: Table, version: int) -> None:
        if (name := self._name(table, version)) in self._registered:
            self.spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")

    def _create_namespace(self, namespace: str) -> None:
        name = f"{self.prefix}{namespace}"
        location = self._namespace_folder(namespace)
        if name in self._registered:
            return
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} "
            f"COMMENT {_quote_sql_literal(location)} LOCATION {_quote_sql_literal(location)}"
        )
        if self.spark.catalog.getDatabase(name).description != location:
            raise ValueError(
                f"Namespace {name} doesn't belong to {self.root}; choose a prefix"
            )
        self._registered.add(name)

    def _namespace_folder(self, namespace: str) -> str:
        return f"{self.root}/{namespace}"

    def _scan(self, table: Table, version: int) -> DataFrame:
        name = self._register(table, version)
        # Streaming queries write in their own sessions, leaving this session's file listing stale.
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def _write_counted(self, table: Table, version: int, rows: DataFrame) -> int:
        observed_df, observation = observe(table.conform(rows), row_count=F.count("*"))
        # Lookup table rows are already sorted by partition and key; that order must be preserved.
        use_concurrent_writers = table.partition_by and table.namespace != "lookup"
        with (
            concurrent_output_writers(rows.sparkSession)
            if use_concurrent_writers
            else nullcontext()
        ):
            self._write(table, version, observed_df)
        return observation.get["row_count"]

    def _write(self, table: Table, version: int, rows: DataFrame) -> None:
        # Unlike ``insertInto``, a SQL INSERT passes its options to the output committer.
        write_options = append_options(table.compression)
        options_sql = ", ".join(
            f"'{name}' = '{value}'" for name, value in write_options.items()
        )
        statement = f"INSERT INTO {self._register(table, version)} WITH ({options_sql}) TABLE {{rows}}"
        rows.sparkSession.sql(statement, rows=rows)


def get_table_dir(root: str, table: Table) -> str:
    """Return the directory containing a table's versions in the warehouse at ``root``."""
    return f"{root}/{table.namespace}/{table.name}"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_create_table_sql(name: str, table: Table, location: str) -> str:
    clauses = [f"CREATE TABLE IF NOT EXISTS {name} ({table.schema}) USING parquet"]
    if table.partition_by:
        clauses.append(f"PARTITIONED BY ({table.partition_by})")
    if table.bucket_by:
        column, num_buckets = table.bucket_by
        clauses.append(
            f"CLUSTERED BY ({column}) SORTED BY ({column}) INTO {num_buckets} BUCKETS"
        )
    return " ".join([*clauses, f"LOCATION {_quote_sql_literal(location)}"])
