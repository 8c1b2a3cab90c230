"""Read-only snapshots of a warehouse, and sandboxes for running jobs on top of them."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillhouse import folders
from tillhouse.grain import read_at_invoice_grain
from tillhouse.runtime import append_options, new_scratch_dir, spread, union_all
from tillhouse.sources.files import write_files
from tillhouse.tables import ORDER_ITEMS, ORDERS, STORED_RANGES, Table
from tillhouse.warehouse import TableStore, Warehouse, get_table_dir

# A snapshot stores the landing directory as two tables with one row per file.
LANDED_CSV = Table(
    "landing",
    "landing_csv",
    {"source_id": "bigint", "file_name": "string", "csv_text": "string"},
)
LANDED_WORKBOOKS = Table(
    "landing",
    "landing_workbooks",
    {"source_id": "bigint", "file_name": "string", "xlsx_bytes": "binary"},
)
ARCHIVED_CSV = Table("archive", "archive_csv", LANDED_CSV.columns)
_CSV_FILE_EXPRS = ("source_id || '.csv' AS name", "binary(csv_text) AS content")
_FILE_EXPRS_BY_TABLE = {
    LANDED_CSV: _CSV_FILE_EXPRS,
    ARCHIVED_CSV: _CSV_FILE_EXPRS,
    LANDED_WORKBOOKS: ("source_id || '.xlsx' AS name", "xlsx_bytes AS content"),
}


class Snapshot(TableStore):
    """A directory with one Parquet dataset per table, such as ``oltp_orders.parquet``.

    Also accepts the root of a live warehouse, in which case each table's current version is read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, table: Table) -> str:
        """Return the path to the table's Parquet files."""
        table_dir = get_table_dir(self.folder, table)
        if not folders.exists(self.spark, table_dir):
            return f"{self.folder}/{table.flat_name}.parquet"
        dataset = folders.VersionedDataset(self.spark, table_dir)
        return dataset.location(dataset.current())

    def holds(self, table: Table) -> bool:
        return folders.exists(self.spark, self.path(table))

    def read(self, table: Table) -> DataFrame:
        if table in (ORDERS, ORDER_ITEMS) and self.holds(STORED_RANGES):
            return read_at_invoice_grain(self, table)[0]
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def unpack(self, *file_tables: Table) -> str:
        """Extract files to a new scratch directory, named by source id, and return its path."""
        scratch_dir = new_scratch_dir(self.spark)
        files_df = union_all(
            self.read(table).selectExpr(*_FILE_EXPRS_BY_TABLE[table])
            for table in file_tables
        )
        write_files(spread(files_df), scratch_dir)
        return scratch_dir

    def sandbox(self, *tables: Table) -> "Sandbox":
        """Create a sandbox warehouse in the shared scratch directory that inherits ``tables``."""
        return Sandbox(self, tables, new_scratch_dir(self.spark))


class Sandbox(Warehouse):
    """A warehouse that inherits tables from a snapshot without copying them.

    Until an inherited table is replaced, reads return the snapshot's rows plus those appended here.
    The snapshot is never modified. A sandbox is private to its job, so only bucketed tables are
    registered in the catalog, because Spark requires it for bucketing; see ``unregister``.
    """

    def __init__(self, snapshot: Snapshot, inherited: Iterable[Table], root: str):
        super().__init__(
            snapshot.spark, root, prefix=f"sandbox_{uuid.uuid4().hex[:12]}_"
        )
        self.snapshot = snapshot
        self.inherited = frozenset(inherited)

    def holds(self, table: Table) -> bool:
        return table in self.inherited or super().holds(table)

    def read(self, table: Table) -> DataFrame:
        if table not in self.inherited:
            return super().read(table)
        if not super().holds(table):
            return self.snapshot.read(table)
        sandbox_df = super().read(table)
        was_replaced = self.versions(table).current() > 0
        return (
            sandbox_df
            if was_replaced
            else self.snapshot.read(table).unionByName(sandbox_df)
        )

    def read_own(self, table: Table) -> DataFrame:
        """Read only the rows written in this sandbox."""
        return super().read(table)

    def unregister(self) -> None:
        """Drop this sandbox's namespaces from the catalog without deleting the data files."""
        for namespace in self.spark.catalog.listDatabases(f"{self.prefix}*"):
            self.spark.sql(f"DROP DATABASE {namespace.name} CASCADE")
        self._registered.clear()

    def _point_view(
        self, table: Table, version: int, outgoing: int | None = None
    ) -> None:
        """Do nothing, since sandboxes don't create views."""

    def _namespace_folder(self, namespace: str) -> str:
        # Dropping the namespace deletes this directory, so it must not contain table data.
        return f"{self.root}/catalog/{self.prefix}{namespace}"

    def _scan(self, table: Table, version: int) -> DataFrame:
        if table.bucket_by:
            return super()._scan(table, version)
        return self.spark.read.schema(table.schema).parquet(
            self.versions(table).location(version)
        )

    def _write(self, table: Table, version: int, df: DataFrame) -> None:
        if table.bucket_by:
            super()._write(table, version, df)
        else:
            writer = df.write.options(**append_options(table.compression)).mode(
                "append"
            )
            writer.parquet(
                self.versions(table).location(version), partitionBy=table.partition_by
            )
