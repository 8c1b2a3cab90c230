"""Rebuild keyed tables together using the write-audit-publish pattern."""

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from tillhouse.operators.constraints import count_violations, raise_on_violations
from tillhouse.runtime import map_in_parallel
from tillhouse.tables import Table
from tillhouse.warehouse import Warehouse

log = logging.getLogger(__name__)


def rebuild_tables(
    warehouse: Warehouse,
    table_dfs: Mapping[Table, DataFrame],
    waived: Collection[str] = (),
) -> dict[Table, int]:
    """Overwrite each table with its DataFrame and return the row counts written.

    Keys, and all check and foreign key constraints that aren't ``waived``, are validated against
    the written files, which catches join fan-out. If any table fails validation,
    ``IntegrityError`` is raised and all tables are left unchanged.
    """
    spark = warehouse.spark
    versions = map_in_parallel(
        spark, lambda table: warehouse.draft(table, table_dfs[table]), table_dfs
    )
    written_dfs = {
        table: warehouse.read_draft(version) for table, version in versions.items()
    }
    foreign_keys = (
        fk for table in table_dfs for fk in table.foreign_keys if fk.name not in waived
    )
    parent_tables = {fk.parent for fk in foreign_keys} - set(table_dfs)
    parent_dfs = {table: warehouse.read(table) for table in parent_tables}
    raise_on_violations(count_violations(written_dfs, parent_dfs, waived))
    warehouse.publish(*versions.values())
    row_counts = {table: version.row_count for table, version in versions.items()}
    log.info("Rebuilt %s", row_counts)
    return row_counts
