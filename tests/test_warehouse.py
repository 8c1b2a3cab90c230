"""Tests for catalog tables and their blue/green replacement."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.compare import rows, override_spark_conf
from tests.support.samples import create_table_df
from tests.support.snapshots import to_arrow_table
from tillhouse import Warehouse
from tillhouse.sources.snapshot import Snapshot
from tillhouse.tables import CUSTOMERS, NORMALISED, TIMED_ORDERS


@pytest.fixture
def customers(spark):
    return lambda *ids: create_table_df(
        spark, CUSTOMERS, [(key, "Aland") for key in ids]
    )


def ids(df):
    return [key for key, _ in rows(df)]


def test_create_adds_typed_empty_tables_and_preserves_existing_data(
    spark, warehouse, customers
):
    warehouse.append(CUSTOMERS, customers(1))
    warehouse.create(*NORMALISED)
    for table in NORMALISED:
        catalog_df = spark.table(f"{warehouse.prefix}{table}")
        assert dict(catalog_df.dtypes) == table.columns
        assert catalog_df.count() == (table is CUSTOMERS)


def test_reading_missing_table_creates_no_files(warehouse, tmp_path):
    assert rows(warehouse.read(CUSTOMERS)) == []
    assert not (tmp_path / "warehouse").exists()


def test_view_reflects_replacements_and_appends(spark, warehouse, customers):
    for version in range(3):
        assert warehouse.replace(CUSTOMERS, customers(version)) == 1
        assert warehouse.append(CUSTOMERS, customers(8, 9)) == 2
        assert ids(spark.table(f"{warehouse.prefix}oltp.customers")) == [version, 8, 9]


def test_table_can_be_rebuilt_from_itself(warehouse, customers):
    warehouse.append(CUSTOMERS, customers(1, 2))
    warehouse.replace(CUSTOMERS, warehouse.read(CUSTOMERS).where("customerid > 1"))
    assert ids(warehouse.read(CUSTOMERS)) == [2]


def test_failed_and_unpublished_replacements_preserve_existing_rows(
    open_warehouse, customers
):
    warehouse = open_warehouse()
    warehouse.replace(CUSTOMERS, customers(1))
    warehouse.replace(CUSTOMERS, customers(2))
    failing_df = (
        customers(3).repartition(1).withColumn("country", F.raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(CUSTOMERS, failing_df)
    assert ids(open_warehouse().read(CUSTOMERS)) == [2]

    draft = warehouse.draft(CUSTOMERS, customers(4))
    assert ids(open_warehouse().read(CUSTOMERS)) == [2]
    warehouse.publish(draft)
    assert ids(open_warehouse().read(CUSTOMERS)) == [4]


def test_append_does_not_commit_files_left_by_killed_append(
    warehouse, customers, tmp_path
):
    warehouse.create(CUSTOMERS)
    stale_task_dir = (
        tmp_path / "warehouse/oltp/customers/v0/_temporary/0/task_1_0001_m_000000"
    )
    stale_task_dir.mkdir(parents=True)
    pq.write_table(
        to_arrow_table(CUSTOMERS, [(1, "Aland")]), stale_task_dir / "part-0.parquet"
    )
    warehouse.append(CUSTOMERS, customers(1, 2))
    assert ids(warehouse.read(CUSTOMERS)) == [1, 2]


def test_run_deletes_only_table_versions_it_created(open_warehouse, customers):
    open_warehouse().replace(CUSTOMERS, customers(1))
    warehouse = open_warehouse()
    for version in range(2, 7):
        warehouse.replace(CUSTOMERS, customers(version))
    assert ids(warehouse.read(CUSTOMERS)) == [6]
    assert [folder[-2:] for folder in warehouse.versions(CUSTOMERS).superseded()] == [
        "v5",
        "v1",
    ]


def test_replace_clears_all_partitions_even_in_dynamic_overwrite_mode(
    spark, open_warehouse
):
    warehouse = open_warehouse()
    with override_spark_conf(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for range_name in ("early", "middle", "late"):
            order = ("1", datetime(2011, 1, 1), 7, range_name)
            warehouse.replace(
                TIMED_ORDERS, create_table_df(spark, TIMED_ORDERS, [order])
            )
    for reader in (warehouse, open_warehouse()):
        assert rows(reader.read(TIMED_ORDERS)) == [order]


def test_two_warehouses_cannot_share_a_namespace(spark, warehouse, tmp_path):
    warehouse.create(CUSTOMERS)
    with pytest.raises(ValueError, match="prefix"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.prefix).create(CUSTOMERS)


def test_root_path_supports_spaces_and_quotes(open_warehouse, customers):
    open_warehouse("Ann's 100% data").replace(CUSTOMERS, customers(1))
    assert ids(open_warehouse("Ann's 100% data").read(CUSTOMERS)) == [1]


def test_sandbox_inherits_snapshot_rows_until_table_is_replaced(
    spark, snapshots, customers
):
    snapshot = Snapshot(spark, snapshots["small"])
    snapshot_ids = ids(snapshot.read(CUSTOMERS))
    sandbox = snapshot.sandbox(CUSTOMERS)
    sandbox.append(CUSTOMERS, customers(-1))
    assert ids(sandbox.read(CUSTOMERS)) == [-1, *snapshot_ids]
    sandbox.replace(CUSTOMERS, customers(-2))
    assert ids(sandbox.read(CUSTOMERS)) == [-2]
    assert ids(snapshot.read(CUSTOMERS)) == snapshot_ids
