"""Tests for running individual pipeline stages through the CLI."""

import json
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import rows
from tests.support.samples import LEDGER_CSV, clean_lines, create_table_df, staged_lines
from tillhouse.cli import main
from tillhouse.tables import (
    CLEAN,
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    ORDER_ITEMS,
    PRODUCTS,
    STAGED,
)


@pytest.fixture
def command(warehouse, capsys):
    def run(*args, exit_code=0):
        warehouse_args = [
            "--warehouse",
            warehouse.root,
            "--prefix",
            f"t{uuid.uuid4().hex}_",
        ]
        assert main([*warehouse_args, *map(str, args)]) == exit_code
        return "".join(capsys.readouterr())

    return run


def test_pipeline_stages_run_individually(command, landing, tmp_path):
    (landing / "ledger.csv").write_text(LEDGER_CSV)
    assert "row_count=13" in command("stage", landing, "--load-date", "2011-12-10")
    assert "valid_transactions=7" in command("transform")
    assert "total_inserted=19" in command("normalise")
    assert "fact_table_rows=7" in command("star")
    assert "United Kingdom|42.18" in command("report", "top_countries_by_revenue")
    lookup_sql = "SELECT invoiceno FROM oltp_orders WHERE customerid = :id"
    assert "536365" in command("sql", lookup_sql, "--param", "id", 17850)
    command("lay-out")
    assert "2.95" in command(
        "sql", "SELECT * FROM products_by_code WHERE stockcode = '85123A'"
    )
    assert command("customer", 12002).count("600005") == 2
    assert "42.18" in command("invoice-totals")
    command("sql", "SELECT * FROM range(70)", "--output", tmp_path / "all rows")
    assert pq.read_table(tmp_path / "all rows").num_rows == 70
    assert command("compact", "oltp.order_items").startswith("7")
    export_dir = Path(command("export", "oltp.customers", tmp_path / "export").strip())
    assert "12002,Germany" in "".join(
        file.read_text() for file in export_dir.glob("part-*")
    )
    command("stage", landing)
    assert "staged_lines/v1" in command("superseded")


def test_backfill_prints_batch_log(spark, command, warehouse, tmp_path):
    staged_lines(spark, {}, {}).write.parquet(str(tmp_path / "lines"))
    assert "2011-03-02" in command("backfill", tmp_path / "lines")
    assert warehouse.read(ORDER_ITEMS).count() == 2


@pytest.mark.parametrize(("kind", "passed_on"), [("routed", 2), ("distinct", 1)])
def test_forward_is_idempotent(spark, command, tmp_path, kind, passed_on):
    staged_lines(spark, {}, {}).write.parquet(str(tmp_path / "lines"))
    for _ in range(2):
        output = command("forward", kind, tmp_path / "lines", tmp_path / "output")
        assert output.count("MUG") == passed_on


def test_invalid_input_returns_nonzero_exit_code(spark, command, warehouse):
    warehouse.replace(STAGED, staged_lines(spark, {"invoicedate": "pending"}))
    assert "failed" in command("transform", "--strict", exit_code=1)
    warehouse.replace(CLEAN, clean_lines(spark, {"invoiceno": None}))
    assert "orders.null_key" in command("normalise", exit_code=1)


def test_queries_read_live_warehouse_without_modifying_it(
    spark, command, warehouse, tmp_path
):
    warehouse.replace(CLEAN, clean_lines(spark, {"customerid": 6}))
    warehouse.replace(CLEAN, clean_lines(spark, {}, {"customerid": 8}))
    warehouse.append(CUSTOMERS, create_table_df(spark, CUSTOMERS, [(7, "Belia")]))
    assert "Belia" in command("query", "country_drift")

    command("query", "load_customers", "--output", tmp_path / "dry run")
    assert rows(spark.read.parquet(str(tmp_path / "dry run"))) == [
        (7, "Belia", False),
        (8, "Aland", True),
    ]
    assert rows(warehouse.read(CUSTOMERS)) == [(7, "Belia")]


def test_published_table_can_be_imported(spark, command, warehouse, tmp_path):
    jdbc_config = tmp_path / "connection.json"
    jdbc_config.write_text(
        json.dumps({"url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"})
    )
    customers = [(7, "Belia"), (8, None)]
    warehouse.append(CUSTOMERS, create_table_df(spark, CUSTOMERS, customers))
    command("publish", "oltp.customers", jdbc_config, "customers")
    command(
        "import",
        "olap.dim_customer",
        jdbc_config,
        "customers",
        "--split-by",
        "customerid",
    )
    assert rows(warehouse.read(DIM_CUSTOMER)) == customers

    warehouse.append(PRODUCTS, create_table_df(spark, PRODUCTS, [("A", "MUG", None)]))
    command("publish", "oltp.products", jdbc_config, "products")
    command("import", "olap.dim_product", jdbc_config, "products")
    assert rows(warehouse.read(DIM_PRODUCT)) == [("A", "MUG", None)]
    with pytest.raises(ValueError, match="description, unitprice"):
        command("import", "oltp.order_items", jdbc_config, "products")


def test_run_can_extend_star_schema_and_be_rolled_back(command, landing):
    (landing / "ledger.csv").write_text(LEDGER_CSV.replace(" 12:50:00", ""))
    options = (
        "--batch-id",
        "first",
        "--extend-star",
        "--reversible",
        "--date-forms",
        "all",
    )
    assert "fact_table_rows=7" in command("run", landing, "--strict", *options)
    assert command("withdraw", "first").count("deleted") == 3 + 5 + 4 + 7
