"""Tests for running reports and ad hoc SQL."""

import pytest
from pyspark.sql import functions as F

from tests.support.compare import rows, run_duckdb
from tests.support.samples import create_table_df
from tillhouse.jobs.reporting import run_reports, run_sql
from tillhouse.queries import reports
from tillhouse.tables import CUSTOMERS


@pytest.mark.parametrize("name", ["small", "awkward", "empty"])
def test_remaining_reports_match_reference_sql_when_one_fails(spark, snapshots, name):
    outcomes = {
        row[0]: row[1:] for row in rows(reports.report_job(spark, snapshots[name]))
    }
    *failed_outcome, error = outcomes.pop("broken_report")
    assert failed_outcome == ["failed", 0, None] and "no_such_table" in error
    assert len(outcomes) == 3
    for report, outcome in outcomes.items():
        statement = getattr(reports, f"{report.upper()}_SQL")
        totals_sql = f"SELECT 'success', count(*), sum(COLUMNS('_revenue')), NULL FROM ({statement})"
        assert [outcome] == run_duckdb(snapshots[name], totals_sql).fetchall()


def test_report_failure_at_execution_time_is_isolated(spark, warehouse):
    outcomes = run_reports(
        warehouse,
        {
            "fails late": lambda _: spark.range(1).select(
                F.raise_error("too late").cast("int")
            ),
            "works": lambda _: spark.range(3),
        },
    )
    summaries = [(outcome.status, outcome.row_count) for outcome in outcomes.values()]
    assert summaries == [("failed", 0), ("success", 3)]
    with pytest.raises(RuntimeError, match="too late"):
        outcomes["fails late"].delivered()


def test_monthly_trend_is_sorted_chronologically(spark, snapshots):
    trend_df = reports.monthly_revenue_trend(spark, snapshots["medium"])
    months = [row[:2] for row in trend_df.collect()]
    assert len(months) > 12 and months == sorted(months)


def test_sql_resolves_qualified_and_flat_table_names_and_binds_parameters(
    spark, open_warehouse
):
    # Synthetic SQL injection payload.
    payload = "x' OR '1' = '1"
    open_warehouse().append(
        CUSTOMERS, create_table_df(spark, CUSTOMERS, [(1, "Aland"), (2, payload)])
    )
    warehouse = open_warehouse()
    for table in (f"{warehouse.prefix}oltp.customers", "oltp_customers"):
        statement = f"SELECT customerid FROM {table} WHERE country = :country"
        assert rows(run_sql(warehouse, statement, {"country": payload})) == [(2,)]
