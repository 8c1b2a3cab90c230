"""Test customer segmentation and revenue forecasting models."""

from datetime import timedelta

import numpy as np
import pytest

from tests.support.compare import (
    executed_plan,
    rows,
    run_duckdb,
    override_spark_conf,
)
from tillhouse.models.segments import segment_customers
from tillhouse.queries import sql_fragments as sql
from tillhouse.queries.estimates import country_revenue_forecast
from tillhouse.tables import ORDER_ITEMS, ORDERS

SNAPSHOTS = ["medium", "awkward", "empty"]


def test_identical_customers_share_one_segment(spark):
    rfm = spark.range(8).selectExpr(
        "0 AS recency_days", "1 AS frequency", "-5.0 AS monetary"
    )
    assert rows(segment_customers(rfm).select("segment").distinct()) == [(0,)]


@pytest.mark.parametrize(("max_iterations", "warns"), [(1, True), (100, False)])
def test_segmentation_warns_at_max_iterations(spark, caplog, max_iterations, warns):
    rfm = spark.range(200).selectExpr(
        "id % 37 AS recency_days", "id % 11 AS frequency", "id * id AS monetary"
    )
    assert segment_customers(rfm, max_iterations=max_iterations).count() == 200
    assert ("may not have settled" in caplog.text) == warns


def query_customer_histories(snapshot, cutoff):
    return run_duckdb(
        snapshot,
        f"""SELECT customerid, count(*) FILTER (invoicedate < '{cutoff}') AS order_count,
                   DATE '{cutoff}' - max(invoicedate::DATE) FILTER (invoicedate < '{cutoff}'),
                   bool_or(invoicedate >= '{cutoff}')
            FROM oltp_orders
            WHERE customerid IS NOT NULL AND invoicedate < DATE '{cutoff}' + INTERVAL 3 MONTH
            GROUP BY customerid HAVING order_count > 0""",
    ).fetchall()


@pytest.mark.parametrize("name", SNAPSHOTS)
def test_forecast_matches_least_squares_fit(spark, snapshots, name):
    statement = f"""WITH {sql.FACTS} SELECT country, date_id, coalesce(sum(revenue), 0)::DOUBLE
                    FROM country_facts WHERE date_id IS NOT NULL GROUP BY ALL"""
    daily = {
        row[:2]: row[2] for row in run_duckdb(snapshots[name], statement).fetchall()
    }
    expected = {}
    for country in {country for country, _ in daily}:
        first_day, last_day = min(day for _, day in daily), max(day for _, day in daily)
        days = [
            first_day + timedelta(offset)
            for offset in range((last_day - first_day).days + 29)
        ]
        design = np.array(
            [[*np.eye(7)[day.weekday()], offset] for offset, day in enumerate(days)]
        )
        series = [daily.get((country, day), 0) for day in days[:-28]]
        coefs, *_ = np.linalg.lstsq(design[:-28], series)
        expected |= {
            (country, day): value
            for day, value in zip(days[-28:], design[-28:] @ coefs)
        }
    actual = rows(country_revenue_forecast(spark, snapshots[name]))
    assert len(actual) == len(expected)
    assert {row[:2]: row[2] for row in actual} == pytest.approx(
        expected, rel=1e-9, abs=1e-6
    )
