"""Approximate queries: sketches, quantiles and a revenue forecast."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.star import merge_reach_sketches
from tillhouse.models.forecast import forecast_revenue
from tillhouse.plans.sketches import (
    estimate_best_sellers,
    estimate_order_value_quantiles,
    estimate_reach,
)
from tillhouse.queries.common import read_order_facts
from tillhouse.sources.snapshot import Snapshot
from tillhouse.tables import CLEAN, CUSTOMERS, REACH_SKETCHES


def approx_country_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and total distinct orders and customers per country from stored sketches."""
    warehouse = Snapshot(spark, data_dir).sandbox(CLEAN)
    merge_reach_sketches(warehouse, warehouse.read(CLEAN))
    return estimate_reach(warehouse.read(REACH_SKETCHES))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value in each country."""
    snapshot = Snapshot(spark, data_dir)
    return estimate_order_value_quantiles(
        read_order_facts(snapshot), snapshot.read(CUSTOMERS)
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's most frequently sold products using a fixed-size top-k sketch."""
    return estimate_best_sellers(Snapshot(spark, data_dir).read(CLEAN))


def country_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's daily revenue for the next four weeks."""
    snapshot = Snapshot(spark, data_dir)
    return forecast_revenue(read_order_facts(snapshot), snapshot.read(CUSTOMERS))
