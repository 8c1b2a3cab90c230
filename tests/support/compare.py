"""Helpers for comparing results and inspecting Spark execution plans."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SKEW_JOIN_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}
# AQE would otherwise coalesce test-sized partitions into one task, regardless of their keys.
NO_COALESCE_CONF = {
    **SKEW_JOIN_CONF,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def rows(df):
    """Collect a DataFrame's rows as tuples, sorted deterministically by value."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(tuples):
    return sorted(tuples, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(df, expected):
    """Assert that the rows are equal as multisets, with a small tolerance for doubles."""
    actual, expected = rows(df), sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_duckdb(snapshot_dir, query):
    """Load the snapshot tables named in the query into DuckDB and return the result relation."""
    connection = duckdb.connect()
    for path in Path(snapshot_dir).glob("*.parquet"):
        if path.stem in query:
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE TABLE {path.stem} AS FROM '{files}'")
    return connection.sql(query)


def executed_plan(df):
    """Execute the DataFrame and return its final physical plan after AQE."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df):
    """Execute the DataFrame and count the shuffle records written by its own plan."""
    df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    shuffle_metrics = (node.metrics().get("shuffleRecordsWritten") for node in nodes)
    return sum(metric.get().value() for metric in shuffle_metrics if metric.isDefined())


@contextmanager
def override_spark_conf(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _walk_plan(node):
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for index in range(node.children().size()):
        yield from _walk_plan(node.children().apply(index))


def _sort_key(value):
    if value is None:
        return (0, 0)
    return (2, 0) if value != value else (1, value)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return (got != got and wanted != wanted) or math.isclose(
            got, wanted, rel_tol=1e-12
        )
    return got == wanted
