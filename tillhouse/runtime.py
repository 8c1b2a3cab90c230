"""Runtime helpers for reliable checkpoints, scratch directories and concurrent Spark jobs."""

import secrets
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import partial, reduce
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse import folders

Item = TypeVar("Item")
Result = TypeVar("Result")

_OPEN_FILES_PER_TASK = 8
# Active config overrides: (session, config key) -> (reference count, original value).
_held: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_conf_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, in which case a temporary folder is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillhouse-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return folders.qualify_path(
        spark, f"{get_shared_dir(spark)}/tillhouse-{uuid.uuid4().hex}"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for shuffles that must not be coalesced."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def override_conf(spark: SparkSession, name: str, value: int | str) -> Iterator[None]:
    """Temporarily override a session config that has no per-read or per-write option.

    Overrides are reference-counted and may overlap across threads: the first to enter sets the
    value and the last to exit restores the original.
    """
    with _conf_lock:
        ref_count, original_value = _held.get(
            (spark, name), (0, spark.conf.get(name, None))
        )
        if not ref_count:
            spark.conf.set(name, str(value))
        _held[spark, name] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _conf_lock:
            ref_count, original_value = _held.pop((spark, name))
            if ref_count > 1:
                _held[spark, name] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)


def concurrent_output_writers(spark: SparkSession) -> AbstractContextManager:
    """Temporarily let each write task keep one file open per output partition.

    By default, Spark buffers all of a task's rows to sort them by partition. It still sorts the
    remaining rows once a task has opened ``_OPEN_FILES_PER_TASK`` files.
    """
    return override_conf(
        spark, "spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES_PER_TASK
    )


def max_partition_bytes(spark: SparkSession, max_bytes: int) -> AbstractContextManager:
    """Temporarily cap input partitions at ``max_bytes`` when scanning splittable files."""
    conf_key = "spark.sql.files.maxPartitionBytes"
    jvm_utils = spark._jvm.org.apache.spark.network.util
    current_bytes = jvm_utils.JavaUtils.byteStringAsBytes(spark.conf.get(conf_key))
    return override_conf(spark, conf_key, min(max_bytes, current_bytes))


def prefer_shuffled_hash_join(spark: SparkSession) -> AbstractContextManager:
    """Temporarily prefer shuffled hash joins over sort-merge joins.

    AQE only converts a join if every build-side partition is within the advisory partition size.
    """
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return override_conf(
        spark, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", advisory_size
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores, ahead of expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def append_options(compression: str | None = None) -> dict[str, str]:
    """Return writer options that isolate one append from the leftover output of a killed one.

    Hadoop's committer publishes all completed task output under its application attempt ID, which
    defaults to 0. Without a unique ID, a restart would also commit the killed job's rows.
    """
    options = {"mapreduce.job.application.attempt.id": str(1 + secrets.randbits(30))}
    return options | ({"compression": compression} if compression else {})


def observe(rows: DataFrame, **measures: Column) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics, computed during the next action on the returned DataFrame."""
    observation = Observation()
    metric_exprs = (expr.alias(name) for name, expr in measures.items())
    return rows.observe(observation, *metric_exprs), observation


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialise_with_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise ``rows`` and evaluate named aggregates over them in the same pass."""
    observed, observation = observe(rows, **measures)
    return materialise(observed), observation.get


def materialise_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialise ``rows`` and count them in the same pass."""
    materialised, metrics = materialise_with_metrics(rows, row_count=F.count("*"))
    return materialised, metrics["row_count"]


@contextmanager
def scratch_table(
    rows: DataFrame,
    *,
    by: str | None = None,
    folder: str | None = None,
    **measures: Column,
) -> Iterator[tuple[DataFrame, dict[str, Any]]]:
    """Like ``materialise_with_metrics``, but backed by temporary Parquet files deleted on exit.

    Useful for wide rows that are read repeatedly and benefit from column pruning. ``by`` is an
    optional low-cardinality partition column. If given, ``folder`` must be empty and is not deleted.
    """
    spark = rows.sparkSession
    observed, observation = observe(rows, **measures)
    with (
        nullcontext(folder)
        if folder
        else folders.temporary_dir(spark, get_shared_dir(spark))
    ) as path:
        with concurrent_output_writers(spark):
            observed.write.parquet(path, mode="append", partitionBy=by)
        yield spark.read.schema(rows.schema).parquet(path), observation.get


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    If an action fails, its error is raised after all actions finish, so no write is left running.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
    return [future.result() for future in futures]


def map_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``action`` concurrently on a few items, such as tables, and return results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_in_parallel(spark, *(partial(action, item) for item in items)))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
