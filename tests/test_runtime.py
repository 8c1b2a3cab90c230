"""Tests for checkpoints, scratch tables and concurrent jobs."""

import time
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tillhouse.runtime import (
    run_in_parallel,
    materialise_with_count,
    scratch_table,
    get_shared_dir,
)


def test_checkpoints_are_written_to_configured_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df, count = materialise_with_count(spark.range(5))
    assert set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before
    assert checkpointed_df.count() == count == 5


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)


def test_scratch_table_is_deleted_on_context_exit(spark):
    shared_dir = Path(get_shared_dir(spark))
    with scratch_table(spark.range(5), total=F.sum("id")) as (scratch_df, metrics):
        assert (scratch_df.count(), metrics) == (5, {"total": 10})
        assert list(shared_dir.glob("temporary-*"))
    assert not list(shared_dir.glob("temporary-*"))


def test_run_in_parallel_waits_for_all_steps_before_raising(spark):
    completed = []

    def slow_step():
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda: 1 / 0, slow_step)
    assert completed
