from contextlib import ExitStack
from pathlib import Path

import pyarrow as pa
import pytest

from tests.support.compare import rows
from tillhouse.llm.batches import iter_byte_slices
from tillhouse.llm.workspace import (
    _SHUFFLE_CLEANUP_CONF,
    Workspace,
    _enable_shuffle_cleanup,
)


def test_exit_removes_temp_tables_from_checkpoint_dir_and_preserves_kept_rows(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    dirs_before = set(checkpoint_dir.glob("temporary-*"))
    conf_before = spark.conf.getAll
    with pytest.raises(RuntimeError, match="on purpose"), Workspace() as workspace:
        result_df = workspace.keep(workspace.store(spark.range(5)).where("id > 2"))
        assert len(set(checkpoint_dir.glob("temporary-*")) - dirs_before) == 2
        raise RuntimeError("failed on purpose")
    assert set(checkpoint_dir.glob("temporary-*")) == dirs_before
    assert conf_before.items() <= spark.conf.getAll.items()
    assert rows(result_df) == [(3,), (4,)]


def test_shuffle_cleanup_stays_enabled_until_last_concurrent_write_ends(spark):
    session = spark.newSession()
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(_enable_shuffle_cleanup(session))
        second.enter_context(_enable_shuffle_cleanup(session))
        first.close()
        after_first_exit = session.conf.get(_SHUFFLE_CLEANUP_CONF)
    assert (after_first_exit, session.conf.get(_SHUFFLE_CLEANUP_CONF)) == (
        "true",
        "false",
    )


def test_byte_slices_cover_all_values_and_split_after_reaching_size_limit():
    values = pa.array(["", "aaa", "b" * 50, "", "cc", "dddddd", "e"])
    assert [values[chunk].to_pylist() for chunk in iter_byte_slices(values, 10)] == [
        ["", "aaa", "b" * 50],
        ["", "cc", "dddddd"],
        ["e"],
    ]
    assert list(iter_byte_slices(values[:0])) == []
