import os
import uuid
from functools import partial
from pathlib import Path

import pytest

from tests.support.snapshots import generate_edge_case_tables, write_snapshot
from tillhouse import Warehouse, build_session
from tillhouse.runtime import map_in_parallel


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            "spark.sql.shuffle.partitions": "3",
            # This zone skipped 30 December 2011, exposing any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Apia",
            "spark.driver.memory": "4g",
            # Jobs on tiny inputs finish too quickly to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
                f"-Dderby.stream.error.file={scratch_dir / 'derby.log'}"
            ),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def snapshots(tmp_path_factory):
    """Return snapshot directories by name: two provided scale factors, edge cases and empty."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(data_dir / "sf0.001"),
        "medium": str(data_dir / "sf0.01"),
        "awkward": write_snapshot(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        ),
        "empty": write_snapshot(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="session")
def on_snapshots(spark, snapshots):
    """Return a helper that runs ``check(spark, sf_dir)`` per snapshot, in parallel for speed."""
    sessions = {name: spark.newSession() for name in snapshots}

    def check_snapshot(check, name):
        try:
            check(sessions[name], snapshots[name])
        except Exception as exc:
            exc.add_note(f"On the {name} snapshot")
            raise

    return lambda names, check: map_in_parallel(
        spark, partial(check_snapshot, check), names
    )


@pytest.fixture
def open_warehouse(spark, tmp_path):
    """Return a warehouse factory that uses a new prefix per call to simulate a new application."""
    return lambda name="warehouse": Warehouse(
        spark, str(tmp_path / name), f"t{uuid.uuid4().hex}_"
    )


@pytest.fixture
def warehouse(open_warehouse):
    return open_warehouse()


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landed files"
    landing_dir.mkdir()
    return landing_dir
