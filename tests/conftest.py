"""Fixtures shared by all tests."""

import pytest

from pricelake.operators import joins
from pricelake.operators.ordered import MIN_SLICE_ROWS_SETTING
from pricelake.operators.sizing import TASK_ROWS_SETTING
from pricelake.session import create_local_session, session_settings
from pricelake.sources.scratch import CHECKPOINT_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a shared SparkSession in a time zone with DST, to expose time zone dependencies."""
    session = create_local_session(
        settings={
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def tiny_slices(spark):
    """Lower the minimum slice size so that even small groups are split across tasks."""
    with session_settings(spark, {MIN_SLICE_ROWS_SETTING: "1"}):
        yield


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins for all dimension tables."""
    monkeypatch.setattr(joins, "_MAX_BROADCAST_ROWS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def tiny_tasks(spark):
    """Lower the target maximum task size to 100 rows."""
    with session_settings(spark, {TASK_ROWS_SETTING: "100"}):
        yield
