"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from assaylake.operators.skew import HOT_KEY_ROWS_SETTING
from assaylake.schemas import API_FEED_NAME, LAB_RAW_COLUMNS, LAB_FEED_NAME
from assaylake.session import build_session
from tests.awkward import generate_edge_case_tables, write_table, write_tables
from tests.samples import delivery
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Reduce per-job overhead, since the tests run thousands of tiny jobs.
            "spark.shuffle.sort.bypassMergeThreshold": "1",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.retainedJobs": "20",
            "spark.ui.retainedStages": "20",
            "spark.sql.ui.retainedExecutions": "5",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Simulate large inputs: no auto-broadcast, minimal coalescing and a 5-row hot key threshold.

    The session time zone observes DST, which must not affect any result.
    """
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        HOT_KEY_ROWS_SETTING: "5",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with settings(spark, overrides):
        yield spark


@pytest.fixture(scope="session")
def hospital() -> str:
    """Return a directory with several months of data for a small hospital."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_hospital() -> str:
    """Return a data directory ten times the size of `hospital`, for statistical quality tests."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Create a data directory of small tables in which nearly every row is an edge case."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def vacant(tmp_path_factory) -> str:
    """Create a data directory of empty tables, except for one zero-record file drop per feed."""
    bodies = {LAB_FEED_NAME: ",".join(LAB_RAW_COLUMNS), API_FEED_NAME: ""}
    file_drops = [
        delivery(drop_id, "a.csv", body, feed)
        for drop_id, (feed, body) in enumerate(bodies.items())
    ]
    return write_tables(tmp_path_factory.mktemp("vacant"), {"file_drops": file_drops})


@pytest.fixture
def table(spark, tmp_path_factory):
    """Return a factory that builds a DataFrame from dicts using a named input table's schema."""

    def create_df(table_name: str, rows: list[dict]):
        path = tmp_path_factory.mktemp(table_name) / "rows.parquet"
        write_table(path, table_name, rows)
        return spark.read.parquet(str(path))

    return create_df


@pytest.fixture(params=["hospital", "awkward", "vacant"])
def any_data(request) -> str:
    """Parametrize over the realistic, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["large_hospital", "awkward", "vacant"])
def any_size(request) -> str:
    """Parametrize over datasets that exceed a sketch's capacity, fit within it, or are empty."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["hospital", "large_hospital"])
def realistic(request) -> str:
    """Parametrize over the small and large realistic datasets."""
    return request.getfixturevalue(request.param)
