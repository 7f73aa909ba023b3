"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from tests.ward import generate_edge_case_tables, write_tables
from wardlink.operators.skew import HOT_ROWS_SETTING
from wardlink.operators.tiles import DENSE_KEY_THRESHOLD_SETTING
from wardlink.session import build_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone with daylight saving time to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m -XX:MetaspaceSize=400m",
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the input tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Write small tables with ties, nulls, duplicates and overlaps, and return their directory."""
    return write_tables(tmp_path_factory.mktemp("messy"), generate_edge_case_tables())


@pytest.fixture
def small_slices(spark):
    """Lower the hot-key threshold so that groups of a few dozen rows trigger skew handling."""
    spark.conf.set(HOT_ROWS_SETTING, "7")
    yield
    spark.conf.unset(HOT_ROWS_SETTING)


@pytest.fixture
def small_crowds(spark, small_slices):
    """Lower the dense-key threshold so that a key with three join matches is split into tiny tiles."""
    spark.conf.set(DENSE_KEY_THRESHOLD_SETTING, "2")
    yield
    spark.conf.unset(DENSE_KEY_THRESHOLD_SETTING)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def broadcast_limit(spark):
    """Yield a function that sets the automatic broadcast join threshold for one test."""
    yield lambda threshold: spark.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", threshold
    )
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def written(spark, monkeypatch) -> list:
    """Capture every DataFrame that is written during a test."""
    written_dfs, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: written_dfs.append(df) or get_writer(df))
    )
    return written_dfs
