"""Shared fixtures. TEST_DATA_DIR points to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from tests import hospitals
from tests.support import write_export
from wardstar.operators.ordered import ROWS_PER_SLICE_SETTING
from wardstar.operators.skew import HOT_KEY_ROWS_SETTING
from wardstar.plans.full_load import load_warehouse
from wardstar.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.showConsoleProgress": "false",
        # On tables this small, rendering query plans for listeners takes longer than executing them.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that forces small inputs through the large-data code paths.

    It also disables automatic broadcast joins and ANSI mode, and uses a non-UTC time zone.
    """
    session = spark.newSession()
    session.conf.set(ROWS_PER_SLICE_SETTING, "20")
    session.conf.set(HOT_KEY_ROWS_SETTING, "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "0")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_export(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def larger_export(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def clinic_export(tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("clinic"), hospitals.make_clinic_tables()
    )


@pytest.fixture(scope="session")
def messy_export(tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("messy"), hospitals.make_messy_hospital_tables()
    )


@pytest.fixture(scope="session")
def clinic_warehouse(spark, clinic_export, tmp_path_factory):
    """Load the clinic warehouse once per session. Tests that modify it must copy it with `copy_store` first."""
    return load_warehouse(
        spark, clinic_export, str(tmp_path_factory.mktemp("warehouse")), strict=True
    )
