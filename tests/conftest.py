"""Shared fixtures for the Spark session and the test input and output directories."""

from __future__ import annotations

import os
from decimal import Decimal
from pathlib import Path

import pytest

from reviewpulse.operators.scoring import Scorer
from reviewpulse.schemas import LEXICON
from reviewpulse.session import build_session, create_local_df
from reviewpulse.sources.landing import Landing
from reviewpulse.sources.store import Store
from tests import awkward
from tests.support import LEXICON_ENTRIES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A time zone with DST and a half-hour offset exposes code that assumes UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        # Skip checksum files, which double the cost of writing thousands of tiny test files.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write(tmp_path_factory.mktemp("awkward"), awkward.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write a dataset with no reviews; only the lexicon and the stale summaries have rows."""
    populated_prefixes = ("stale_", "sentiment_lexicon")
    tables = {
        name: rows
        for name, rows in awkward.TABLES.items()
        if name.startswith(populated_prefixes)
    }
    return awkward.write(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def lexicon(spark):
    entries = [
        (token, kind, Decimal(weight))
        for token, (kind, weight) in LEXICON_ENTRIES.items()
    ]
    return create_local_df(spark, entries, LEXICON.schema)


@pytest.fixture(scope="session")
def scorer(lexicon) -> Scorer:
    return Scorer(lexicon)


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(settings: dict) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure) -> int:
    """Spread small inputs over many partitions, like large ones. AQE would coalesce them into one."""
    configure(
        {
            "spark.sql.shuffle.partitions": 13,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    return 13


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def landing_dir(tmp_path) -> Path:
    folder = tmp_path / "landing"
    folder.mkdir()
    return folder


@pytest.fixture
def landing(spark, landing_dir) -> Landing:
    return Landing(spark, str(landing_dir))
