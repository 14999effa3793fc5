"""Shared fixtures, including the local Spark session and the test data folders."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from garoa.models.classifiers import fit_forest
from garoa.models.preparation import prepare_training
from garoa.plans.lake import Lake
from garoa.session import build_session
from garoa.sources import storage
from tests.builders import synthetic_gold


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "garoa-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # This zone observes DST within the feed's date range; results must not depend on it.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the data sets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the data sets", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake(str(tmp_path / "lake"))


@pytest.fixture
def spark_settings(spark):
    """Yield a function that overrides session settings until the end of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def stop_in_next_text_write(monkeypatch):
    """Return a context manager that interrupts the first ``write_text`` call halfway through."""
    original_write_text = storage.write_text

    def write_half_and_fail(spark, path, text):
        original_write_text(spark, path, text[: len(text) // 2])
        raise InterruptedError

    @contextmanager
    def interrupt_write():
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(storage, "write_text", write_half_and_fail)
            yield

    return interrupt_write


@pytest.fixture(scope="session")
def small_forest(spark):
    """Fit a small, fast random forest for tests that need a trained model."""
    return fit_forest(prepare_training(synthetic_gold(spark)), numTrees=5)
