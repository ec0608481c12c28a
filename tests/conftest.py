"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest

from afterflight.models.registry import PARAM_GRIDS, PARAM_RANGES, ESTIMATORS
from afterflight.session import build_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.stream.error.file={temp_dir / 'derby.log'}",
        "spark.sql.shuffle.partitions": "3",
        # AQE would otherwise coalesce small tables into one partition and hide bugs at partition boundaries.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("afterflight-tests", "local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    write_empty_tables(data_dir)
    return data_dir


@pytest.fixture
def few_trees(monkeypatch):
    """Limit ensembles to a few trees to speed up hyperparameter search tests, as each tree level runs a Spark job."""
    for name, estimator in ESTIMATORS.items():
        if hasattr(estimator, "n_trees"):
            monkeypatch.setitem(ESTIMATORS, name, replace(estimator, n_trees=3))
            monkeypatch.setitem(
                PARAM_GRIDS, name, {**PARAM_GRIDS[name], "n_trees": (1, 2, 3)}
            )
    for name, ranges in PARAM_RANGES.items():
        monkeypatch.setitem(PARAM_RANGES, name, {**ranges, "n_trees": (1, 2)})
