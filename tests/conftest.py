"""Shared SparkSession and dataset fixtures for job tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.support.dataset import Dataset
from tests.support.made_up import generate_edge_case_tables
from wellfield.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        action="append",
        help="data set for the job tests: made-up[:SEED], empty, or a folder in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--data", None) or ["made-up"]
        metafunc.parametrize("data", dataset_names, indirect=True)


def _load_dataset(name: str) -> Dataset:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Dataset(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # The tests run many tiny jobs, which finish faster with only the JVM's C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "OFF",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    return build_session("wellfield-tests", spark_conf)


@pytest.fixture(scope="session")
def data(request, tmp_path_factory) -> Dataset:
    """Return the dataset selected by ``--data``, defaulting to a small edge-case dataset."""
    name, _, seed = request.param.partition(":")
    if name == "made-up":
        return Dataset.write(
            tmp_path_factory.mktemp(name), generate_edge_case_tables(int(seed or 1))
        )
    if name == "empty":
        return Dataset.write(tmp_path_factory.mktemp(name), {})
    return _load_dataset(name)


@pytest.fixture(scope="session")
def sample() -> Dataset:
    """Return a realistic dataset with a few thousand zones."""
    return _load_dataset("sf0.01")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def like_a_cluster(spark):
    """Disable auto-broadcast and partition coalescing so tiny inputs execute like large ones."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)
