"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from spanline.plans.catalogue import Catalogue, build_catalogue
from spanline.plans.inputs import Inputs
from spanline.session import get_session
from tests.small_catalogue import ARTISTS, CORRECTIONS, RELEASES
from tests.support import make_inputs, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-table query plans by disabling auto-broadcast joins and partition coalescing."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def small_inputs(spark: SparkSession) -> Inputs:
    return make_inputs(spark, ARTISTS, RELEASES, CORRECTIONS).staged()


@pytest.fixture(scope="session")
def small_catalogue(
    small_inputs: Inputs, tmp_path_factory: pytest.TempPathFactory
) -> Catalogue:
    return build_catalogue(small_inputs, str(tmp_path_factory.mktemp("catalogue")))
