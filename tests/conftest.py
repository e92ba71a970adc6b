import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rotunda.operators.groups import MAX_GROUP_ROWS
from rotunda.sinks.warehouse import Warehouse
from tests.messy_tables import write_messy_tables

JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving, which must not affect results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # The tests run thousands of tiny queries, for which the optimizing JIT compiler never pays off.
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("messy")
    write_messy_tables(output_dir, seed=7)
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark options for one test and restore them afterwards."""
    original_options = {}

    def set_options(options: dict[str, str]) -> None:
        for name, value in options.items():
            original_options.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_options.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["in_one_task", "across_tasks"])
def either_way(request, configure) -> None:
    """Run a test with the default group size limit, then with one that makes most groups oversized."""
    if request.param == "across_tasks":
        configure({MAX_GROUP_ROWS: "3"})
