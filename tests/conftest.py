import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import EdgeCaseExport
from tests.support.tables import read_export, write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    # Small queries finish faster with the JVM's optimizing compiler disabled.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
    jvm_options += f" -Dderby.stream.error.file={base_dir}/derby.log"
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", jvm_options)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A time zone with DST exposes any code that treats our timestamps as timezone-aware.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(
    spark: SparkSession, sample_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    export = EdgeCaseExport(read_export(sample_dir)["mappings"], seed=1)
    return write_export(tmp_path_factory.mktemp("awkward"), export.tables(), n_files=2)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for one test, restoring it on teardown."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure: Callable[[str, str], None]) -> None:
    """Disable automatic broadcast joins so small tables get the same plans as large ones."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
