import pytest
from pyspark.sql import SparkSession

from terrace import Lake, build_session
from terrace.scratch import CHECKPOINT_SETTING
from terrace.session import create_local_df
from terrace.sources import storage
from tests import corner_shop
from tests.awkward import write_edge_case_tables, write_tables
from tests.support import data_dir

# Tests run thousands of tiny jobs, which the JVM's optimizing compiler only slows down.
JAVA_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(input_dir)
    return str(input_dir)


@pytest.fixture(scope="session")
def corner_dir(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("corner_shop")
    write_tables(input_dir, corner_shop.TABLES)
    return str(input_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("empty")
    write_tables(input_dir, {})
    return str(input_dir)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark) -> Lake:
    return Lake.scratch(spark)


@pytest.fixture
def later_run(monkeypatch):
    """Return a function that simulates a new run, which owns none of the existing files."""
    return lambda: monkeypatch.setattr(storage, "RUN_MARKER", "_run-later")


@pytest.fixture
def frame(spark):
    """Build a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_local_df(spark, rows, schema)


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(setting) -> None:
    """Disable AQE coalescing so small inputs stay spread across partitions, as large ones would."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
