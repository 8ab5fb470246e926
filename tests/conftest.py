import os
from contextlib import contextmanager

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from lakeseal.filesystem import SHARED_FOLDER_SETTING
from lakeseal.sources.tables import Tables
from tests.support.awkward import write_edge_case_folder
from tests.support.rows import write_folder

# A single example can run a full Spark job, and test runs should be deterministic.
settings.register_profile(
    "spark", deadline=None, derandomize=True, suppress_health_check=list(HealthCheck)
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        # A time zone with DST exposes code that treats UTC timestamps as local time.
        .config("spark.sql.session.timeZone", "America/New_York")
        # Allow tests to override the shared folder with one they can inspect.
        .config("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(SHARED_FOLDER_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return data folders by name: a realistic sample, an edge-case dataset and an empty one."""
    return {
        "sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "awkward": write_edge_case_folder(tmp_path_factory.mktemp("awkward")),
        "empty": write_folder(
            tmp_path_factory.mktemp("empty"), rotation=[], load=[], secrets=[]
        ),
    }


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, folders):
    return folders[request.param]


@pytest.fixture
def make_tables(spark, tmp_path_factory):
    """Return a factory that builds the tables of a small object store from rows."""

    def make(*objects, **kwargs):
        return Tables(
            spark, write_folder(tmp_path_factory.mktemp("store"), objects, **kwargs)
        )

    return make


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def setting(spark):
    """Override a Spark config value for the duration of a ``with`` block."""

    @contextmanager
    def override_conf(name, value):
        original = spark.conf.get(name, None)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            (
                spark.conf.unset(name)
                if original is None
                else spark.conf.set(name, original)
            )

    return override_conf
