"""Shared Spark session and dataset fixtures."""

import uuid

import pytest
from pyspark.sql import SparkSession

from tests.awkward_dataset import make_edge_case_tables, write_dataset
from tests.brute_force.archive import Archive
from tests.helpers import get_sample_dataset


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="awkward,sf0.01",
        help="datasets for the plan tests: awkward, empty, or folders in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "archive" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("datasets").split(",")
        metafunc.parametrize("archive", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session whose time zone enters DST mid-dataset, to expose time zone dependence."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def archive(request, tmp_path_factory, awkward_dir):
    """Return an Archive for each dataset listed in `--datasets`."""
    if request.param == "awkward":
        return Archive(awkward_dir)
    if request.param == "empty":
        return Archive(write_dataset(tmp_path_factory.mktemp("empty"), {}))
    return Archive(get_sample_dataset(request.param))


@pytest.fixture
def table():
    """Return a qualified table name in a database that doesn't exist yet."""
    return f"clinic_{uuid.uuid4().hex}.records"
