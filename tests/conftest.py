import os

import pytest
from pyspark.sql import SparkSession

from barsignal.sources.tables import SCHEMAS
from tests.awkward_tables import add_file, build_edge_case_tables, shuffle_and_split


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("barsignal-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        # The next three settings reduce planning and codegen overhead, which dominates thousands of tiny jobs.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.driver.extraJavaOptions", "-XX:ReservedCodeCacheSize=512m")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a zone with daylight saving time; results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the tables at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_rows():
    return build_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory, awkward_rows):
    """Create a data directory of edge cases, with each table's rows shuffled and split across several files."""
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    for table_name, rows in awkward_rows.items():
        for part in shuffle_and_split(rows, 3):
            add_file(data_dir, table_name, part)
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Create a data directory of empty tables."""
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for table_name in SCHEMAS:
        add_file(data_dir, table_name, [])
    return data_dir
