import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import InputTables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01+awkward-1",
        help="comma-separated inputs: a folder under TEST_DATA_DIR, awkward-<seed>, <folder>+awkward-<seed> or empty",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables",
            metafunc.config.getoption("tables").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone far from UTC to expose any dependence on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(request, data_root, tmp_path_factory):
    """Input tables, parametrized by the --tables option."""
    output_dir = tmp_path_factory.mktemp("tables")
    if request.param == "empty":
        return InputTables.write(output_dir)
    dataset_name, edge_case_marker, seed = request.param.partition("awkward-")
    if not edge_case_marker:
        return InputTables(data_root / dataset_name)
    if not dataset_name:
        return InputTables.write(output_dir, **generate_edge_case_tables(int(seed)))
    base_rows = InputTables(data_root / dataset_name.removesuffix("+")).rows
    edge_case_rows = generate_edge_case_tables(int(seed), base_rows["sites"]) | {
        "sites": []
    }
    return InputTables.write(
        output_dir,
        **{table: rows + edge_case_rows[table] for table, rows in base_rows.items()}
    )


@pytest.fixture(scope="session")
def sample(data_root):
    """Input tables with enough reviews to train a model."""
    return InputTables(data_root / "sf0.01")
