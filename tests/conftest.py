"""Shared Spark session and cached plan results for the test suite.

A test that is parametrized by ``plan`` gets that plan's ``result`` on each ``dataset``. Plans spend
most of their time waiting for small Spark jobs, so they are submitted to a thread pool up front.
"""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from lakewake import storage
from lakewake.operators.skew import SLICE_ROWS_SETTING
from lakewake.schemas import REGISTRY_ENTRY
from lakewake.session import build_session
from lakewake.sources.lake import LakeTable
from lakewake.sources.registry import TableRegistry
from tests.support.awkward import awkward_tables, write_tables
from tests.support.expected import Dataset
from tests.support.rows import make_df, registry_entries

BUILT_TABLES = {
    "awkward": awkward_tables,
    "empty": lambda: {"schema_registry": registry_entries()},
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,awkward,empty",
        help="data sets to run the plans on: awkward, empty, or folders in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    marks = metafunc.definition.iter_markers("parametrize")
    already_parametrized = any("tables" in mark.args[0] for mark in marks)
    if "tables" in metafunc.fixturenames and not already_parametrized:
        metafunc.parametrize("tables", metafunc.config.getoption("tables").split(","))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving time to expose any dependence on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("lakewake-tests", "local[*,2]", settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_slices(spark):
    """Return a session that treats groups of only a few dozen rows as skewed."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "8")
    return session


@pytest.fixture
def folder(spark):
    return storage.create_unique_folder(spark, "test")


@pytest.fixture
def lake(spark, folder):
    return LakeTable(spark, folder, storage.unique_name("shop"))


@pytest.fixture
def registry(spark):
    return TableRegistry(make_df(spark, REGISTRY_ENTRY, registry_entries()))


@pytest.fixture(scope="session")
def dataset_named(tmp_path_factory):
    @cache
    def get_dataset(name):
        if name not in BUILT_TABLES:
            return Dataset(os.path.join(os.environ["TEST_DATA_DIR"], name))
        path = tmp_path_factory.mktemp(name)
        write_tables(path, BUILT_TABLES[name]())
        return Dataset(str(path))

    return get_dataset


@pytest.fixture
def dataset(dataset_named, tables):
    return dataset_named(tables)


@pytest.fixture(scope="session", autouse=True)
def plan_runs(request, spark, tiny_slices, dataset_named):
    def run_plan(plan, session, data_dir):
        return plan(session, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    for item in request.session.items:
        if "result_table" in item.fixturenames:
            plan, tables = key = (
                item.callspec.params["plan"],
                item.callspec.params["tables"],
            )
            if key not in futures:
                session = tiny_slices if tables == "awkward" else spark
                futures[key] = pool.submit(
                    run_plan, plan, session, dataset_named(tables).folder
                )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result_table(plan_runs, plan, tables):
    return plan_runs[plan, tables].result()


@pytest.fixture
def result(result_table):
    return result_table.to_pylist()
