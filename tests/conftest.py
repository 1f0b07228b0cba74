"""Shared fixtures for the Spark session and the input datasets."""

import inspect
from functools import partial

import pytest

from tests.support import get_data_folder
from tests.support.awkward import write_tables
from tests.support.expected import Tables
from threadmill.concurrency import run_concurrently
from threadmill.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # Tests run thousands of tiny jobs, for which the optimizing JIT and one task per core only add overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def generated():
    return Tables(get_data_folder("sf0.01"))


@pytest.fixture(scope="session")
def awkward(generated, tmp_path_factory):
    write_tables(folder := tmp_path_factory.mktemp("awkward"), generated.folder)
    return Tables(folder)


@pytest.fixture(scope="session")
def empty(generated, tmp_path_factory):
    write_tables(
        folder := tmp_path_factory.mktemp("empty"), generated.folder, empty=True
    )
    return Tables(folder)


@pytest.fixture
def tables(generated, awkward, empty):
    """Run the requesting test once per dataset; see :func:`pytest_pyfunc_call`."""
    return [generated, awkward, empty]


def pytest_pyfunc_call(pyfuncitem):
    """Run a test that uses ``tables`` on all three datasets concurrently, since small Spark jobs mostly wait."""
    param_names = inspect.signature(pyfuncitem.obj).parameters
    if "tables" not in param_names:
        return None
    arguments = {name: pyfuncitem.funcargs[name] for name in param_names}

    def run_test(dataset):
        try:
            pyfuncitem.obj(**arguments | {"tables": dataset})
        except Exception as exc:
            exc.add_note(f"with the tables in {dataset.folder}")
            raise

    run_concurrently(
        arguments["spark"],
        [partial(run_test, dataset) for dataset in arguments["tables"]],
    )
    return True


@pytest.fixture
def set_conf(spark):
    """Override session settings for the duration of one test."""
    overridden_keys = []

    def apply_overrides(settings):
        for key, value in settings.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    yield apply_overrides
    for key in overridden_keys:
        spark.conf.unset(key)
