import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from cellmeter.schemas import USER
from cellmeter.session import build_session
from cellmeter.stores.jdbc import JdbcStore
from cellmeter.stores.parquet import ParquetStore
from tests.awkward_data import write_edge_case_dataset, write_empty_dataset
from tests.support import Producer, create_df

MAX_CONCURRENT_CASES = 6
_OUTCOME_KEY = pytest.StashKey()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run all selected cases of a test marked ``side_by_side`` concurrently, as one small job leaves most cores idle.

    Each case gets its own SparkSession and is still reported separately. It may use the data directory fixtures and
    ``tmp_path_factory``, but no other function-scoped fixtures.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if _OUTCOME_KEY not in pyfuncitem.stash:
        cases = [
            item
            for item in pyfuncitem.session.items
            if item.function is pyfuncitem.function
        ]
        with ThreadPoolExecutor(MAX_CONCURRENT_CASES) as pool:
            for case in cases:
                case.stash[_OUTCOME_KEY] = pool.submit(
                    case.function, **_resolve_arguments(case, pyfuncitem.funcargs)
                )
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True


def _resolve_arguments(case, fixtures):
    values = {
        **fixtures,
        **case.callspec.params,
        "spark": fixtures["spark"].newSession(),
    }
    if "data_dir" in values:
        values["data_dir"] = fixtures[values["data_dir"]]
    return {name: values[name] for name in inspect.signature(case.function).parameters}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a fractional UTC offset to expose code that depends on the session time zone."""
    session = build_session(
        "cellmeter-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The tests run many short jobs, for which the optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request, sample_dir, awkward_dir, empty_dir):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["parquet", "database"])
def store(request, spark, tmp_path):
    return (
        ParquetStore(spark, str(tmp_path / "tables"))
        if request.param == "parquet"
        else JdbcStore.embedded(spark)
    )


@pytest.fixture
def users(spark):
    """Return two synthetic users, with hourly quotas of 15 bytes for device ``a`` and 100 for device ``b``."""
    return create_df(
        spark,
        USER,
        [("a", "Ana", "ana@example.org", 15), ("b", "Ben", "ben@example.org", 100)],
    )


@pytest.fixture
def producer(spark, tmp_path):
    return Producer(spark, tmp_path / "topic")
