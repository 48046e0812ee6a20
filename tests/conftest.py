"""Shared Spark session and dataset fixtures."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quotemill.session import build_session
from quotemill.storage.scratch import workspace
from quotemill.storage.warehouse import Warehouse
from tests import made_up
from tests.support import get_sample_dataset_path

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.leafNodeDefaultParallelism": "3",
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
    # The test data spans this zone's DST transitions; results must not depend on the time zone.
    "spark.sql.session.timeZone": "Europe/London",
    # The suite runs thousands of tiny jobs, which are faster without the optimizing JIT compiler.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def split_spark(spark):
    """Return a session without partition coalescing or auto-broadcast, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return an empty warehouse whose path has glob characters that readers must not expand."""
    return Warehouse(spark, str(tmp_path / "ware house [1]"))


@pytest.fixture
def inbound(tmp_path):
    folder = tmp_path / "inbound"
    folder.mkdir()
    return folder


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Return the paths of the realistic, synthetic edge-case and empty datasets, keyed by name."""
    return {
        "sample": get_sample_dataset_path("sf0.01"),
        "awkward": made_up.write_dataset(
            tmp_path_factory.mktemp("awkward"), made_up.tables(1)
        ),
        "empty": made_up.write_dataset(
            tmp_path_factory.mktemp("empty"), made_up.make_config_tables()
        ),
    }


@pytest.fixture(scope="session", autouse=True)
def result_of(request):
    """Yield a function that returns the Arrow result for a test's ``query`` and ``dataset``.

    A small query leaves most cores idle, so the queries of all selected tests are submitted to a
    thread pool up front.
    """

    def run_query(query, dataset):
        with workspace(spark):
            return query(spark, datasets[dataset]).toArrow()

    test_params = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    cases = dict.fromkeys(
        (case["query"], case["dataset"]) for case in test_params if "query" in case
    )
    spark, datasets = (
        map(request.getfixturevalue, ("spark", "datasets")) if cases else (None, None)
    )
    with ThreadPoolExecutor(4) as pool:
        futures = {case: pool.submit(run_query, *case) for case in cases}
        yield lambda query, dataset: futures[query, dataset].result()
        pool.shutdown(cancel_futures=True)
