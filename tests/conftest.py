import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from featuresieve.operators import lookup
from featuresieve.sources import workspace
from tests import made_up

JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
)
MAX_CONCURRENT_JOBS = 4


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "8g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the directory of the standard tables at the smallest scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Write small synthetic versions of the standard tables that cover edge cases."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_standard_tables()
    )


@pytest.fixture(scope="module")
def started_jobs(request, spark):
    """Submit the ``job`` of each selected test in the module to a thread pool.

    Small jobs spend most of their time waiting on Spark, so they run concurrently.
    """

    def run_job(job, data_dir: str):
        return job(spark, data_dir).toArrow()

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {}
        for test in request.session.items:
            if test.module is request.module and (
                marker := test.get_closest_marker("job")
            ):
                data_dir = request.getfixturevalue(
                    marker.kwargs.get("tables", "odd_data")
                )
                futures[test] = pool.submit(
                    run_job, marker.kwargs["function"], data_dir
                )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started_jobs):
    """Return the output of the job in the test's ``job`` marker as an Arrow table."""
    return started_jobs[request.node].result()


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing to exercise the multi-partition code paths."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture
def shared(spark, tmp_path, monkeypatch) -> Path:
    """Redirect job output under the shared folder to a per-test temporary directory."""
    workspace.shared_folder(spark)
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    return tmp_path / "featuresieve"


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    """Run a test with the default broadcast joins, then with salted joins forced."""
    if request.param == "salted":
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(lookup, "ROWS_PER_SALT", 3)


@pytest.fixture(scope="session")
def candidates_path(odd_data) -> str:
    return f"{odd_data}/potential_features.parquet"


@pytest.fixture(scope="session")
def candidate_table(spark, candidates_path):
    return spark.read.parquet(candidates_path)
