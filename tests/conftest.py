import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tarnhouse.operators.rows import create_local_df
from tarnhouse.session import build_session
from tests.awkward_tables import write_edge_case_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": f"{temp_dir}/warehouse",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={temp_dir}/derby.log",
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large inputs."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def check_each(spark, subtests):
    """Run ``check(session, name)`` as a subtest for each name, using four threads for speed."""

    def run_checks(names, check):
        assert names
        with ThreadPoolExecutor(4) as pool:
            futures = {
                name: pool.submit(check, spark.newSession(), name) for name in names
            }
            for name, future in futures.items():
                with subtests.test(name):
                    future.result()

    return run_checks


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    temp_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_copy(small_dir, temp_dir)
    return str(temp_dir)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(spark):
    """Build a DataFrame from a schema and rows given as tuples or dicts (missing keys are null)."""

    def create_df(schema, *rows):
        row_tuples = [
            tuple(map(row.get, schema)) if isinstance(row, dict) else row
            for row in rows
        ]
        return create_local_df(spark, row_tuples, schema)

    return create_df


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def state(tmp_path) -> str:
    return str(tmp_path / "state")
