import os
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from casewright.queries import discover_jobs
from casewright.session import build_session, derive_session
from tests.awkward import write_edge_case_tables

pytest.register_assert_rewrite("tests.expected")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def unhelpful_spark(spark):
    """Simulate a caller-supplied session with auto-broadcast and ANSI mode disabled and a time zone far from UTC."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    return derive_session(spark, settings)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


class Dataset:
    """A directory of input tables. Job results are cached, so each named job runs at most once."""

    def __init__(self, name: str, spark, folder: str, pool: ThreadPoolExecutor):
        self.name = name
        self.spark = spark
        self.folder = folder
        self._pool = pool
        self._runs: dict[str, Future] = {}

    def start(self, job: str) -> Future:
        if job not in self._runs:
            self._runs[job] = self._pool.submit(
                lambda: discover_jobs()[job](self.spark, self.folder).toArrow()
            )
        return self._runs[job]

    def result(self, job: str) -> pa.Table:
        return self.start(job).result()

    def rows(self, job: str) -> list[dict]:
        return self.result(job).to_pylist()


@pytest.fixture(scope="session", params=["sample", "awkward"])
def dataset(request, spark, unhelpful_spark):
    """Provide the sample tables on ``unhelpful_spark``, or small edge-case tables in a time zone behind UTC.

    The jobs used by the selected tests are submitted up front and run concurrently.
    """
    behind_utc_session = derive_session(
        spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}
    )
    session = unhelpful_spark if request.param == "sample" else behind_utc_session
    pool = ThreadPoolExecutor(4)
    data = Dataset(
        request.param, session, request.getfixturevalue(f"{request.param}_dir"), pool
    )
    for item in request.session.items:
        parameters = getattr(getattr(item, "callspec", None), "params", {})
        if parameters.get("dataset") == request.param and "job" in parameters:
            data.start(parameters["job"])
    yield data
    pool.shutdown(cancel_futures=True)
