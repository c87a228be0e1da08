"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from starloom.operators.checkpoints import BROADCAST_SETTING
from starloom.plans.jobs import find_jobs
from starloom.session import build_session
from starloom.sinks.warehouse import Warehouse
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import RAW_COLUMNS, get_physical_plan, write_raw_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
    }
    # Allow one failure per task so tests can exercise retries.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_scale(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large inputs by disabling broadcasts and partition coalescing."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample tables in several sizes."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_dir(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the smallest sample tables with edge-case rows appended."""
    rows_by_table = {
        table: pq.read_table(
            samples / "sf0.001" / f"{table}.parquet", columns=columns
        ).to_pylist()
        + EDGE_CASE_ROWS[table]
        for table, columns in RAW_COLUMNS.items()
    }
    return write_raw_tables(tmp_path_factory.mktemp("dirty"), **rows_by_table)


@pytest.fixture(scope="module")
def job_session(spark: SparkSession) -> SparkSession:
    """Return the session used to run a module's jobs. Test modules may override this fixture."""
    return spark


@pytest.fixture(scope="module")
def job_runs(
    request: pytest.FixtureRequest, job_session: SparkSession, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Run jobs on the module's ``data_dir`` and yield futures of (DataFrame, Arrow table) by job name.

    Query planning dominates the runtime of small jobs, so all jobs named by the ``job`` parameter
    of the module's selected tests run concurrently.
    """
    items = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    job_names = dict.fromkeys(
        item.callspec.params["job"] for item in items if "job" in item.callspec.params
    )
    jobs, pool = find_jobs(), ThreadPoolExecutor(6)

    def run_job(name: str) -> tuple[DataFrame, pa.Table]:
        df = jobs[name](job_session, data_dir)
        return df, df.toArrow()

    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(job_runs: dict[str, Future], job: str) -> pa.Table:
    """Return the output of the test's ``job`` as an Arrow table."""
    return job_runs[job].result()[1]


@pytest.fixture
def plan(job_runs: dict[str, Future], job: str) -> str:
    """Return the executed physical plan of the test's ``job``."""
    return get_physical_plan(job_runs[job].result()[0])
