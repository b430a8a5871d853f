"""Shared pytest fixtures for the Spark session and test dataset directories."""

from __future__ import annotations

import itertools
import os
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import awkward
from tests.support import (
    Stopped,
    as_if_large,
    collect_rows,
    write_partitioned,
    write_tables,
)
from tillproof.jobs import JOBS
from tillproof.session import build_session
from tillproof.storage.filesystem import Location


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            # Results must not depend on the session time zone, so use one with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
            # Results must not depend on the JVM charset, which is ASCII when no locale is set. Test jobs are
            # too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII -XX:TieredStopAtLevel=1 "
            "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        },
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(test_data, tmp_path_factory) -> dict[str, str]:
    return {
        "typical": str(test_data / "sf0.01"),
        "awkward": write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables()),
        "partitioned": write_partitioned(
            tmp_path_factory.mktemp("partitioned"), awkward.tables()
        ),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), {name: [] for name in awkward.tables()}
        ),
    }


@pytest.fixture(scope="module")
def job_result(request, spark, folders):
    """Look up result rows by job and dataset. Small jobs are mostly idle, so the module's jobs run concurrently."""

    def run_job(name: str, dataset: str) -> list[dict]:
        result_df = JOBS[name](spark, folders[dataset])
        assert not re.search(
            "CartesianProduct|NestedLoopJoin",
            result_df._jdf.queryExecution().sparkPlan().toString(),
        )
        return collect_rows(result_df)

    tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    job_keys = [
        (test.callspec.params.get("name"), test.callspec.params.get("dataset"))
        for test in tests
    ]
    with ThreadPoolExecutor(6) as pool:
        futures = {
            key: pool.submit(run_job, *key)
            for key in dict.fromkeys(job_keys)
            if all(key)
        }
        yield lambda *key: futures[key].result() if key in futures else run_job(*key)
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def nothing_is_small(spark):
    with as_if_large(spark):
        yield


@pytest.fixture
def stop_at_write(monkeypatch):
    """Fail the n-th subsequent table publish, simulating a process crash just before the write."""
    original_publish = Location.publish_text

    def inject_failure(fail_on_attempt: int) -> None:
        attempts = itertools.count(1)

        def publish_or_fail(location: Location, text: str) -> None:
            if next(attempts) == fail_on_attempt:
                raise Stopped(location.path)
            original_publish(location, text)

        monkeypatch.setattr(Location, "publish_text", publish_or_fail)

    return inject_failure
