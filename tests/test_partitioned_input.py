"""Test that append and streaming jobs return the same rows for partitioned and unpartitioned input tables."""

import pytest

from tests import expected_files
from tests.support import assert_same_rows, run_reference_sql
from tillproof.jobs import JOB_GROUPS, JOBS
from tillproof.sql_statements import get_job_sql

LOAD_JOBS = [
    "full_refresh_run",
    "publish_warehouse",
    "daily_load_and_test",
    "merge_payment_files",
    "replace_hall_days",
]
STREAMING_JOBS = [job.__name__ for job in JOB_GROUPS["Streams"]]


@pytest.mark.parametrize("dataset", ["partitioned"])
@pytest.mark.parametrize("name", LOAD_JOBS + STREAMING_JOBS)
def test_partitioned_and_unpartitioned_inputs_give_same_result(
    job_result, folders, name, dataset
):
    job = JOBS[name]
    unpartitioned_dir = folders["awkward"]
    if get_job_sql(job):
        expected = run_reference_sql(job, unpartitioned_dir)
    else:
        expected = (
            getattr(expected_files, name)(unpartitioned_dir)
            if hasattr(expected_files, name)
            else job_result(name, "awkward")
        )
    assert_same_rows(job_result(name, dataset), expected)
