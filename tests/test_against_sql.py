"""Jobs with a reference SQL statement return the same results as DuckDB."""

import pytest

from tests.support import assert_same_rows, run_reference_sql
from tillproof.jobs import JOBS
from tillproof.sql_statements import get_job_sql


@pytest.mark.parametrize("dataset", ["typical", "awkward", "empty"])
@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_job_sql(job)]
)
def test_job_matches_reference_sql(job_result, folders, name, dataset):
    expected = run_reference_sql(JOBS[name], folders[dataset])
    assert expected or dataset == "empty"
    assert_same_rows(job_result(name, dataset), expected)
