"""Jobs return the same results when forced to use the large-table join strategies."""

import pytest

from tests import expected_files, expected_rows
from tests.support import as_if_large, assert_same_rows, run_reference_sql
from tillproof.jobs import JOBS
from tillproof.sql_statements import get_job_sql

JOINING_JOBS = [
    "kiosk_normal_amount_ranges",
    "location_daily_revenue",
    "merge_payment_files",
    "order_payment_conflicts",
    "order_snapshot_changes",
    "quality_metrics_summary",
    "replace_hall_days",
    "stage_swipes",
    "stream_quality_monitor",
    "stream_unmatched_payments",
    "upsert_order_snapshot",
    "venue_alias_suggestions",
    "venue_spelling_clusters",
]


@pytest.fixture(scope="module", autouse=True)
def large_tables(spark):
    with as_if_large(spark):
        yield


@pytest.mark.parametrize("dataset", ["awkward"])
@pytest.mark.parametrize("name", JOINING_JOBS)
def test_job_matches_reference_without_broadcast_joins(
    job_result, folders, name, dataset
):
    job, data_dir = JOBS[name], folders[dataset]
    brute_force = getattr(expected_files, name, None) or getattr(
        expected_rows, name, None
    )
    assert_same_rows(
        job_result(name, dataset),
        run_reference_sql(job, data_dir) if get_job_sql(job) else brute_force(data_dir),
    )
