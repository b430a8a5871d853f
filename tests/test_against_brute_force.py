"""Jobs with exact results but no reference SQL match a brute-force Python implementation."""

import pytest

from tests import by_hand, expected_files, expected_rows
from tests.support import assert_same_rows
from tillproof.jobs import JOBS

EXPECTED = {
    name: getattr(module, name)
    for module in (expected_files, expected_rows)
    for name in JOBS
    if hasattr(module, name)
}
JOBS_REQUIRING_ORDER_EXPORT = (
    "load_standard_feeds",
    "load_order_snapshot",
    "daily_load_and_test",
)


@pytest.mark.parametrize("dataset", ["typical", "awkward"])
@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_brute_force(job_result, folders, name, dataset):
    expected = list(EXPECTED[name](folders[dataset]))
    assert expected
    rows = job_result(name, dataset)
    if name == "load_payment_files":
        rows = [
            row | {"payload": row["payload"] and by_hand.parse_json(row["payload"])}
            for row in rows
        ]
    assert_same_rows(rows, expected)


@pytest.mark.parametrize("dataset", ["empty"])
@pytest.mark.parametrize(
    "name", [name for name in EXPECTED if name not in JOBS_REQUIRING_ORDER_EXPORT]
)
def test_job_matches_brute_force_on_empty_input(job_result, folders, name, dataset):
    assert_same_rows(job_result(name, dataset), EXPECTED[name](folders[dataset]))
