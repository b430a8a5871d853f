"""Check physical plans for column pruning, predicate pushdown, JSON parsing and shuffles."""

import re

import pyarrow.parquet as pq
import pytest

from tests.support import write_landed_files, make_landed_file
from tillproof.jobs import JOBS
from tillproof.sources.landing import read_landed_files
from tillproof.sources.records import get_latest_files


@pytest.fixture
def plan_of(spark, folders, capsys):
    def explain(name: str) -> str:
        JOBS[name](spark, folders["awkward"]).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_pushed_filters(plan: str) -> str:
    return " ".join(re.findall(r"PushedFilters: (.*)", plan))


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("missing_file_report", {"site_id", "file_name"}),
        ("file_arrival_delays", {"site_id", "file_name", "arrived_at"}),
        ("table_row_counts", set()),
        ("key_scores", {"order_id", "transaction_id", "event_id"}),
        ("feed_freshness", {"order_date", "txn_time", "created", "report_date"}),
        ("kiosk_fiscal_weeks", {"txn_time", "kiosk_id", "total"}),
        ("payments_without_order", {"event_id", "payload", "order_id"}),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, columns):
    assert get_scanned_columns(plan_of(name)) == columns


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("daily_revenue_gap", "EqualTo(event_type,payment_intent.succeeded)"),
        ("swipe_date_completeness", "GreaterThanOrEqual(report_date,2026-02-03)"),
        ("kiosk_silent_periods", "IsNotNull(kiosk_id)"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    assert pushed in get_pushed_filters(plan_of(name))


def test_get_latest_files_pushes_down_arrival_time_filter(
    spark, folders, tmp_path, nothing_is_small, capsys
):
    write_landed_files(
        tmp_path, "order_files", [make_landed_file(1, "o_2026_02_09.csv", "Order ID")]
    )
    for data_dir, arrival_col in (
        (folders["awkward"], "arrived_at"),
        (str(tmp_path), "modificationTime"),
    ):
        get_latest_files(read_landed_files(spark, data_dir, "order_files")).explain(
            "formatted"
        )
        assert f"GreaterThanOrEqual({arrival_col}," in get_pushed_filters(
            capsys.readouterr().out
        )


def test_staged_files_are_sorted_by_time_with_statistics_for_data_skipping(
    spark, folders
):
    for uri in JOBS["stage_kiosk"](spark, folders["awkward"]).inputFiles():
        file = pq.ParquetFile(uri.removeprefix("file:"))
        timestamps = file.read()["sold_at"].drop_null().to_pylist()
        assert timestamps == sorted(timestamps)
        assert (
            file.metadata.row_group(0)
            .column(file.schema.names.index("sold_at"))
            .statistics.has_min_max
        )


@pytest.mark.parametrize(
    ("name", "parse"),
    [
        ("profile_payments", "parseJson"),
        ("order_payment_reconciliation", "parseJson"),
        ("validate_kiosk_files", "from_json(ArrayType"),
        ("validate_kiosk_files", "from_json(MapType"),
    ],
)
def test_json_is_parsed_once_and_in_the_jvm(plan_of, name, parse):
    plan = plan_of(name)
    assert plan.count(parse) == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    ["validate_order_files", "validate_payment_files", "hall_report_total_check"],
)
def test_file_validation_does_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)
