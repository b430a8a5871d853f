"""End-to-end tests for the daily routine, the full refresh and the profile report."""

import csv
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests import awkward, by_hand, expected_files
from tests.support import (
    Stopped,
    assert_same_rows,
    collect_sorted_column,
    make_landed_file,
    read_rows,
    collect_rows,
    run_reference_sql,
    write_tables,
)
from tillproof.jobs import JOBS
from tillproof.operators.key_tests import KeyTestFailed
from tillproof.plans.modeling import staging
from tillproof.plans.routines.daily import daily_load_and_test
from tillproof.plans.routines.refresh import STEPS, full_refresh_run
from tillproof.plans.routines.report import data_profile_report
from tillproof.plans.routines.report_sections import CHAPTERS
from tillproof.sources.schemas import MASTER_TABLES, TABLES
from tillproof.sources.tables import MissingInput
from tillproof.sql_statements import get_job_sql
from tillproof.storage.warehouse import MARTS, QUARANTINE, RAW, STAGING, Warehouse


def test_daily_routine_is_idempotent_after_repeated_interruptions(
    spark, folders, warehouse, stop_at_write
):
    for write_number in (2, 3, 2):
        stop_at_write(write_number)
        with pytest.raises(Stopped):
            daily_load_and_test(spark, folders["awkward"], warehouse)
    expected = list(expected_files.daily_load_and_test(folders["awkward"]))
    for _ in range(2):
        assert_same_rows(
            daily_load_and_test(spark, folders["awkward"], warehouse), expected
        )


def test_daily_routine_raises_on_missing_input(spark, folders, warehouse):
    with pytest.raises(MissingInput):
        daily_load_and_test(spark, folders["empty"], warehouse)


def test_refresh_quarantines_invalid_files_resumes_and_scores_loaded_data(
    spark, folders, tmp_path, warehouse, stop_at_write
):
    data = folders["typical"]
    store = Warehouse(spark, warehouse)
    stop_at_write(13)
    with pytest.raises(Stopped):
        full_refresh_run(spark, data, warehouse)
    run_log = collect_rows(full_refresh_run(spark, data, warehouse))
    assert {row["step"] for row in run_log} == set(STEPS)
    assert store.table(MARTS, "file_verdicts").version() == 1
    metrics = {
        (row["step"], row["subject"], row["measure"]): row["value"] for row in run_log
    }

    invalid_files = {
        (row["feed"], row["file_id"])
        for row in expected_files.landed_file_checks(data)
        if not row["passed"]
    }
    assert {
        (row["feed"], row["file_id"])
        for row in collect_rows(store.table(QUARANTINE, "held_files").read())
    } == invalid_files
    valid_sales = [
        row
        for row in expected_files.load_kiosk_files(data)
        if ("kiosk", row["file_id"]) not in invalid_files
    ]
    assert metrics["load", "kiosk_txns", "rows"] == len(
        read_rows(data, "kiosk_txns")
    ) + len(valid_sales)
    valid_exports = (
        file
        for file in read_rows(data, "order_files")
        if ("orders", file["file_id"]) not in invalid_files
    )
    latest_exports = by_hand.get_latest_file_per_site(valid_exports)
    order_ids = {
        record["order_id"]
        for file in latest_exports
        for record in by_hand.parse_order_records(file)
    }
    order_ids |= by_hand.latest_orders(read_rows(data, "order_rows")).keys()
    assert metrics["stage", "orders", "rows"] == len(order_ids)
    assert not any(value for (step, _, _), value in metrics.items() if step == "test")

    # The master files are newer than every row, so rows are still validated against the old master data.
    tables = {name: collect_rows(store.table(RAW, name).read()) for name in TABLES}
    loaded_dir = write_tables(
        tmp_path / "loaded",
        tables | {name: read_rows(data, name) for name in MASTER_TABLES},
    )
    assert_same_rows(
        store.table(MARTS, "quality_scorecard").read(),
        run_reference_sql(JOBS["quality_scorecard"], loaded_dir),
    )
    assert (
        metrics["score", "orders", "consistency_with_newest_master"]
        < metrics["score", "orders", "consistency"]
    )
    assert list(Path(warehouse).glob("exports/quality_scorecard/*/*.csv"))

    commit_files = sorted(Path(warehouse).rglob("*.json"))
    assert_same_rows(full_refresh_run(spark, data, warehouse), run_log)
    assert sorted(Path(warehouse).rglob("*.json")) == commit_files


def test_refresh_loads_incrementally_and_validates_new_rows_against_new_master_data(
    spark, tmp_path, warehouse
):
    def make_order_file(file_id: int, day: str, order_id: str, venue: str) -> dict:
        content = f"Order ID,Order Date,Venue,Total\n{order_id},{day},{venue},1"
        file = make_landed_file(file_id, f"o_{day.replace('-', '_')}.csv", content)
        return file | {"arrived_at": datetime.fromisoformat(day) + timedelta(days=1)}

    tables = {name: [] for name in awkward.tables()} | {
        "locations": [{"location_id": "C-1", "location_name": "Old"}],
        "master_files": [
            {
                "file_name": "locations.csv",
                "content": "location_id,location_name\nC-2,New",
            }
        ],
        "order_files": [make_order_file(1, "2026-02-09", "O-1", "Old")],
    }
    full_refresh_run(spark, write_tables(tmp_path / "first", tables), warehouse)
    store = Warehouse(spark, warehouse)
    old_files = store.table(RAW, "order_rows").read().inputFiles()

    tables["order_files"].append(make_order_file(2, "2026-02-10", "O-5000000", "New"))
    run_log = collect_rows(
        full_refresh_run(spark, write_tables(tmp_path / "second", tables), warehouse)
    )
    assert [
        row["value"]
        for row in run_log
        if (row["subject"], row["measure"]) == ("orders", "consistency")
    ] == [100]
    assert collect_sorted_column(
        store.table(STAGING, "orders").read(), "location_id"
    ) == ["C-1", "C-2"]
    assert collect_sorted_column(
        store.table(MARTS, "file_verdicts").read(), "file_id"
    ) == [1, 2]
    assert set(old_files) < set(store.table(RAW, "order_rows").read().inputFiles())


def test_refresh_falls_back_to_master_tables_and_fails_before_scoring_on_row_loss(
    spark, tmp_path, warehouse, monkeypatch
):
    data = write_tables(tmp_path / "data", awkward.tables() | {"master_files": []})
    original_latest_sales = staging.latest_sales
    monkeypatch.setattr(
        staging,
        "latest_sales",
        lambda sales: original_latest_sales(sales).filter("transaction_id != 'T-hot'"),
    )
    with pytest.raises(KeyTestFailed, match="kiosk"):
        full_refresh_run(spark, data, warehouse)
    store = Warehouse(spark, warehouse)
    assert_same_rows(store.table(RAW, "locations").read(), read_rows(data, "locations"))
    assert not store.table(MARTS, "quality_scorecard").exists()


def test_report_stores_exports_and_describes_every_section(spark, folders, warehouse):
    data = folders["awkward"]
    store = Warehouse(spark, warehouse)
    result_rows = collect_rows(data_profile_report(spark, data, warehouse))
    findings = {
        (row["table_name"], row["finding"]): row["value"] for row in result_rows
    }
    (report_path,) = Path(warehouse).rglob("report.md")
    for section in (section for chapter in CHAPTERS.values() for section in chapter):
        name = section.job.__name__
        stored_rows = collect_rows(store.table(MARTS, name).read())
        if get_job_sql(section.job):
            assert_same_rows(stored_rows, run_reference_sql(section.job, data))
        files = (report_path.parent / name).glob("*.csv")
        exported_rows = [
            row
            for file in files
            for row in csv.DictReader(by_hand.split_lines(file.read_text()))
        ]
        assert len(exported_rows) == len(stored_rows)
        assert f"[{name}]({name}/)" in report_path.read_text()

    type_counts = Counter(
        row["event_type"] for row in read_rows(data, "payment_events")
    )
    assert (
        findings["payment_type_share", "most common type"]
        == type_counts.most_common(1)[0][0]
    )
    assert findings["profile_orders", "total_rows"] == str(
        len(read_rows(data, "order_rows"))
    )
    assert (
        findings["swipe_date_completeness", "missing days"] == "2026-02-05, 2026-02-06"
    )
    assert findings["profile_kiosk", "last_time"] == "2036-07-01T07:00:00Z"


def test_report_handles_empty_tables(spark, folders):
    assert "0" in collect_sorted_column(
        data_profile_report(spark, folders["empty"]), "value"
    )
