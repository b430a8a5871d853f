"""Test warehouse loads and merges: directory input, idempotent reruns, and recovery from interrupted writes.

The malformed files in these tests are synthetic.
"""

import json
import logging
import os
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests import expected_files
from tests.support import (
    Stopped,
    assert_same_rows,
    collect_sorted_column,
    create_dataframes,
    write_landed_files,
    make_landed_file,
    read_rows,
    collect_rows,
)
from tillproof.plans.ingest import loads, merges
from tillproof.settings import DEFAULTS
from tillproof.sources.landing import read_landed_files
from tillproof.sources.schemas import MASTER_TABLES
from tillproof.sources.tables import MissingInput
from tillproof.storage.warehouse import QUARANTINE, RAW, Warehouse

ORDER_EXPORT = "Order ID,Total\nO-1,4.50\nO-2,7\n"
REPORT_TEMPLATE = "Oak Report - {}\n\nPlan ID,Plan Name,Swipes,Date\nP1,Open,5,\n,,,\nTotal Swipes,,5,\n"


def make_sales_json(*ids: str) -> str:
    return json.dumps([{"transaction_id": value} for value in ids], indent=2)


def read_warehouse_table(spark, warehouse, name, dataset=RAW):
    return Warehouse(spark, warehouse).table(dataset, name).read()


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing zone+1"
    exports = [
        make_landed_file(1, "o_2026_02_08.csv", "Order ID\nO-0"),
        make_landed_file(2, "o_2026_02_09.csv", ORDER_EXPORT),
    ]
    write_landed_files(landing_dir, "order_files", exports)
    kiosk_files = [
        make_landed_file(1, "k_2026_02_03.json", make_sales_json("a", "b")),
        make_landed_file(2, "k_2026_02_04.json", make_sales_json("c")[:-4]),
    ]
    kiosk_files += [
        make_landed_file(3, "k 50%_2026_02_05.json", ""),
        make_landed_file(4, "k_final.json", make_sales_json("d")),
    ]
    write_landed_files(landing_dir, "kiosk_files", kiosk_files)
    single_event_json = '{"id": "e", "data": {"new": {"deep": 1.50}}}'
    write_landed_files(
        landing_dir,
        "payment_files",
        [make_landed_file(1, "p_2026_02_03.json", single_event_json)],
    )
    return landing_dir


def test_directory_input_matches_table_input(spark, folders, tmp_path):
    for name in ("order_files", "kiosk_files", "payment_files"):
        write_landed_files(tmp_path, name, read_rows(folders["awkward"], name))
    expected = expected_files.load_standard_feeds(folders["awkward"])
    assert_same_rows(loads.load_standard_feeds(spark, str(tmp_path)), expected)


def test_flat_directory_assigns_file_ids_in_date_order(spark, tmp_path):
    names = [f"k_2026_02_0{day}.json" for day in range(3, 10)]
    (tmp_path / "kiosk_files").mkdir()
    for name in names:
        (tmp_path / "kiosk_files" / name).write_bytes(
            b"\xff" if name == names[0] else b"[]"
        )
    files = collect_rows(
        read_landed_files(spark, str(tmp_path), "kiosk_files").orderBy("file_id")
    )
    assert [(file["file_name"], file["site_id"]) for file in files] == [
        (name, 0) for name in names
    ]


def test_standard_load_reports_quarantines_warns_and_is_idempotent(
    spark, landing, warehouse, caplog
):
    with caplog.at_level(logging.WARNING):
        report = collect_rows(loads.load_standard_feeds(spark, str(landing), warehouse))
    assert {
        (row["feed"], row["file_id"]): (row["status"], row["rows_loaded"])
        for row in report
    } == {
        ("orders", 1): ("superseded", 0),
        ("orders", 2): ("loaded", 2),
        ("kiosk", 1): ("loaded", 2),
        ("kiosk", 2): ("rejected", 0),
        ("kiosk", 3): ("rejected", 0),
        ("kiosk", 4): ("ignored", 0),
        ("payments", 1): ("loaded", 1),
    }
    assert "kiosk: no file for 2026-02-06 from 1 sites" in caplog.text
    assert collect_sorted_column(
        read_warehouse_table(spark, warehouse, "kiosk_files", QUARANTINE), "content"
    ) == ["", make_sales_json("c")[:-4]]
    assert collect_sorted_column(
        read_warehouse_table(spark, warehouse, "payment_events"), "payload"
    ) == ['{"new":{"deep":1.50}}']

    assert_same_rows(loads.load_standard_feeds(spark, str(landing), warehouse), report)
    write_landed_files(
        landing,
        "kiosk_files",
        [make_landed_file(5, "k_2026_02_03.json", make_sales_json("a"))],
    )
    loads.load_standard_feeds(spark, str(landing), warehouse)
    assert collect_sorted_column(
        read_warehouse_table(spark, warehouse, "kiosk_txns"), "transaction_id"
    ) == ["a", "a", "b"]
    assert collect_sorted_column(
        read_warehouse_table(spark, warehouse, "order_rows"), "order_id"
    ) == ["O-1", "O-2"]
    assert (
        sum(collect_sorted_column(loads.load_report(spark, warehouse), "rows_loaded"))
        == 6
    )


@pytest.mark.parametrize("write", [1, 2])
def test_retry_after_interrupted_append_loads_each_file_once(
    spark, landing, warehouse, stop_at_write, write
):
    stop_at_write(write)
    with pytest.raises(Stopped):
        loads.load_kiosk_files(spark, str(landing), warehouse)
    write_landed_files(
        landing,
        "kiosk_files",
        [make_landed_file(5, "k_late.json", make_sales_json("e"))],
    )
    assert collect_sorted_column(
        loads.load_kiosk_files(spark, str(landing), warehouse), "transaction_id"
    ) == ["a", "b", "d", "e"]
    assert collect_sorted_column(
        read_warehouse_table(spark, warehouse, "kiosk_files", QUARANTINE), "file_id"
    ) == [2, 3]


def test_incremental_load_of_large_landing_zone_skips_only_loaded_files(
    spark, landing, warehouse, nothing_is_small
):
    loads.load_kiosk_files(spark, str(landing), warehouse)
    write_landed_files(
        landing,
        "kiosk_files",
        [
            make_landed_file(5, "k_late.json", make_sales_json("e")),
            make_landed_file(6, "k_empty.json", ""),
        ],
    )
    for _ in range(2):
        assert collect_sorted_column(
            loads.load_kiosk_files(spark, str(landing), warehouse), "transaction_id"
        ) == list("abde")
    assert collect_sorted_column(loads.load_report(spark, warehouse), "file_id") == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_interrupted_snapshot_load_preserves_existing_table(
    spark, landing, warehouse, stop_at_write
):
    loads.load_order_snapshot(spark, str(landing), warehouse)
    write_landed_files(
        landing,
        "order_files",
        [make_landed_file(3, "o_2026_02_09.csv", "Order ID\nO-3")],
    )
    stop_at_write(1)
    with pytest.raises(Stopped):
        loads.load_order_snapshot(spark, str(landing), warehouse)
    assert collect_sorted_column(
        read_warehouse_table(spark, warehouse, "order_rows"), "order_id"
    ) == ["O-1", "O-2"]
    assert collect_sorted_column(
        loads.load_order_snapshot(spark, str(landing), warehouse), "order_id"
    ) == ["O-3"]


@pytest.mark.parametrize("job", [loads.load_standard_feeds, loads.load_order_snapshot])
def test_nothing_is_written_without_an_order_export(spark, warehouse, job):
    undated = make_landed_file(1, "o_final.csv", ORDER_EXPORT)
    dated = make_landed_file(1, "k_2026_02_03.json", "[]")
    data = create_dataframes(spark, order_files=[undated], kiosk_files=[dated])
    with pytest.raises(MissingInput, match="orders"):
        job(spark, data, warehouse)
    assert not Path(warehouse).exists()


def test_feed_layout_comes_from_the_settings(spark):
    feed = replace(
        DEFAULTS.feeds["kiosk"],
        format="csv",
        header_line=2,
        columns={"transaction_id": "Ticket"},
    )
    data = create_dataframes(
        spark,
        kiosk_files=[
            make_landed_file(1, "k.csv", "Kiosk export\nTill,Ticket\n4,T-9\n")
        ],
    )
    loaded_df = loads.load_kiosk_files(
        spark, data, settings=replace(DEFAULTS, feeds={"kiosk": feed})
    )
    assert collect_rows(loaded_df) == [
        {"file_id": 1, "record_no": 1, "transaction_id": "T-9"}
    ]


def test_hall_report_load_overwrites_table_and_records_each_file_status(
    spark, tmp_path, warehouse, caplog
):
    stale_data = create_dataframes(
        spark,
        hall_reports=[
            make_landed_file(9, "s.csv", REPORT_TEMPLATE.format("May 1, 2025"))
        ],
    )
    loads.load_hall_reports(spark, stale_data, warehouse)
    reports = [
        make_landed_file(
            1, "s_2026_02_04.csv", REPORT_TEMPLATE.format("February 05, 2026")
        ),
        make_landed_file(2, "s_2026_02_06.csv", REPORT_TEMPLATE.format("draft")),
        make_landed_file(3, "s_final.csv", REPORT_TEMPLATE.format("draft")),
        make_landed_file(
            4,
            "s_2026_02_07.csv",
            REPORT_TEMPLATE.format("February 07, 2026").replace("P1", ""),
        ),
    ]
    write_landed_files(tmp_path, "hall_reports", reports)
    with caplog.at_level(logging.WARNING):
        loads.load_hall_reports(spark, str(tmp_path), warehouse)
    assert collect_sorted_column(
        read_warehouse_table(spark, warehouse, "hall_swipes"), "report_date"
    ) == ["2026-02-05", "2026-02-06"]
    report = collect_rows(loads.load_report(spark, warehouse))
    outcomes = {row["file_id"]: (row["status"], row["rows_loaded"]) for row in report}
    assert outcomes == {
        1: ("loaded", 1),
        2: ("name_dated", 1),
        3: ("skipped", 0),
        4: ("no_lines", 0),
    }
    assert "swipes: no file for 2026-02-03" in caplog.text


def test_load_by_name_appends_each_report_once_or_overwrites_on_request(
    spark, warehouse
):
    first, second = (
        make_landed_file(day, f"s_2026_02_0{day}.csv", REPORT_TEMPLATE.format("draft"))
        for day in (3, 4)
    )

    def load_reports(*files, **options):
        loaded_df = loads.load_hall_reports_by_name(
            spark, create_dataframes(spark, hall_reports=files), warehouse, **options
        )
        return collect_sorted_column(loaded_df, "file_id")

    assert load_reports(first) == [3, 3]
    assert load_reports(first, second) == [3, 3, 4, 4]
    assert load_reports(second, replace=True) == [4, 4]
    assert load_reports(replace=True) == [4, 4]


def test_master_data_is_typed_and_stored_with_full_schema(spark, folders, warehouse):
    records = collect_rows(
        loads.load_master_files(spark, folders["awkward"], warehouse).orderBy(
            "file_name", "record_no"
        )
    )
    assert [list(record.values())[1:] for record in records] == [
        [1, "C-1", 'Oak, "North"\nWing', None, True, 40, None, None, None, None],
        [2, "C-1", "NA", None, False, None, None, None, None, None],
        [3, "C-3", " padded ", None, None, None, None, None, None, None],
        [4, "C-4", None, None, None, None, None, None, None, None],
        [
            1,
            "P1",
            "It's # open",
            Decimal("1053.50"),
            None,
            None,
            None,
            None,
            9,
            "04:00:00",
        ],
        [2, "010", "No", None, None, None, None, None, None, "04:00:00"],
        [3, "P3", "", None, None, None, None, None, None, "14:00:00"],
        [1, "M-1", "Bun", Decimal("1.01"), None, None, "None", "varies", None, None],
        [2, "M-2", "Tea", None, None, None, None, "0", None, None],
        [3, "M-3", "Gold", None, None, None, "Halal|Vegan", None, None, None],
        [4, "M-3", "Gold", Decimal("-2.00"), None, None, None, "5", None, None],
    ]
    for name, schema in MASTER_TABLES.items():
        assert (
            read_warehouse_table(spark, warehouse, name).drop("record_no").schema
            == schema
        )


def test_no_table_is_written_when_a_master_file_is_malformed(spark, warehouse):
    files = {
        "locations.csv": "location_id\nC-1",
        "meal_plans.yaml": "meal_plans: [unclosed",
    }
    data = create_dataframes(
        spark,
        master_files=[
            {"file_name": name, "content": content} for name, content in files.items()
        ],
    )
    with pytest.raises(PythonException):
        loads.load_master_files(spark, data, warehouse)
    assert not Warehouse(spark, warehouse).tables()


def test_master_table_without_input_file_is_unchanged(
    spark, folders, tmp_path, warehouse
):
    loads.load_master_files(spark, folders["awkward"], warehouse)
    (tmp_path / "master_files").mkdir()
    (tmp_path / "master_files" / "products.csv").write_text("product_id\nM-9\n")
    assert collect_sorted_column(
        loads.load_master_files(spark, str(tmp_path), warehouse), "record_id"
    ) == ["M-9"]
    assert read_warehouse_table(spark, warehouse, "locations").count() == 4


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (merges.upsert_order_snapshot, "order_history"),
        (merges.merge_payment_files, "payment_events"),
        (merges.replace_hall_days, "hall_swipes"),
    ],
)
def test_merge_recovers_from_interruption_and_is_idempotent(
    spark, folders, warehouse, stop_at_write, job, table
):
    stop_at_write(2)
    with pytest.raises(Stopped):
        job(spark, folders["awkward"], warehouse)
    original_rows = collect_rows(read_warehouse_table(spark, warehouse, table))
    expected = getattr(expected_files, job.__name__)(folders["awkward"])
    assert_same_rows(job(spark, folders["awkward"], warehouse), expected)
    merged_rows = collect_rows(read_warehouse_table(spark, warehouse, table))
    assert len(merged_rows) != len(original_rows)
    job(spark, folders["awkward"], warehouse)
    assert_same_rows(read_warehouse_table(spark, warehouse, table), merged_rows)


def test_payment_merge_keeps_existing_rows_and_inserts_first_record_per_new_id(
    spark, warehouse
):
    events = [
        {"id": "old", "data": {"n": 1}},
        {"id": "new", "data": {"n": 2}},
        {"id": "new", "data": {"n": 3}},
    ]
    history = [{"event_id": "old", "payload": "{}"}] * 2
    data = create_dataframes(
        spark,
        payment_events=history,
        payment_files=[make_landed_file(1, "p", json.dumps(events))],
    )
    merges.merge_payment_files(spark, data, warehouse)
    assert collect_sorted_column(
        read_warehouse_table(spark, warehouse, "payment_events"), "payload"
    ) == ['{"n":2}', "{}", "{}"]


def test_merged_files_are_not_reloaded(spark, warehouse):
    data = create_dataframes(
        spark,
        payment_events=[],
        payment_files=[
            make_landed_file(1, "p", '[{"id": "e"}]'),
            make_landed_file(2, "q", "["),
        ],
    )
    merges.merge_payment_files(spark, data, warehouse)
    assert collect_sorted_column(
        loads.load_payment_files(spark, data, warehouse), "event_id"
    ) == ["e"]
    assert collect_sorted_column(loads.load_report(spark, warehouse), "status") == [
        "loaded",
        "rejected",
    ]


def test_loaded_file_is_reported_as_ignored_once_outside_load_window(spark, warehouse):
    exports = [make_landed_file(1, "o_2026_02_08.csv", ORDER_EXPORT)]
    kiosk_files = [make_landed_file(1, "k_2026_02_02.json", make_sales_json("a"))]
    data = create_dataframes(spark, order_files=exports, kiosk_files=kiosk_files)
    for today, outcome in (
        (date(2026, 2, 9), ("loaded", 1)),
        (date(2026, 2, 10), ("ignored", 0)),
    ):
        report = collect_rows(
            loads.load_standard_feeds(
                spark, data, warehouse, replace(DEFAULTS, today=today)
            )
        )
        assert [
            (row["status"], row["rows_loaded"])
            for row in report
            if row["feed"] == "kiosk"
        ] == [outcome]


def test_large_json_values_and_duplicate_keys_do_not_drop_records(spark):
    large_json = json.dumps(
        [{"transaction_id": "a", "note": "x" * 21_000_000}, {"transaction_id": "b"}]
    )
    duplicate_key_json = (
        '[{"transaction_id": "c", "note": 1, "note": 2}, {"transaction_id": "d"}]'
    )
    data = create_dataframes(
        spark,
        kiosk_files=[
            make_landed_file(1, "k", large_json),
            make_landed_file(2, "k", duplicate_key_json),
            make_landed_file(3, "k", duplicate_key_json[:-1]),
        ],
    )
    assert collect_sorted_column(
        loads.load_kiosk_files(spark, data), "transaction_id"
    ) == list("abcd")


def test_reads_hidden_and_empty_files_with_their_mtime_and_skips_markers(
    spark, tmp_path
):
    contents = {
        "_k.json": make_sales_json("a"),
        ".k.json": make_sales_json("b"),
        "empty.json": "",
        "_SUCCESS": "",
        ".gone.json.crc": "x",
    }
    write_landed_files(
        tmp_path,
        "kiosk_files",
        [
            make_landed_file(file_id, *file)
            for file_id, file in enumerate(contents.items())
        ],
    )
    (tmp_path / "kiosk_files" / "_top.json").write_text(make_sales_json("c"))
    for file in (tmp_path / "kiosk_files").rglob("*.json"):
        os.utime(file, (86_400, 86_400))
    files = collect_rows(read_landed_files(spark, str(tmp_path), "kiosk_files"))
    assert sorted(file["file_name"] for file in files) == [
        ".k.json",
        "_k.json",
        "_top.json",
        "empty.json",
    ]
    assert {file["arrived_at"] for file in files} == {datetime(1970, 1, 2)}
    assert collect_sorted_column(
        loads.load_kiosk_files(spark, str(tmp_path)), "transaction_id"
    ) == list("abc")
