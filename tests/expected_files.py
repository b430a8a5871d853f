"""Expected output of the jobs that read landed files, computed per file with standard-library parsers."""

from __future__ import annotations

from collections import Counter
from contextlib import suppress
from datetime import date, datetime
from itertools import pairwise
from pathlib import PurePath

from tests import by_hand
from tests.by_hand import (
    ORDER_COLUMNS,
    JsonNumber,
    at,
    parse_csv_table,
    file_day,
    group_by,
    parse_json_records,
    scalar,
)
from tests.support import read_rows
from tillproof.sources.schemas import TABLES
from tillproof.settings import DEFAULTS

FILE_TABLES = {
    "orders": "order_files",
    "kiosk": "kiosk_files",
    "payments": "payment_files",
    "swipes": "hall_reports",
}


def _iter_numbered_records(data: str, name: str):
    for file in sorted(read_rows(data, name), key=lambda file: file["file_id"]):
        for record_no, record in enumerate(
            parse_json_records(file["content"]) or [], start=1
        ):
            yield {"file_id": file["file_id"], "record_no": record_no}, record


def load_order_snapshot(data):
    for file in by_hand.get_latest_file_per_site(read_rows(data, "order_files")):
        for record_no, record in enumerate(by_hand.parse_order_records(file), start=1):
            yield {
                "site_id": file["site_id"],
                "file_id": file["file_id"],
                "record_no": record_no,
                **record,
            }


def load_kiosk_files(data):
    keys = [
        "transaction_id",
        "timestamp",
        "kiosk_id",
        "venue_name",
        "total",
        "payment_method",
        "customer_id",
    ]
    for lineage, record in _iter_numbered_records(data, "kiosk_files"):
        yield lineage | {
            key.replace("timestamp", "txn_time"): scalar(record.get(key))
            for key in keys
        }


def load_payment_files(data):
    """Yield payment records with the payload parsed, since its whitespace and key order are unspecified."""
    for lineage, record in _iter_numbered_records(data, "payment_files"):
        yield lineage | {
            "event_id": scalar(record.get("id")),
            "event_type": scalar(record.get("type")),
            "created": by_hand.parse_json_integer(record.get("created")),
            "payload": record.get("data"),
            "order_id": scalar(at(record, "data", "object", "metadata", "order_id")),
            "amount_cents": by_hand.whole_number(
                scalar(at(record, "data", "object", "amount"))
            ),
        }


def load_standard_feeds(data):
    for feed in ("orders", "kiosk", "payments"):
        files = read_rows(data, FILE_TABLES[feed])
        files_in_window = [
            file
            for file in files
            if date(2026, 2, 3) <= (file_day(file) or date.min) <= date(2026, 2, 9)
        ]
        selected_files = (
            by_hand.get_latest_file_per_site(files_in_window)
            if feed == "orders"
            else files_in_window
        )
        for file in files:
            records = (
                by_hand.parse_order_records(file)
                if feed == "orders"
                else parse_json_records(file["content"])
            )
            if file not in selected_files:
                status = "superseded" if file in files_in_window else "ignored"
            else:
                status = (
                    "loaded" if file["content"] and records is not None else "rejected"
                )
            rows_loaded = len(records) if status == "loaded" else 0
            file_info = {
                "feed": feed,
                "file_id": file["file_id"],
                "file_name": file["file_name"],
            }
            yield file_info | {"status": status, "rows_loaded": rows_loaded}


def _parse_plan_line(record: dict) -> dict:
    return {
        "plan_id": record.get("Plan ID"),
        "plan_name": record.get("Plan Name"),
        "swipes": record.get("Swipes"),
    }


def load_hall_reports(data):
    for file in read_rows(data, "hall_reports"):
        report_date = file_day(file)
        with suppress(IndexError, ValueError):
            title = by_hand.split_lines(file["content"])[0].strip().strip('"')
            report_date = datetime.strptime(title.split(" - ")[1], "%B %d, %Y").date()
        for record_no, record in enumerate(
            parse_csv_table(file["content"], skip=2, marks=False)[1], start=1
        ):
            if (
                report_date
                and record.get("Plan ID", "").strip()
                and "Total" not in record["Plan ID"]
            ):
                lineage = {
                    "file_id": file["file_id"],
                    "site_id": file["site_id"],
                    "record_no": record_no,
                }
                yield lineage | _parse_plan_line(record) | {"report_date": report_date}


def load_hall_reports_by_name(data):
    for file in read_rows(data, "hall_reports"):
        header, records = parse_csv_table(file["content"], skip=2)
        numbered = enumerate(records if "Plan ID" in header else [], start=1)
        detail_records = {
            index: record
            for index, record in numbered
            if "total" not in record.get("Plan ID", "").lower()
        }
        has_dates = any("Date" in record for record in detail_records.values())
        file_name_date = "-".join(PurePath(file["file_name"]).stem.split("_")[-3:])
        for record_no, record in detail_records.items():
            date_field = {
                "report_date": record.get("Date") if has_dates else file_name_date
            }
            yield {
                "file_id": file["file_id"],
                "record_no": record_no,
            } | _parse_plan_line(record) | date_field


def upsert_order_snapshot(data):
    existing = by_hand.latest_orders(read_rows(data, "order_rows"))
    incoming = sorted(
        load_order_snapshot(data), key=lambda row: (row["file_id"], row["record_no"])
    )
    incoming = {row["order_id"]: row for row in incoming if row["order_id"] is not None}
    for order_id, row in (existing | incoming).items():
        action = (
            "kept"
            if order_id not in incoming
            else "replaced" if order_id in existing else "inserted"
        )
        yield {name: row[name] for name in ORDER_COLUMNS} | {"action": action}


def merge_payment_files(data):
    existing_ids = {row["event_id"] for row in read_rows(data, "payment_events")}
    for event_id, records in group_by(
        load_payment_files(data), lambda row: row["event_id"]
    ).items():
        if event_id:
            first = {
                name: records[0][name]
                for name in ("event_id", "file_id", "event_type", "created")
            }
            yield first | {
                "deliveries": len(records),
                "action": "known" if event_id in existing_ids else "inserted",
            }


def _filter_plan_lines(records: list[dict]) -> list[dict]:
    return [
        line
        for line in records
        if line.get("Plan ID", "").strip(" ") and "total" not in line["Plan ID"].lower()
    ]


def replace_hall_days(data):
    stored_rows = read_rows(data, "hall_swipes")
    existing = group_by(
        stored_rows,
        lambda row: (row["site_id"], by_hand.day(row["report_date"], "%Y-%m-%d")),
    )
    partitions = {
        key: (None, [row["swipes"] for row in rows]) for key, rows in existing.items()
    }
    for file in sorted(
        read_rows(data, "hall_reports"), key=lambda file: file["file_id"]
    ):
        lines = _filter_plan_lines(
            parse_csv_table(file["content"], skip=2, marks=False)[1]
        )
        if lines and file_day(file):
            partitions[file["site_id"], file_day(file)] = file["file_id"], [
                line.get("Swipes") for line in lines
            ]
    for (site_id, swipe_day), (file_id, swipes) in partitions.items():
        counts = [
            count for count in map(by_hand.whole_number, swipes) if count is not None
        ]
        yield {
            "site_id": site_id,
            "swipe_day": swipe_day,
            "action": (
                "kept"
                if file_id is None
                else "replaced" if (site_id, swipe_day) in existing else "added"
            ),
            "file_id": file_id,
            "records": len(swipes),
            "total_swipes": sum(counts) if counts else None,
        }


def hall_report_total_check(data):
    for file in read_rows(data, "hall_reports"):
        header, records = parse_csv_table(file["content"], skip=2, marks=False)
        records = records if {"Plan ID", "Swipes"} <= set(header) else []
        counts = [
            by_hand.whole_number(line.get("Swipes"))
            for line in _filter_plan_lines(records)
        ]
        totals = [
            line.get("Swipes")
            for line in records
            if "total" in line.get("Plan ID", "").lower()
        ]
        stated_total = by_hand.whole_number(totals[-1]) if totals else None
        line_sum = sum(filter(None, counts))
        yield {
            "file_id": file["file_id"],
            "plan_lines": len(counts),
            "line_sum": line_sum,
            "unreadable_lines": counts.count(None),
            "stated_total": stated_total,
            "status": (
                "no_total"
                if stated_total is None
                else "balanced" if stated_total == line_sum else "differs"
            ),
        }


def order_snapshot_changes(data):
    snapshots = {}
    for file in sorted(
        read_rows(data, "order_files"), key=lambda file: file["file_id"]
    ):
        header, records = parse_csv_table(file["content"])
        if file_day(file) and {"Order ID", "Total"} <= set(header):
            totals = {
                record["Order ID"]: record.get("Total")
                for record in records
                if "Order ID" in record
            }
            snapshots[file["site_id"], file_day(file)] = totals
    for old_key, new_key in pairwise(sorted(snapshots)):
        old_totals = snapshots[old_key]
        new_totals = snapshots[new_key]
        for order_id in (old_totals | new_totals) if old_key[0] == new_key[0] else ():
            change = (
                "added"
                if order_id not in old_totals
                else "removed" if order_id not in new_totals else "restated"
            )
            if change != "restated" or old_totals[order_id] != new_totals[order_id]:
                yield {
                    "site_id": new_key[0],
                    "file_day": new_key[1],
                    "order_id": order_id,
                    "change_type": change,
                    "previous_day": old_key[1],
                    "old_total": old_totals.get(order_id),
                    "new_total": new_totals.get(order_id),
                }


def landed_schema_drift(data):
    drift_entries = []
    for feed in DEFAULTS.feeds.values():
        expected = set(feed.columns.values())
        for file in read_rows(data, feed.files):
            if feed.format == "csv":
                actual = set(
                    parse_csv_table(file["content"], skip=feed.header_line - 1)[0]
                )
            else:
                actual = {
                    key
                    for record in parse_json_records(file["content"]) or []
                    for key in record
                }
            schema_diff = {"unexpected": actual - expected, "absent": expected - actual}
            for drift, fields in (
                schema_diff
                if actual & expected
                else {"unrecognized": [None] if actual else []}
            ).items():
                drift_entries += [((feed.name, drift, field), file) for field in fields]
    for (feed, drift, field), entries in group_by(
        drift_entries, lambda entry: entry[0]
    ).items():
        file_dates = [file_day(file) for _, file in entries if file_day(file)]
        yield {
            "feed": feed,
            "drift": drift,
            "field": field,
            "files": len(entries),
            "sites": len({file["site_id"] for _, file in entries}),
            "first_day": min(file_dates, default=None),
            "last_day": max(file_dates, default=None),
        }


def validate_order_files(data):
    for file in read_rows(data, "order_files"):
        header, records = parse_csv_table(file["content"])
        ids = {record["Order ID"] for record in records if "Order ID" in record}
        is_unique = "Order ID" in header and len(ids) == len(records)
        yield {
            "file_id": file["file_id"],
            "row_count": len(records),
            "column_count": len(header),
            "has_order_id": "Order ID" in header,
            "has_total": "Total" in header,
            "distinct_ids": len(ids),
            "ids_unique": is_unique,
            "unreadable_dates": sum(
                not by_hand.order_day(record.get("Order Date")) for record in records
            ),
            "passed": bool(records) and is_unique and "Total" in header,
        }


def _iter_json_arrays(data: str, name: str):
    for file in read_rows(data, name):
        document = by_hand.parse_json(file["content"])
        is_list = isinstance(document, list)
        elements = (
            [element if isinstance(element, dict) else {} for element in document]
            if is_list
            else []
        )
        yield {"file_id": file["file_id"], "is_list": is_list}, elements, (
            elements or [{}]
        )[0]


def validate_kiosk_files(data):
    def is_utc(element: dict) -> bool:
        return isinstance(element.get("timestamp"), str) and element[
            "timestamp"
        ].endswith("Z")

    for file_info, elements, first in _iter_json_arrays(data, "kiosk_files"):
        checks = {
            "first_has_id": "transaction_id" in first,
            "first_has_time": "timestamp" in first,
            "first_is_utc": is_utc(first),
        }
        empty_venues = sum(
            element.get("venue_name") in (None, "") for element in elements
        )
        yield file_info | {
            "records": len(elements),
            **checks,
            "passed": all(checks.values()),
            "no_id_records": sum(
                element.get("transaction_id") in (None, "") for element in elements
            ),
            "not_utc_records": sum(not is_utc(element) for element in elements),
            "empty_venues": empty_venues,
            "empty_venue_pct": 100 * empty_venues / len(elements) if elements else None,
        }


def validate_payment_files(data):
    def is_in_cents(element: dict) -> bool:
        amount = at(element, "data", "object", "amount")
        return isinstance(amount, JsonNumber) and float(amount.text) > 100

    for file_info, elements, first in _iter_json_arrays(data, "payment_files"):
        checks = {
            "first_has_id": "id" in first,
            "first_has_type": "type" in first,
            "first_in_cents": is_in_cents(first),
        }
        type_counts = Counter(
            "unknown" if element.get("type") is None else scalar(element["type"])
            for element in elements
        )
        yield file_info | {
            "events": len(elements),
            **checks,
            "passed": all(checks.values()),
            "not_in_cents": sum(not is_in_cents(element) for element in elements),
            "type_counts": [
                f"{name}={count}" for name, count in sorted(type_counts.items())
            ],
        }


def landed_file_checks(data):
    def validate_hall_report(file: dict) -> dict:
        lines = by_hand.split_lines(file["content"])
        return {
            "has_content": len(lines) > 0,
            "title_ok": "Report" in "".join(lines[:1]),
            "header_ok": "Plan ID" in "".join(lines[2:3]),
            "has_data_rows": len(lines) > 5,
        }

    def extract_checks(rows, count_column: str, non_empty_check: str) -> list[dict]:
        return [
            {non_empty_check: row[count_column] > 0}
            | {
                key: value
                for key, value in row.items()
                if type(value) is bool and key != "passed"
            }
            for row in rows
        ]

    checks = {
        "orders": extract_checks(validate_order_files(data), "row_count", "has_rows"),
        "kiosk": extract_checks(validate_kiosk_files(data), "records", "has_records"),
        "payments": extract_checks(
            validate_payment_files(data), "events", "has_records"
        ),
        "swipes": map(validate_hall_report, read_rows(data, "hall_reports")),
    }
    for feed, table in FILE_TABLES.items():
        for file, results in zip(read_rows(data, table), checks[feed]):
            file_info = {"feed": feed} | {
                name: file[name] for name in ("site_id", "file_id", "file_name")
            }
            yield from (
                file_info | {"check": check, "passed": passed}
                for check, passed in results.items()
            )


def _summarize_checks(checks: list[dict]) -> dict:
    checks_per_file = group_by(
        checks, lambda check: (check["feed"], check["file_id"])
    ).values()
    failed_count = sum(
        not all(check["passed"] for check in file_checks)
        for file_checks in checks_per_file
    )
    return {
        "files": len(checks_per_file),
        "failed_files": failed_count,
        "passed": failed_count == 0,
    }


def validate_all_feeds(data):
    for site_id, site_checks in group_by(
        landed_file_checks(data), lambda check: check["site_id"]
    ).items():
        for feed, feed_checks in group_by(
            site_checks, lambda check: check["feed"]
        ).items():
            yield {
                "site_id": site_id,
                "feed": feed,
                **_summarize_checks(feed_checks),
                "site_passed": _summarize_checks(site_checks)["passed"],
            }


def landed_feed_verdicts(data):
    checks = list(landed_file_checks(data))
    for feed, feed_checks in (
        group_by(checks, lambda check: check["feed"]) | {"all": checks}
    ).items():
        yield {"feed": feed, **_summarize_checks(feed_checks)}


def daily_load_and_test(data):
    feeds = {
        "orders": ("order_rows", "order_id", load_order_snapshot),
        "kiosk": ("kiosk_txns", "transaction_id", load_kiosk_files),
        "payments": ("payment_events", "event_id", load_payment_files),
    }
    for feed, (table, key_column, loader) in feeds.items():
        existing_rows, loaded_rows = read_rows(data, table), list(loader(data))
        id_counts = Counter(
            row[key_column]
            for row in (
                loaded_rows if feed == "orders" else existing_rows + loaded_rows
            )
        )
        duplicate_id_count = sum(
            count > 1 for value, count in id_counts.items() if value is not None
        )
        yield {
            "feed": feed,
            "rows_before": len(existing_rows),
            "rows_loaded": len(loaded_rows),
            "rows_after": id_counts.total(),
            "null_ids": id_counts[None],
            "repeated_ids": duplicate_id_count,
            "passed": id_counts[None] == duplicate_id_count == 0,
        }


def publish_warehouse(data):
    ids_before = {
        f"raw.{name}": [row[schema.names[0]] for row in read_rows(data, name)]
        for name, schema in TABLES.items()
    }
    appended_ids = [row["transaction_id"] for row in load_kiosk_files(data)]
    ids_after = ids_before | {
        "raw.kiosk_txns": ids_before["raw.kiosk_txns"] + appended_ids
    }
    views = {
        "staging.keyed_orders": "raw.order_rows",
        "staging.keyed_kiosk": "raw.kiosk_txns",
    }
    for ids in (ids_before, ids_after):
        ids["staging.base_orders"] = ids["raw.order_rows"]
        ids |= {
            view: [value for value in ids[table] if value is not None]
            for view, table in views.items()
        }
    for name, ids in ids_after.items():
        yield {
            "object_name": name,
            "kind": "view" if name in views else "table",
            "rows_before": len(ids_before[name]),
            "rows_after": len(ids),
            "distinct_ids": len(set(ids) - {None}),
            "streamed_rows": len(ids) if name == "raw.kiosk_txns" else None,
        }


def stream_kiosk_landing(data):
    for transaction_id, (first, *_) in group_by(
        load_kiosk_files(data), lambda row: row["transaction_id"]
    ).items():
        if transaction_id:
            yield {
                "transaction_id": transaction_id,
                "file_id": first["file_id"],
                "sold_at": by_hand.instant(first["txn_time"]),
                "kiosk_id": first["kiosk_id"],
                "amount": by_hand.money(first["total"]),
            }
