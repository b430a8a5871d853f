"""Pure-Python reference parsers for raw text, used by tests to compute expected job output."""

from __future__ import annotations

import csv
import io
import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

from tillproof.functions.text import NA_VALUES

ORDER_COLUMNS = {
    "order_id": "Order ID",
    "order_date": "Order Date",
    "venue": "Venue",
    "total": "Total",
    "customer_id": "Customer ID",
    "meal_plan_id": "Meal Plan ID",
}
INVALID_JSON = object()


class JsonNumber:
    def __init__(self, text: str) -> None:
        self.text = text

    def __eq__(self, other) -> bool:
        return isinstance(other, JsonNumber) and self.text == other.text


def group_by(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def number(text: str | None) -> Decimal | None:
    if text is None or not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip(" "), re.ASCII
    ):
        return None
    return Decimal(text) if abs(float(text)) < 10**12 else None


def whole_number(text: str | None) -> int | None:
    return (
        int(text) if number(text) is not None and not set(text) & set(".eE") else None
    )


def money(text: str | None) -> Decimal | None:
    value = number(text)
    return None if value is None else value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def clean_order_total(text: str | None) -> str | None:
    return text and text.replace("$", "").replace(",", "")


def day(text: str | None, *formats: str) -> date | None:
    for date_format in formats:
        try:
            if len(text or "") == 10 and text.isascii() and " " not in text:
                return datetime.strptime(text, date_format).date()
        except ValueError:
            continue
    return None


def order_day(text: str | None) -> date | None:
    return day(text, "%m/%d/%Y", "%m-%d-%Y", "%Y-%m-%d")


def file_day(file: dict) -> date | None:
    return day(file["file_name"].rpartition(".")[0][-10:], "%Y_%m_%d")


def instant(text: str | None) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\d[T ](?!24)\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?"
    try:
        timestamp = datetime.fromisoformat(re.fullmatch(pattern, text, re.ASCII)[0])
    except (TypeError, ValueError):
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def venue_key(name: str) -> str:
    return name.replace("@", "").replace(" ", "").replace("é", "e").lower()


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


def split_lines(content: str | None) -> list[str]:
    return io.StringIO(content or "", newline="\n").readlines()


def parse_csv_table(
    content: str | None, skip: int = 0, marks: bool = True
) -> tuple[list[str], list[dict]]:
    """Return the header and the records keyed by column name, omitting NA values if ``marks`` is true."""
    rows = list(csv.reader(split_lines((content or "").removeprefix("﻿"))[skip:]))
    header, *records = (rows if skip else [row for row in rows if row]) or [[]]
    na_values = NA_VALUES if marks else ()
    return header, [
        {name: value for name, value in zip(header, row) if value not in na_values}
        for row in records
        if row
    ]


def parse_json(content: str | None):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(
            content,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return INVALID_JSON


def parse_json_records(content: str | None) -> list[dict] | None:
    document = parse_json(content)
    records = document if isinstance(document, list) else [document]
    return records if all(isinstance(record, dict) for record in records) else None


def at(value, *keys: str):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def scalar(value) -> str | None:
    if isinstance(value, bool):
        return str(value).lower()
    return (
        value.text
        if isinstance(value, JsonNumber)
        else value if isinstance(value, str) else None
    )


def parse_json_integer(value) -> int | None:
    return (
        int(value.text)
        if isinstance(value, JsonNumber) and re.fullmatch(r"-?\d+", value.text)
        else None
    )


def get_latest_file_per_site(files: Iterable[dict]) -> list[dict]:
    files_by_site = group_by(filter(file_day, files), lambda file: file["site_id"])
    return [
        max(site_files, key=lambda file: (file_day(file), file["file_id"]))
        for site_files in files_by_site.values()
    ]


def parse_order_records(file: dict) -> list[dict]:
    _, records = parse_csv_table(file["content"])
    return [
        {name: record.get(header) for name, header in ORDER_COLUMNS.items()}
        for record in records
    ]


def latest_orders(rows: Iterable[dict]) -> dict[str, dict]:
    def recency_key(row: dict) -> tuple:
        return row["loaded_at"], [
            (row[name] is not None, row[name] or "") for name in ORDER_COLUMNS
        ]

    orders_by_id = group_by(
        (row for row in rows if row["order_id"]), lambda row: row["order_id"]
    )
    return {
        order_id: max(versions, key=recency_key)
        for order_id, versions in orders_by_id.items()
    }
