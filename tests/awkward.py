"""Small edge-case tables with nulls, duplicates, ties, skewed keys and boundary values.

All data here, including the deliberately corrupted text, is synthetic.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import cache

BLANK_VALUES = [None, "", " "]
LOAD_TIMES = [
    datetime(2026, 2, 3, 11),
    datetime(2026, 2, 4, 11),
    datetime(2026, 2, 7, 23, 59, 59),
]

NUMERIC_STRINGS = [
    *(
        "4.50",
        "7",
        "12.25",
        "9.99",
        "15.",
        ".5",
        "+3",
        " 8.10 ",
        "0",
        "-0.00",
        "-2.005",
        "1.005",
        "2.675",
    ),
    *(
        "1000",
        "1000.004",
        "1000.01",
        "-0.004",
        "1e2",
        "25E-1",
        "999999999.99",
        "1e12",
        "1e400",
    ),
    *(
        "12d",
        "5f",
        "NaN",
        "Infinity",
        "0x10",
        "1 2",
        "٣",
        "4.5\n",
        "\t4",
        "--1",
        ".",
        "$4.50",
        "1,204",
        *BLANK_VALUES,
    ),
]
ORDER_DATES = [
    *(
        "02/03/2026",
        "02-04-2026",
        "2026-02-05",
        "2026-02-10",
        "02/11/2026",
        "2025-08-25",
        "08-24-2025",
    ),
    *(
        "01/01/2020",
        "2019-12-31",
        "12/31/2025",
        "01/01/2026",
        "2026-01-27",
        "02/29/2024",
        "1500-01-01",
    ),
    *(
        "02/29/2026",
        "13/01/2026",
        "2/3/2026",
        "02/03-2026",
        "2026/02/03",
        "2026-2-3",
        " 2026-02-03",
    ),
    *("2026-02-03 10:00", "2026-02-03\n", "0000-01-01", "TBD", *BLANK_VALUES),
]
KIOSK_TIMES = [
    *(
        "2026-02-05T11:59:59Z",
        "2026-02-05T12:00:00Z",
        "2025-10-30T10:59:59.999999Z",
        "2025-10-30T04:00:00-07:00",
    ),
    *(
        "2025-11-02T08:30:00Z",
        "2025-11-02T09:30:00Z",
        "2026-03-08T10:00:00Z",
        "2026-02-03 23:30:00",
    ),
    *(
        "2026-02-04T23:30:00",
        "2026-02-05T23:30:00.5",
        "2026-02-10T01:00:00+05:30",
        "2026-02-09T23:59:59-00:30",
    ),
    *(
        "2025-08-25T00:00:00Z",
        "2025-08-24T23:59:59Z",
        "1970-01-01T00:00:00Z",
        "1969-12-31T23:59:59.5Z",
    ),
    *(
        "2036-07-01T07:00:00Z",
        "2026-02-30T10:00:00Z",
        "2026-02-03T24:00:00Z",
        "2026-02-03T10:00:60Z",
    ),
    *(
        "2026-02-03T10:00Z",
        "2026-02-03T10:00:00z",
        "2026-02-03T10:00:00.1234567Z",
        "2026-02-03T10:00:00+0100",
    ),
    *("2026-02-03", "1762000000", *BLANK_VALUES),
]
VENUES = [
    *(
        "Café Mirren @ Oak Hall",
        "Cafe Mirren@Oak Hall",
        "CAFÉ MIRREN @ OAK HALL",
        "Café Mirren @ Oak Hall",
    ),
    *("Cafe Miren @ Oak Hall", "Cafe Mien @ Oak Hall", "Cafe Mien @ Oak Hal"),
    *("Cafe Mien @ Oak Ha", "afe Mien @ Oak Ha"),
    *(
        "Twin Grill",
        "Twin Gril",
        "Twin Grill",
        "Ladle 😀 Corner",
        "Ladle 😁 Corner",
        "Ladle Corner",
        "Ta",
        "@",
    ),
    *(
        "C-1",
        "c-2",
        "C-9",
        "abcdefghi",
        "abcdefghij",
        "abcdefghijk",
        "long " * 500,
        "long " * 499 + "lung",
        *BLANK_VALUES,
    ),
]
PLAN_IDS = ["P1", "P2", "P3", "P4", " P1", "P1 ", "p1", "STAFF", *BLANK_VALUES]
EVENT_TYPES = [
    *(
        "payment_intent.created",
        "payment_intent.payment_failed",
        "charge.succeeded",
        "charge.refunded",
    ),
    *["payment_intent.succeeded"] * 4,
    *("Payment_Intent.Succeeded", "é=1", "", None),
]
JSON_AMOUNTS = [
    *(
        "450",
        "700",
        "1225",
        "100",
        "101",
        '"450"',
        '" 7 "',
        "-700",
        "12.5",
        "12.0",
        '"n/a"',
        '""',
        "null",
        "true",
    ),
    *("[450]", '{"value":9}', "1000000000000"),
]


@cache
def tables() -> dict[str, list[dict]]:
    pick = random.Random(7).choice
    return {
        "order_rows": _with_duplicates([_make_order(pick) for _ in range(600)]),
        "kiosk_txns": _with_duplicates([_make_kiosk_sale(pick) for _ in range(600)]),
        "payment_events": _with_duplicates(
            [_make_payment_event(pick) for _ in range(600)]
        ),
        "hall_swipes": _with_duplicates([_make_swipe_line(pick) for _ in range(500)]),
        "locations": _make_locations(),
        "products": _with_duplicates([_make_product(pick) for _ in range(40)]),
        "meal_plans": _make_meal_plans(),
        "order_files": _make_landed_files(
            pick, "orders", "csv", _make_order_exports(pick)
        ),
        "kiosk_files": _make_landed_files(
            pick, "kiosk", "json", _make_json_files(pick, _make_kiosk_record)
        ),
        "payment_files": _make_landed_files(
            pick, "payments", "json", _make_json_files(pick, _make_payment_record)
        ),
        "hall_reports": _make_landed_files(
            pick, "swipes", "csv", _make_hall_reports(pick)
        ),
        "master_files": _make_master_files(),
    }


def _with_duplicates(rows: list[dict]) -> list[dict]:
    return rows + rows[::9]


def _random_id(pick, prefix: str, num_ids: int = 300) -> str | None:
    """Return a random id, skewed so that about a third of all rows share one hot key."""
    return pick(
        [f"{prefix}-hot"] * 5
        + [f"{prefix}-{pick(range(num_ids))}"] * 9
        + [pick(BLANK_VALUES)]
    )


def _make_order(pick) -> dict:
    return {
        "order_id": _random_id(pick, "O"),
        "order_date": pick([pick(ORDER_DATES), pick(ORDER_DATES[:12])]),
        "venue": pick([pick(VENUES), VENUES[0], "Twin Grill"]),
        "total": pick([pick(NUMERIC_STRINGS), "$4.50", "7", "12.25", "-$1,000.5"]),
        "customer_id": pick(["A", "A", "B", "NA", *BLANK_VALUES]),
        "meal_plan_id": pick(PLAN_IDS),
        "loaded_at": pick(LOAD_TIMES),
    }


def _make_kiosk_sale(pick) -> dict:
    return {
        "transaction_id": _random_id(pick, "T"),
        "txn_time": pick(KIOSK_TIMES),
        "kiosk_id": pick(
            ["K-1", "K-1", "K-1", "K-2", "K-3", "k-1", "41", *BLANK_VALUES]
        ),
        "venue_name": pick(["Lobby", "lobby", "x" * 3000, *BLANK_VALUES]),
        "total": pick([pick(NUMERIC_STRINGS), pick(NUMERIC_STRINGS[:8])]),
        "payment_method": pick([None, None, "", "tap"]),
        "loaded_at": pick(LOAD_TIMES),
    }


def _json_object(**members: str | None) -> str:
    return (
        "{"
        + ", ".join(
            f'"{key}": {value}' for key, value in members.items() if value is not None
        )
        + "}"
    )


def _make_payload(pick) -> str:
    order_id = pick(
        [json.dumps(_random_id(pick, "O", 400))] * 8
        + ["40417", "false", '{"ref":1}', '"{ref"', None]
    )
    metadata = _json_object(
        order_id=order_id,
        location_id=pick(['"C-1"', '"c-1"', '""', "[]", None]),
        customer_id=pick(['"A"', '"\\u00e9\\"1.50"', "7", None]),
    )
    extra = pick(
        [None] * 4 + ['{"a.b": 1, "a": {"b": 2, "c": {"": {"d": [{"e": 1}]}}}}', "{}"]
    )
    payment_json = _json_object(
        amount=pick([*JSON_AMOUNTS, None]),
        metadata=pick([metadata] * 9 + [None]),
        extra=extra,
    )
    return _json_object(object=payment_json)


def _make_payment_event(pick) -> dict:
    payload = _make_payload(pick)
    malformed = [
        payload[:-1],
        payload + "}",
        payload + " x",
        f"[{payload}]",
        payload.replace('"', "'"),
        "{}",
        "7",
        "null",
        *BLANK_VALUES,
    ]
    load_epoch = int((pick(LOAD_TIMES) - datetime(1970, 1, 1)).total_seconds())
    boundary_epoch = load_epoch + pick(
        [0, 24 * 3600, 24 * 3600 + 1, -72 * 3600, -72 * 3600 - 1]
    )
    return {
        "event_id": _random_id(pick, "E"),
        "event_type": pick(EVENT_TYPES),
        "created": pick(
            [boundary_epoch] * 6
            + [0, -1, 253402300799, 253402300800, load_epoch * 1000, None]
        ),
        "payload": pick([payload] * 6 + [pick(malformed)]),
    }


def _make_swipe_line(pick) -> dict:
    report_date = (
        date(2026, 2, 11) - timedelta(days=pick([0, 2, 3, 4, 7, 8, 15, 170, 171]))
    ).isoformat()
    return {
        "plan_id": pick([*PLAN_IDS, "P2", "P2", "total swipes", "Subtotal"]),
        "plan_name": pick(["Open", "Nine", *BLANK_VALUES]),
        "swipes": pick(
            [
                "5",
                "10",
                "37",
                "+2",
                " 8 ",
                "-5",
                "0012",
                "12.0",
                "1,204",
                "1e2",
                "1000000000000",
                *BLANK_VALUES,
            ]
        ),
        "report_date": pick(
            [report_date] * 6
            + ["02/03/2026", "2026-02-30", "2026-02-05x", *BLANK_VALUES]
        ),
        "site_id": pick([1, 1, 1, 2, 3, pick(range(4, 30))]),
        "loaded_at": pick(LOAD_TIMES),
    }


def _make_locations() -> list[dict]:
    rows = [
        ("C-1", "Café Mirren @ Oak Hall", "Counter", False),
        ("C-3", "Twin Grill", "Counter", True),
        ("C-2", "Twin Grill", "Counter", False),
        ("C-4", "Tea", "counter", None),
        ("C-5", "Ladle 😀 Corner", None, False),
        ("K-1", "Lobby", "Kiosk", True),
        ("K-2", None, "Kiosk", False),
        ("K-3", "", None, None),
    ]
    return [
        {
            "location_id": location_id,
            "location_name": name,
            "category": category,
            "building": category and "Oak Hall",
            "profit_center": 100 + index,
            "accepts_meal_plan": accepts_meal_plan,
            "accepts_dining_points": True,
            "accepts_convenience_points": False,
            "accepts_cash": [True, False, None][index % 3],
            "accepts_credit": True,
        }
        for index, (location_id, name, category, accepts_meal_plan) in enumerate(rows)
    ]


def _make_product(pick) -> dict:
    delimited_values = [
        "Milk",
        "Milk|Eggs",
        " Milk | milk||Milk",
        "|",
        "None",
        *BLANK_VALUES,
    ]
    return {
        "product_id": f"M-{pick(range(30))}",
        "product_name": pick(["Bun", *BLANK_VALUES]),
        "location_type": pick(["Grill", "grill", None]),
        "base_price": pick([Decimal("1.50"), Decimal("0.00"), Decimal("-0.01"), None]),
        "dietary_tags": pick(delimited_values),
        "allergens": pick(delimited_values),
        "calories": pick(["100", " 0 ", "-5", "12.0", "varies", *BLANK_VALUES]),
    }


def _make_meal_plans() -> list[dict]:
    return [
        {
            "plan_id": "P1",
            "plan_name": "Open",
            "plan_type": "unlimited",
            "meals_per_week": 1,
        },
        {
            "plan_id": "P2",
            "plan_name": None,
            "plan_type": "weekly",
            "meals_per_week": 1,
        },
        {
            "plan_id": "P3",
            "plan_name": "Bundle",
            "plan_type": "semester",
            "meals_per_semester": 1,
        },
        {
            "plan_id": "P4",
            "plan_name": "Fast",
            "plan_type": "weekly",
            "meals_per_week": 0,
        },
    ]


def _make_landed_files(
    pick, prefix: str, extension: str, contents: list[str | None]
) -> list[dict]:
    date_suffixes = [f"2026_02_{day:02d}" for day in (3, 4, 4, 6, 9, 9)] + [
        "2026_02_02",
        "2026_02_10",
        "2026_02_30",
        "final",
    ]
    file_ids = random.Random(prefix).sample(range(1, 1000), len(contents))
    return [
        {
            "file_id": file_id,
            "site_id": pick([1, 1, 2, 3, pick(range(4, 40)), pick(range(4, 40))]),
            "file_name": f"{prefix}_{pick(date_suffixes)}.{extension}",
            "arrived_at": pick(LOAD_TIMES),
            "content": content,
        }
        for file_id, content in zip(file_ids, contents)
    ]


def _make_csv(pick, records: list[list[str]]) -> str:
    newline = pick(["\n", "\r\n"])
    buffer = io.StringIO()
    csv.writer(
        buffer,
        lineterminator=newline,
        quoting=pick([csv.QUOTE_MINIMAL] * 3 + [csv.QUOTE_ALL]),
    ).writerows(records)
    return pick(
        [
            buffer.getvalue(),
            buffer.getvalue().removesuffix(newline),
            buffer.getvalue() + newline,
        ]
    )


def _make_order_exports(pick) -> list[str | None]:
    columns = [
        "Order ID",
        "Order Date",
        "Venue",
        "Total",
        "Customer ID",
        "Meal Plan ID",
    ]
    headers = [
        columns,
        columns,
        columns[::-1],
        ["Notes", *columns],
        columns[1:],
        columns[:3],
        [" Order ID", "total"],
    ]

    def make_export() -> str:
        header = pick(headers)
        is_well_formed = pick([True, False])
        records = [header]
        for index in range(pick([0, 1, 4, 9])):
            values = {
                "Order ID": (
                    f"O-{index}"
                    if is_well_formed
                    else pick(["O-1", "O-2", "O-900", "O-hot", " ", "", "NA"])
                ),
                "Order Date": pick(ORDER_DATES) or "",
                "Total": pick(["4.50", "4.50", "$1,000.5", "", "null", " NA"]),
            }
            text_values = [
                'say "hi"',
                "two\nlines",
                "two\r\n\r\nbreaks",
                "a,b",
                '"',
                " padded ",
                "None",
                "#N/A",
                "少辣\\",
                "",
            ]
            record = [values.get(name, pick(text_values)) for name in header]
            records.append(
                record
                if is_well_formed
                else pick([record] * 4 + [record[:2], [*record, "surplus"], [], [""]])
            )
        return pick(["", "", "﻿"]) + _make_csv(pick, records)

    return [make_export() for _ in range(90)] + [None, "", "\n", "﻿"] * 3


def _make_kiosk_record(pick) -> str:
    return _json_object(
        transaction_id=pick([json.dumps(_random_id(pick, "T", 40))] * 6 + ["17", None]),
        timestamp=pick(
            [json.dumps(pick(KIOSK_TIMES))] * 4
            + ['"2026-02-03T10:00:00Z"'] * 3
            + ["1762000000", None]
        ),
        Total=pick(["1", None]),
        kiosk_id=pick(['"K-1"', "41", "-0", '""', "null", None]),
        venue_name=pick(
            ['"Lobby"', '"\\u00e9 \\"1.50\\", \\\\"', '"a:1.0,"', '""', "null", None]
        ),
        total=pick(
            [
                "5.90",
                "7",
                "1e2",
                "1.005",
                "-2.50E+0",
                "12345678901234567890",
                '"4.50"',
                '"ERR"',
                "true",
                None,
            ]
        ),
        items=pick(['[{"price": 1.10}, 2.0]', None]),
    )


def _make_payment_record(pick) -> str:
    return _json_object(
        id=pick([json.dumps(_random_id(pick, "E", 400))] * 6 + ["17", None]),
        type=pick([json.dumps(pick(EVENT_TYPES))] * 5 + ['"unknown"', None]),
        created=pick(
            [
                "1770000000",
                "1770000000000",
                '"1770000000"',
                "1770000000.0",
                "1e9",
                "-1",
                "null",
                None,
            ]
        ),
        data=pick(
            [_make_payload(pick)] * 8
            + ['{"object": {"amount": 100.50}}', '"text"', "1.50", "null", None]
        ),
    )


def _make_json_files(pick, make_record) -> list[str | None]:
    def make_array() -> str:
        return (
            "["
            + pick([",", ",\r\n  "]).join(
                make_record(pick) for _ in range(pick([1, 2, 8]))
            )
            + pick(["]", "]\n"])
        )

    malformed = [
        make_array()[:-3],
        make_array() + "]",
        make_array() + make_array(),
        f"{make_array()},1",
        f"﻿{make_array()}",
        "[{'id': 1}]",
    ]
    malformed += [
        '[{"total": NaN}]',
        '[{"total": 01.5}]',
        '[{"id": 1},]',
        "[{1.5: 2}]",
        "upstream timeout",
        *BLANK_VALUES,
    ]
    edge_case_json = [
        f"[{make_record(pick)}, 3]",
        f"[null, {make_record(pick)}]",
        f"[{make_array()}]",
    ]
    edge_case_json += ["[]", " [ ] ", "[{}]", "{}", "4.0", "null"]
    return (
        [make_array() for _ in range(45)]
        + [make_record(pick) for _ in range(4)]
        + malformed
        + edge_case_json
    )


def _make_hall_reports(pick) -> list[str | None]:
    titles = [
        *(
            "Oak Report - February 03, 2026",
            '"Oak Report - February 4, 2026"',
            ' "Oak Report - MAY 05, 2026" ',
        ),
        *(
            "﻿Oak Report - february 06, 2026 - late",
            "Oak - East Report - February 03, 2026",
            '"Oak Report - draft',
        ),
        *(
            "Oak Report - February 30, 2026",
            "Oak Report - Feb 03, 2026",
            "Oak report - February 03, 2026,,,",
            "",
        ),
    ]
    columns = ["Plan ID", "Plan Name", "Swipes", "Date"]

    def make_report() -> str:
        header = pick(
            [columns] * 5 + [columns[:3], columns[::-1], columns[1:], columns[:2]]
        )
        lines = [
            {
                "Plan ID": plan_id or "",
                "Plan Name": pick(["Open", "Nine, late", "n/a", ""]),
                "Swipes": swipes,
            }
            for plan_id, swipes in [
                (
                    pick([*PLAN_IDS, "\t", "NA", "TOTAL"]),
                    pick(["5", "5", " 5", "12.0", ""]),
                )
                for _ in range(pick([0, 2, 5]))
            ]
        ]
        total_line = {
            "Plan ID": pick(["Total Swipes", "total swipes"]),
            "Swipes": pick(["10", "0", "x"]),
        }
        lines += [total_line] * pick([0, 1, 1])
        records = [
            [line.get(name, pick([""] * 7 + ["2026-02-01"])) for name in header]
            for line in lines
        ]
        records = [pick([record] * 7 + [record[:1], []]) for record in records]
        return (
            pick(titles)
            + pick(["\n\n"] * 4 + ["\r\n\r\n"] * 3 + ["\n", "\n\n\n"])
            + _make_csv(pick, [header, *records])
        )

    return [make_report() for _ in range(120)] + [None, "", "\n", "Oak Report"]


def _make_master_files() -> list[dict]:
    contents = {
        "locations.csv": (
            "﻿location_name,location_id,accepts_meal_plan,seating_capacity\r\n"
            '"Oak, ""North""\nWing",C-1,TRUE,40\r\n\r\n'
            "NA,C-1,FALSE,12.0\r\n"
            " padded ,C-3,maybe,99999999999\r\n"
            ",C-4\r\n"
        ),
        "products.csv": (
            "product_id,product_name,base_price,dietary_tags,calories\n"
            'M-1,Bun,1.005,None,varies\nM-2,Tea,free,,0\nM-3,Gold,123456789,Halal|Vegan,\nM-3,Gold,-2,"",5'
        ),
        "meal_plans.yaml": (
            "# Next year\nother: [{plan_id: X}]\nmeal_plans:\n"
            "  - &weekly\n    plan_id: P1\n    plan_name: 'It''s # open'\n    meals_per_week: 9\n"
            "    price_per_semester: 1053.50\n    weekly_reset_time: 04:00:00  # local\n"
            "  - {<<: *weekly, plan_id: 010, plan_name: No, meals_per_week: many, price_per_semester: ~}\n"
            '  - plan_id: "P3"\n    plan_name: ""\n    meals_per_week: null\n    weekly_reset_time: "14:00:00"\n'
        ),
        "notes.txt": "not a master",
    }
    return [
        {"file_name": name, "content": content} for name, content in contents.items()
    ]
