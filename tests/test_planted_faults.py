"""Quality checks detect faults injected among valid rows. All test data is synthetic."""

import json
import random
from dataclasses import replace
from datetime import date, datetime, timedelta

from tests.support import create_dataframes, make_landed_file, collect_rows
from tillproof.plans.ingest.deliveries import file_arrival_delays
from tillproof.plans.ingest.editions import master_edition_changes
from tillproof.plans.profiling.payments import payload_field_inventory, profile_payments
from tillproof.plans.quality.drift import weekly_amount_drift
from tillproof.plans.quality.payment_checks import payment_sequence_faults
from tillproof.plans.quality.repeats import kiosk_double_charges
from tillproof.settings import DEFAULTS


def test_drift_flags_only_the_week_with_amounts_in_cents(spark):
    rng = random.Random(9)
    faulty_week = date(2025, 10, 2)

    def make_sale(day: date) -> dict:
        in_cents = day >= faulty_week and rng.random() < 0.1
        total = rng.lognormvariate(1.8, 0.5) * (100 if in_cents else 1)
        return {"txn_time": f"{day}T12:00:00Z", "total": f"{total:.2f}"}

    sales = [make_sale(date(2025, 9, 4) + timedelta(days=i % 35)) for i in range(5000)]
    weeks = collect_rows(
        weekly_amount_drift(
            spark,
            create_dataframes(
                spark, kiosk_txns=sales, order_rows=[], payment_events=[]
            ),
        )
    )
    assert len(weeks) == 5
    assert [week["week_start"] for week in weeks if week["has_drifted"]] == [
        faulty_week
    ]


def test_detects_double_charges_across_midnight_and_ignores_reloaded_rows(spark):
    sales = [
        ("first", "K-1", "2026-02-03T23:59:00Z", "4.50"),
        ("first", "K-1", "2026-02-03T23:59:00Z", "4.50"),
        ("at the limit", "K-1", "2026-02-04T00:01:00Z", "4.5"),
        ("too late", "K-1", "2026-02-04T00:03:01Z", "4.50"),
        ("other amount", "K-1", "2026-02-03T23:59:01Z", "4.51"),
        *((f"flood {i}", "K-2", "2026-02-03T23:59:00Z", "4.50") for i in range(9)),
    ]
    rows = [
        dict(zip(["transaction_id", "kiosk_id", "txn_time", "total"], sale))
        for sale in sales
    ]
    flag_all_settings = replace(DEFAULTS, double_charge_chance=1)
    double_charges = collect_rows(
        kiosk_double_charges(
            spark, create_dataframes(spark, kiosk_txns=rows), flag_all_settings
        )
    )
    assert sorted(
        (row["transaction_id"], row["repeats"], row["seconds_after"])
        for row in double_charges
    ) == [
        ("at the limit", 1, 120),
        ("flood 8", 8, 0),
    ]


def test_detects_retries_with_few_false_positives_at_ten_times_the_traffic(spark):
    rng = random.Random(12)
    start_time = datetime(2026, 2, 3)
    rows = []

    def make_sale(
        transaction_id: str, kiosk: str, offset_seconds: int, cents: int
    ) -> dict:
        txn_time = f"{start_time + timedelta(seconds=offset_seconds)}Z"
        return {
            "transaction_id": transaction_id,
            "kiosk_id": kiosk,
            "txn_time": txn_time,
            "total": f"{cents / 100}",
        }

    for kiosk, hours in (("quiet", 2000), ("busy", 200)):
        sales = [
            (rng.randrange(hours * 3600), rng.randrange(100, 600))
            for _ in range(10_000)
        ]
        rows += [
            make_sale(f"{kiosk} {i}", kiosk, *sale) for i, sale in enumerate(sales)
        ]
        rows += [
            make_sale(f"retry {kiosk} {offset}", kiosk, offset + 2, cents)
            for offset, cents in sales[:40]
        ]
    suspected = collect_rows(
        kiosk_double_charges(spark, create_dataframes(spark, kiosk_txns=rows)).filter(
            "suspected"
        )
    )
    for kiosk in ("quiet", "busy"):
        retry_flags = [
            row["transaction_id"].startswith("retry")
            for row in suspected
            if row["kiosk_id"] == kiosk
        ]
        assert retry_flags.count(True) >= 38 and retry_flags.count(False) <= 5


def test_lists_every_retry_in_the_window_regardless_of_traffic(spark):
    start_time, delays, sales = datetime(2026, 2, 3), (2, 30, 120), []
    for kiosk, interval in (("busy", 72), ("packed", 4)):
        sales += [
            (f"{kiosk} {i}", kiosk, i * interval, 100 + i % 500) for i in range(2000)
        ]
        sales += [
            (f"retry {kiosk} {delay}", kiosk, delay * interval + delay, 100 + delay)
            for delay in (*delays, 121)
        ]
    rows = [
        {
            "transaction_id": txn_id,
            "kiosk_id": kiosk,
            "txn_time": f"{start_time + timedelta(seconds=offset)}Z",
            "total": f"{total}",
        }
        for txn_id, kiosk, offset, total in sales
    ]
    double_charges = collect_rows(
        kiosk_double_charges(spark, create_dataframes(spark, kiosk_txns=rows))
    )
    actual = sorted((row["kiosk_id"], row["seconds_after"]) for row in double_charges)
    assert actual == [
        (kiosk, delay) for kiosk in ("busy", "packed") for delay in delays
    ]
    assert [row["transaction_id"] for row in double_charges if row["suspected"]] == [
        "retry busy 2"
    ]
    assert all(
        row["suspected"] == (row["chance"] <= DEFAULTS.double_charge_chance)
        for row in double_charges
    )


def test_distinguishes_non_ascii_payload_keys(spark):
    payloads = [
        '{"object":{"café":1,"cafè":{"é":"x"},"amount":5}}',
        ' {"object":{"cafè":[1],"caf\\u00e9":null}}',
    ]
    data = create_dataframes(
        spark, payment_events=[{"payload": payload} for payload in payloads]
    )
    fields = collect_rows(payload_field_inventory(spark, data))
    assert {(row["field_path"], row["json_type"]): row["events"] for row in fields} == {
        ("object", "object"): 2,
        ("object.amount", "number"): 1,
        ("object.café", "number"): 1,
        ("object.café", "null"): 1,
        ("object.cafè", "object"): 1,
        ("object.cafè", "array"): 1,
        ("object.cafè.é", "string"): 1,
    }
    assert collect_rows(profile_payments(spark, data))[0]["max_cents"] == 5


def test_classifies_each_invalid_payment_sequence(spark):
    created = "payment_intent.created"
    paid = "payment_intent.succeeded"
    refunded = "charge.refunded"
    sequences = {
        "sound": [
            (created, 1, 500),
            (paid, 1, 500),
            (refunded, 3, 500),
            (refunded, 3, 500),
        ],
        "paid_before_creation": [(paid, 1, 500), (created, 2, 500)],
        "refund_before_payment": [(refunded, 1, 500), (paid, 2, 500)],
        "refund_without_payment": [(created, 1, 500), (refunded, 2, 500)],
        "refund_above_payment": [
            (paid, 1, 500),
            (refunded, 2, 300),
            (refunded, 3, 300),
        ],
    }
    events = [
        {
            "event_id": f"{order_id} {event_type} {epoch_seconds}",
            "event_type": event_type,
            "created": epoch_seconds,
            "payload": json.dumps(
                {"object": {"amount": cents, "metadata": {"order_id": order_id}}}
            ),
        }
        for order_id, sequence in sequences.items()
        for event_type, epoch_seconds, cents in sequence
    ]
    faults = collect_rows(
        payment_sequence_faults(spark, create_dataframes(spark, payment_events=events))
    )
    assert sorted(row["order_id"] for row in faults) == sorted(
        sequences.keys() - {"sound"}
    )
    assert all(row["fault"] == row["order_id"] for row in faults)


def test_arrival_delay_uses_local_time_and_ignores_resent_files(spark):
    arrivals = [
        ("k_2026_02_03.json", datetime(2026, 2, 4, 20)),
        ("k_2026_02_03.json", datetime(2026, 2, 9)),
        ("k_2025_09_03.json", datetime(2025, 9, 4, 20)),
    ]
    files = [
        make_landed_file(file_id, name, "[]") | {"arrived_at": arrived_at}
        for file_id, (name, arrived_at) in enumerate(arrivals)
    ]
    (site,) = collect_rows(
        file_arrival_delays(spark, create_dataframes(spark, kiosk_files=files))
    )
    assert (site["days_sent"], site["late_days"], site["max_delay_hours"]) == (2, 1, 13)


def test_new_master_version_reports_changes_and_affected_row_counts(spark):
    location_names = {
        "C-1": "Oak Grill",
        "C-2": "Elm Tea",
        "C-3": "Ash Bar",
        "K-1": "Lobby",
    }
    new_locations_csv = "location_id,location_name,accepts_cash\nC-1,Oak Grill,\nC-2,Elm Tearoom,TRUE\nC-4,Fir Deli,\n"
    data = create_dataframes(
        spark,
        locations=[
            {"location_id": key, "location_name": name, "building": ""}
            for key, name in location_names.items()
        ],
        products=[{"product_id": "has no file"}],
        meal_plans=[{"plan_id": "P1", "meals_per_week": 5}],
        master_files=[
            {"file_name": "locations.csv", "content": new_locations_csv},
            {
                "file_name": "meal_plans.yaml",
                "content": "meal_plans: [{plan_id: P1, meals_per_week: 7}]",
            },
        ],
        order_rows=[
            {"venue": "elm tea", "meal_plan_id": "P1"},
            {"venue": "C-2"},
            {"venue": None},
        ],
        kiosk_txns=[{"kiosk_id": "K-1"}] * 3,
        hall_swipes=[{"plan_id": "P1"}],
    )
    assert sorted(
        tuple(row.values()) for row in collect_rows(master_edition_changes(spark, data))
    ) == [
        ("locations", "C-2", "changed", ["location_name", "accepts_cash"], 2),
        ("locations", "C-3", "removed", None, 0),
        ("locations", "C-4", "added", None, 0),
        ("locations", "K-1", "removed", None, 3),
        ("meal_plans", "P1", "changed", ["meals_per_week"], 2),
    ]
