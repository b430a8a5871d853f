"""Brute-force reference implementations for jobs that are hard to express in SQL."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import combinations
from types import NoneType

from tests import by_hand
from tests.by_hand import JsonNumber, edit_distance, group_by, venue_key
from tests.support import read_rows
from tillproof.sources.schemas import RAW_TABLES


def column_profile(data):
    for table, schema in RAW_TABLES.items():
        for position, field in enumerate(schema, start=1):
            values = [row[field.name] for row in read_rows(data, table)]
            lengths = [len(value) for value in values if isinstance(value, str)]
            null_pct = (
                Decimal(100 * values.count(None)) / len(values) if values else None
            )
            yield {
                "table_name": table,
                "column_name": field.name,
                "ordinal_position": position,
                "data_type": field.dataType.simpleString(),
                "total_rows": len(values),
                "null_count": values.count(None),
                "pct_null": (
                    float(null_pct.quantize(Decimal("0.01"), ROUND_HALF_UP))
                    if values
                    else None
                ),
                "empty_count": values.count(""),
                "distinct_count": len(set(values) - {None}),
                "min_length": min(lengths, default=None),
                "max_length": max(lengths, default=None),
            }


def inferred_column_types(data, min_fit_pct=95):
    parsers = {
        "bigint": by_hand.whole_number,
        "decimal": lambda value: by_hand.number(by_hand.clean_order_total(value)),
        "date": by_hand.order_day,
        "timestamp": by_hand.instant,
        "string": str,
    }
    for table, schema in RAW_TABLES.items():
        for name in schema.names:
            values = [
                row[name]
                for row in read_rows(data, table)
                if row[name] and isinstance(row[name], str)
            ]
            for data_type, parse in parsers.items():
                parse_failures = sum(parse(value) is None for value in values)
                if values and 100 * (len(values) - parse_failures) >= min_fit_pct * len(
                    values
                ):
                    column = {
                        "table_name": table,
                        "column_name": name,
                        "filled_count": len(values),
                    }
                    yield column | {
                        "inferred_type": data_type,
                        "misfits": parse_failures,
                    }
                    break


def payload_field_inventory(data):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        JsonNumber: "number",
        bool: "boolean",
        NoneType: "null",
    }

    def iter_fields(value, path: tuple = ()):
        for key, child in value.items() if isinstance(value, dict) else ():
            yield ".".join((*path, key)), type_names[type(child)]
            yield from iter_fields(child, (*path, key))

    events = read_rows(data, "payment_events")
    occurrences = [
        (field, event["created"])
        for event in events
        for field in set(iter_fields(by_hand.parse_json(event["payload"])))
    ]
    for (path, json_type), field_events in group_by(
        occurrences, lambda pair: pair[0]
    ).items():
        epoch_seconds = [
            created
            for _, created in field_events
            if created is not None and 0 <= created < 253402300800
        ]
        dates = [
            (datetime(1970, 1, 1) + timedelta(seconds=created)).date()
            for created in epoch_seconds
        ]
        yield {
            "field_path": path,
            "json_type": json_type,
            "events": len(field_events),
            "pct_of_events": 100 * len(field_events) / len(events),
            "first_seen": min(dates, default=None),
            "last_seen": max(dates, default=None),
        }


def _count_venues(data) -> Counter:
    return Counter(
        row["venue"] for row in read_rows(data, "order_rows") if row["venue"]
    )


def venue_alias_suggestions(data):
    locations = {
        row["location_id"]: row["location_name"] for row in read_rows(data, "locations")
    }
    name_keys = {
        location: venue_key(name) for location, name in locations.items() if name
    }
    for venue, count in _count_venues(data).items():
        if venue in locations.values():
            continue
        key = venue_key(venue)
        code_matches = [
            (0, location, "code")
            for location in locations
            if venue_key(location) == key
        ]
        # Prune candidates: each character that appears in only one string costs at least one edit.
        candidates = (
            location
            for location, name in name_keys.items()
            if len(set(key) - set(name)) <= 3 and abs(len(key) - len(name)) <= 3
        )
        name_matches = [
            (edit_distance(key, name_keys[location]), location, "name")
            for location in candidates
        ]
        matches = code_matches or [match for match in name_matches if match[0] <= 3]
        distance, location, method = min(matches, default=(None, None, "none"))
        yield {
            "venue": venue,
            "order_count": count,
            "location_id": location,
            "method": method,
            "distance": distance,
        }


def one_edit_apart(left: str, right: str) -> bool:
    if left == right or abs(len(left) - len(right)) > 1:
        return False
    prefix_len = next(
        (index for index, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    left, right = left[prefix_len:], right[prefix_len:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def venue_spelling_clusters(data):
    counts = _count_venues(data)
    keys = set(map(venue_key, counts))
    pairs = combinations([key for key in keys if len(key) >= 10], 2)
    components = find_connected_components(
        keys, (pair for pair in pairs if one_edit_apart(*pair))
    )
    for venues in group_by(counts, lambda venue: components[venue_key(venue)]).values():
        for venue in venues:
            yield {
                "venue": venue,
                "order_count": counts[venue],
                "standard_venue": min(
                    venues, key=lambda spelling: (-counts[spelling], spelling)
                ),
                "family_size": len(venues),
                "family_orders": sum(counts[spelling] for spelling in venues),
            }


def clip(values: list[int]) -> tuple[int, list[int], Fraction, Fraction]:
    """Apply iterative 3-sigma clipping; return the removal round count, inliers, and their mean and variance."""
    rounds = 0
    while True:
        mean = Fraction(sum(values), len(values))
        variance = (
            sum(value**2 for value in values) - len(values) * mean**2
        ) / max(len(values) - 1, 1)
        inliers = {
            value for value in set(values) if (value - mean) ** 2 <= 9 * variance
        }
        if inliers == set(values):
            return rounds, values, mean, variance
        rounds, values = rounds + 1, [value for value in values if value in inliers]


def kiosk_normal_amount_ranges(data):
    rows_with_kiosk_id = (
        row for row in read_rows(data, "kiosk_txns") if row["kiosk_id"]
    )
    sales = [
        row for row in rows_with_kiosk_id if by_hand.money(row["total"]) is not None
    ]
    for kiosk_id, rows in group_by(sales, lambda row: row["kiosk_id"]).items():
        rounds, inliers, mean, variance = clip(
            [int(by_hand.money(row["total"]) * 100) for row in rows]
        )
        yield {
            "kiosk_id": kiosk_id,
            "rounds": rounds,
            "kept": len(inliers),
            "removed": len(rows) - len(inliers),
            "min_kept": Decimal(min(inliers)).scaleb(-2),
            "max_kept": Decimal(max(inliers)).scaleb(-2),
            "mean_kept": float(mean / 100),
            "stddev_kept": math.sqrt(variance) / 100 if len(inliers) > 1 else None,
        }


def thursday_on_or_before(day: date) -> date:
    return day - timedelta(days=(day.weekday() - 3) % 7)
