"""Evaluate the learned models using holdout days, goodness of fit, and injected errors."""

import math
import random
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from itertools import product
from zoneinfo import ZoneInfo

import pytest

from tests import by_hand
from tests.support import (
    as_if_large,
    assert_same_rows,
    create_dataframes,
    read_rows,
    collect_rows,
)
from tillproof.plans.quality.kiosk_norms import (
    kiosk_trade_patterns,
    kiosk_volume_forecast,
)
from tillproof.plans.quality.suspects import suspect_order_scores

FIRST_DAY = date(2025, 8, 25)
LAST_LEARNED_DAY = date(2026, 2, 2)


def read_timestamped_sales(data_dir):
    sales = (
        (row["kiosk_id"], by_hand.instant(row["txn_time"]))
        for row in read_rows(data_dir, "kiosk_txns")
    )
    return [(kiosk, timestamp) for kiosk, timestamp in sales if kiosk and timestamp]


def run_and_check_forecast(spark, data_dir):
    """Validate the forecast and return its rows and each kiosk's mean daily count over the training period."""
    counts = Counter(
        (kiosk, timestamp.date())
        for kiosk, timestamp in read_timestamped_sales(data_dir)
    )
    train_counts = Counter(
        kiosk
        for kiosk, day in counts.elements()
        if FIRST_DAY <= day <= LAST_LEARNED_DAY
    )
    rows = collect_rows(kiosk_volume_forecast(spark, data_dir))
    days = [LAST_LEARNED_DAY + timedelta(days=offset) for offset in range(1, 8)]
    assert sorted((row["kiosk_id"], row["forecast_day"]) for row in rows) == sorted(
        product(train_counts, days)
    )
    for row in rows:
        assert row["actual"] == counts[row["kiosk_id"], row["forecast_day"]]
        assert 0 <= row["expected"] < math.inf
        assert row["is_anomaly"] == (
            abs(row["actual"] - row["expected"]) > 4 * math.sqrt(row["expected"] + 1)
        )
    return rows, {
        kiosk: count / ((LAST_LEARNED_DAY - FIRST_DAY).days + 1)
        for kiosk, count in train_counts.items()
    }


@pytest.mark.parametrize(
    ("scale", "allowed"), [("sf0.001", 1.1), ("sf0.01", 1.1), ("sf0.1", 0.8)]
)
def test_forecast_error_against_mean_baseline_on_holdout_week(
    spark, test_data, scale, allowed
):
    rows, means = run_and_check_forecast(spark, str(test_data / scale))
    squared_error = sum((row["actual"] - row["expected"]) ** 2 for row in rows)
    assert squared_error <= allowed * sum(
        (row["actual"] - means[row["kiosk_id"]]) ** 2 for row in rows
    )


@pytest.mark.parametrize("dataset", ["awkward", "empty"])
def test_forecast_handles_edge_cases(spark, folders, dataset):
    run_and_check_forecast(spark, folders[dataset])


def test_forecast_has_no_leakage_from_holdout_week(spark, folders):
    sales = read_rows(folders["typical"], "kiosk_txns")
    history = [
        row
        for row in sales
        if (by_hand.instant(row["txn_time"]) or datetime.min).date() <= LAST_LEARNED_DAY
    ]
    without_holdout_df, with_holdout_df = (
        kiosk_volume_forecast(spark, create_dataframes(spark, kiosk_txns=rows)).select(
            "kiosk_id", "forecast_day", "expected"
        )
        for rows in (history, sales)
    )
    assert_same_rows(without_holdout_df, collect_rows(with_holdout_df))


@pytest.mark.parametrize("dataset", ["typical", "awkward", "empty"])
def test_trade_patterns_are_a_stable_k_means_solution(spark, folders, dataset):
    zone = ZoneInfo("America/Los_Angeles")
    sales = [
        (kiosk, time.replace(tzinfo=UTC).astimezone(zone).hour)
        for kiosk, time in read_timestamped_sales(folders[dataset])
    ]
    rows = collect_rows(kiosk_trade_patterns(spark, folders[dataset]))
    assert {row["kiosk_id"]: row["transactions"] for row in rows} == Counter(
        kiosk for kiosk, _ in sales
    )

    def build_profiles(key_fn):
        groups = by_hand.group_by(sales, lambda sale: key_fn(sale[0]))
        hour_counts = {
            group: Counter(hour for _, hour in group_sales)
            for group, group_sales in groups.items()
        }
        return {
            group: [counts[hour] / counts.total() for hour in range(24)]
            for group, counts in hour_counts.items()
        }

    profiles = build_profiles(lambda kiosk: kiosk)
    centroids = build_profiles({row["kiosk_id"]: row["pattern"] for row in rows}.get)
    assert set(centroids) == set(range(3 if rows else 0))
    for row in rows:
        centroid, profile = centroids[row["pattern"]], profiles[row["kiosk_id"]]
        assert row["distance"] == pytest.approx(math.dist(profile, centroid))
        assert row["distance"] == pytest.approx(
            min(math.dist(profile, other) for other in centroids.values())
        )
        assert row["pattern_peak_hour"] == centroid.index(max(centroid))

    if dataset == "typical":
        (global_centroid,) = build_profiles(lambda _: 0).values()
        baseline_inertia = sum(
            row["transactions"]
            * math.dist(profiles[row["kiosk_id"]], global_centroid) ** 2
            for row in rows
        )
        assert (
            sum(row["transactions"] * row["distance"] ** 2 for row in rows)
            <= 0.3 * baseline_inertia
        )
        reversed_data = create_dataframes(
            spark, kiosk_txns=read_rows(folders[dataset], "kiosk_txns")[::-1]
        )
        assert_same_rows(kiosk_trade_patterns(spark, reversed_data), rows)


def test_flags_injected_errors_for_review_with_few_false_positives(spark):
    rng = random.Random(8)
    typical_totals = {"Tea": 3, "Grill": 12, "Banquet": 150}

    def make_order(number):
        venue = rng.choice(list(typical_totals))
        customer = rng.randrange(40)
        day = datetime(2026, 1, 1) + timedelta(days=rng.randrange(30))
        return {
            "order_id": f"O-{number}",
            "order_date": f"{day:%Y-%m-%d}",
            "venue": venue,
            "total": f"{typical_totals[venue] * rng.lognormvariate(0, 0.25):.2f}",
            "customer_id": f"C-{customer}",
            "meal_plan_id": f"P{customer % 12}",
            "loaded_at": day + timedelta(days=1),
        }

    # Synthetic errors that pass every rule-based check.
    injected = {
        "slipped point": ("amount", {"venue": "Tea", "total": "30.00"}),
        "ordinary elsewhere": ("amount", {"venue": "Banquet", "total": "12.00"}),
        "free": ("amount", {"total": "0"}),
        "plan of someone else": ("plan", {"customer_id": "C-1", "meal_plan_id": "P7"}),
        "wrong year": ("date", {"order_date": "2025-01-15"}),
    }
    orders = [make_order(number) for number in range(6000)]
    orders += [
        make_order(0) | fields | {"order_id": name}
        for name, (_, fields) in injected.items()
    ]
    orders.append(make_order(0) | {"order_id": "caught by a rule", "total": "-4"})
    locations = [
        {"location_id": name[0], "location_name": name} for name in typical_totals
    ]

    scores = collect_rows(
        suspect_order_scores(
            spark, create_dataframes(spark, order_rows=orders, locations=locations)
        )
    )
    flagged = {row["order_id"]: row["reason"] for row in scores if row["needs_review"]}
    assert {name: flagged.get(name) for name in injected} == {
        name: reason for name, (reason, _) in injected.items()
    }
    assert "caught by a rule" not in flagged
    assert len(flagged) - len(injected) <= 6


@pytest.mark.parametrize("dataset", ["typical", "awkward", "empty"])
def test_every_order_gets_a_finite_score(spark, folders, dataset):
    scores = collect_rows(suspect_order_scores(spark, folders[dataset]))
    orders = by_hand.latest_orders(read_rows(folders[dataset], "order_rows"))
    assert sorted(row["order_id"] for row in scores) == sorted(orders)
    assert all(0 <= row["score"] < math.inf and row["reason"] for row in scores)


def test_order_scores_are_the_same_when_no_lookup_is_broadcast(spark, folders):
    broadcast_scores = collect_rows(suspect_order_scores(spark, folders["awkward"]))
    with as_if_large(spark):
        assert_same_rows(
            suspect_order_scores(spark, folders["awkward"]), broadcast_scores
        )
