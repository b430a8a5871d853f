"""Approximate results stay within their documented error bounds."""

from collections import Counter
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests import by_hand
from tests.expected_rows import thursday_on_or_before
from tests.support import (
    to_arrow_table,
    create_dataframes,
    make_landed_file,
    read_rows,
    collect_rows,
)
from tillproof.plans.ingest.loads import load_order_snapshot
from tillproof.plans.modeling.key_counts import (
    approx_weekly_key_counts,
    estimate_key_counts,
)
from tillproof.settings import DEFAULTS
from tillproof.sources.schemas import RAW_TABLES

on_all_datasets = pytest.mark.parametrize("dataset", ["typical", "awkward", "empty"])


def job(name):
    return pytest.mark.parametrize("name", [name])


def parse_amounts(raw_amounts):
    return [
        float(value) for value in map(by_hand.number, raw_amounts) if value is not None
    ]


def assert_is_quantile(value, values, percentile, rank_error):
    assert value in values
    assert (
        sum(other < value for other in values) / len(values)
        <= percentile / 100 + rank_error
    )
    assert (
        sum(other <= value for other in values) / len(values)
        >= percentile / 100 - rank_error
    )


def assert_approx_count(estimate, values):
    exact_count = len(set(values) - {None})
    assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


@on_all_datasets
@job("order_amount_quantiles")
def test_order_quantiles(job_result, folders, name, dataset):
    values = parse_amounts(
        by_hand.clean_order_total(row["total"])
        for row in read_rows(folders[dataset], "order_rows")
    )
    rows = job_result(name, dataset)
    assert [row["percentile"] for row in rows] == [25, 50, 75, 95, 99]
    assert {row["amount_count"] for row in rows} == {len(values)}
    for row in rows:
        if values:
            assert_is_quantile(row["amount"], values, row["percentile"], 0.001)
        else:
            assert row["amount"] is None


@on_all_datasets
@job("approx_amount_quantiles_by_kiosk")
def test_kiosk_quantiles(job_result, folders, name, dataset):
    by_kiosk = by_hand.group_by(
        read_rows(folders[dataset], "kiosk_txns"), lambda row: row["kiosk_id"]
    )
    by_kiosk = {
        kiosk: values
        for kiosk, sales in by_kiosk.items()
        if (values := parse_amounts(row["total"] for row in sales))
    }
    rows = job_result(name, dataset)
    assert Counter(row["kiosk_id"] for row in rows) == Counter(by_kiosk.keys())
    for row in rows:
        values = by_kiosk[row["kiosk_id"]]
        assert (row["amount_count"], row["min_amount"], row["max_amount"]) == (
            len(values),
            min(values),
            max(values),
        )
        for percentile in (25, 50, 75, 95, 99):
            assert_is_quantile(row[f"p{percentile}"], values, percentile, 0.01)


@on_all_datasets
@job("approx_column_cardinality")
def test_column_cardinalities(job_result, folders, name, dataset):
    rows = job_result(name, dataset)
    assert len(rows) == sum(map(len, RAW_TABLES.values()))
    for row in rows:
        values = [
            record[row["column_name"]]
            for record in read_rows(folders[dataset], row["table_name"])
        ]
        assert (
            row["approx_distinct"]
            <= row["filled_count"]
            == len(values) - values.count(None)
        )
        assert_approx_count(row["approx_distinct"], values)
        assert row["is_candidate_key"] == (
            0 < 9 * row["filled_count"] <= 10 * row["approx_distinct"]
        )


def group_orders_by_week(orders):
    start, end = date(2025, 8, 25), date(2026, 2, 9)
    season_orders = [
        row
        for row in orders
        if start <= (by_hand.order_day(row["order_date"]) or date.min) <= end
    ]
    return by_hand.group_by(
        season_orders,
        lambda row: thursday_on_or_before(by_hand.order_day(row["order_date"])),
    )


def assert_weekly_counts(rows, orders):
    by_week = group_orders_by_week(orders)
    assert {row["week_start"]: row["row_count"] for row in rows} == {
        week: len(group) for week, group in by_week.items()
    }
    for row in rows:
        cumulative_orders = [
            order
            for week, group in by_week.items()
            if week <= row["week_start"]
            for order in group
        ]
        for metric, key in (("orders", "order_id"), ("customers", "customer_id")):
            assert_approx_count(
                row[metric],
                [order[key] or None for order in by_week[row["week_start"]]],
            )
            assert_approx_count(
                row[f"{metric}_to_date"],
                [order[key] or None for order in cumulative_orders],
            )


@on_all_datasets
@job("approx_weekly_key_counts")
def test_weekly_key_counts(job_result, folders, name, dataset):
    assert_weekly_counts(
        job_result(name, dataset), read_rows(folders[dataset], "order_rows")
    )


def test_weekly_sketches_reflect_new_and_modified_files_regardless_of_load_time(
    spark, folders, tmp_path, warehouse
):
    all_orders = read_rows(folders["typical"], "order_rows")
    (tmp_path / "order_rows.parquet").mkdir()
    rows_by_file = {}
    for name, rows in (
        ("a", all_orders[::2]),
        ("b", all_orders[1::2]),
        ("a", all_orders[:3000:2]),
    ):
        rows_by_file[name] = rows
        pq.write_table(
            to_arrow_table("order_rows", rows),
            tmp_path / "order_rows.parquet" / f"{name}.parquet",
        )
        orders = [order for file_rows in rows_by_file.values() for order in file_rows]
        assert_weekly_counts(
            collect_rows(approx_weekly_key_counts(spark, str(tmp_path), warehouse)),
            orders,
        )

    start, end = date(2025, 10, 2), date(2025, 12, 4)
    orders_in_range = [
        order
        for week, group in group_orders_by_week(orders).items()
        if start <= week <= end
        for order in group
    ]
    (estimate,) = collect_rows(estimate_key_counts(spark, warehouse, start, end))
    assert_approx_count(
        estimate["customers"],
        [order["customer_id"] or None for order in orders_in_range],
    )


def test_orders_repeated_across_snapshots_are_counted_once(spark, warehouse):
    for day, ids in ((8, "ab"), (9, "abc")):
        export = "Order ID,Order Date\n" + "".join(
            f"{order_id},2026-02-06\n" for order_id in ids
        )
        load_order_snapshot(
            spark,
            create_dataframes(
                spark,
                order_files=[make_landed_file(day, f"o_2026_02_0{day}.csv", export)],
            ),
            warehouse,
        )
        (week,) = collect_rows(
            approx_weekly_key_counts(spark, f"{warehouse}/raw", warehouse)
        )
        assert week["row_count"] == week["orders"] == len(ids)


def test_future_dated_orders_are_counted_after_their_order_date(
    spark, folders, warehouse
):
    data_dir = folders["awkward"]
    first_run_rows = collect_rows(
        approx_weekly_key_counts(
            spark, data_dir, warehouse, replace(DEFAULTS, today=date(2026, 2, 4))
        )
    )
    assert max(row["week_start"] for row in first_run_rows) == date(2026, 1, 29)
    assert_weekly_counts(
        collect_rows(approx_weekly_key_counts(spark, data_dir, warehouse)),
        read_rows(data_dir, "order_rows"),
    )


@on_all_datasets
@job("trial_sample")
def test_sample_is_subset_of_source_table(job_result, folders, name, dataset):
    source_rows = read_rows(folders[dataset], "order_rows")
    sample = job_result(name, dataset)
    assert len(sample) == min(100, len(source_rows))
    assert Counter(tuple(row.items()) for row in sample) <= Counter(
        tuple(row.items()) for row in source_rows
    )
