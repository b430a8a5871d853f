"""Test the warehouse output of staging jobs, models and marts."""

import csv
from graphlib import CycleError
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    collect_sorted_column,
    create_dataframes,
    read_rows,
    collect_rows,
)
from tillproof.jobs import JOBS
from tillproof.operators.key_tests import KeyTestFailed
from tillproof.plans.modeling.models import Model, check_models, run_models
from tillproof.sources.tables import MissingInput
from tillproof.storage.warehouse import MARTS, QUARANTINE, STAGING, Warehouse


@pytest.mark.parametrize(
    ("feed", "raw_table", "reasons"),
    [
        ("orders", "order_rows", {"blank_id"}),
        ("kiosk", "kiosk_txns", {"blank_id"}),
        ("payments", "payment_events", {"blank_id"}),
        ("swipes", "hall_swipes", {"blank_plan_id", "total_line", "unreadable_day"}),
    ],
)
def test_every_raw_row_is_staged_or_quarantined_once_even_after_a_rerun(
    spark, folders, warehouse, feed, raw_table, reasons
):
    for _ in range(2):
        JOBS[f"stage_{feed}"](spark, folders["awkward"], warehouse)
    store = Warehouse(spark, warehouse)
    copy_counts = collect_sorted_column(store.table(STAGING, feed).read(), "copies")
    quarantine_reasons = collect_sorted_column(
        store.table(QUARANTINE, raw_table).read(), "reason"
    )
    assert sum(copy_counts) + len(quarantine_reasons) == len(
        read_rows(folders["awkward"], raw_table)
    )
    assert set(quarantine_reasons) == reasons


def test_staging_table_with_primary_key_violation_is_not_published(spark, warehouse):
    data = create_dataframes(
        spark,
        kiosk_txns=[{"transaction_id": "T", "kiosk_id": "K"}],
        locations=[{"location_id": "K"}] * 2,
    )
    with pytest.raises(KeyTestFailed):
        JOBS["stage_kiosk"](spark, data, warehouse)
    assert not Warehouse(spark, warehouse).table(STAGING, "kiosk").exists()


def test_models_build_in_dependency_order_and_are_replaced_on_rerun(spark, warehouse):
    models = [
        Model(
            "halved",
            "SELECT id div 2 AS half FROM {evens} UNION ALL SELECT NULL",
            tests={"half": ["not_null", "unique"]},
        ),
        Model(
            "evens",
            "SELECT * FROM {numbers} WHERE id % 2 = 0",
            materialized="table",
            tests={"id": ["unique"]},
        ),
    ]
    store = Warehouse(spark, warehouse)
    for size in (10, 4):
        model_dfs = run_models(spark, {"numbers": spark.range(size)}, store, models)
    assert collect_sorted_column(spark.table("halved"), "half") == [0, 1, None]
    assert (
        store.table(STAGING, "evens").exists()
        and not store.table(STAGING, "halved").exists()
    )
    failures = {
        (row["model"], row["test"]): row["failures"]
        for row in collect_rows(check_models(models, model_dfs))
    }
    assert failures == {
        ("halved", "not_null"): 1,
        ("halved", "unique"): 0,
        ("evens", "unique"): 0,
    }

    existing_dfs = run_models(
        spark, {"numbers": spark.range(99)}, store, models, rebuild=False
    )
    assert collect_sorted_column(existing_dfs["evens"], "id") == [0, 2]


def test_rejects_invalid_model_definitions(spark, warehouse):
    with pytest.raises(CycleError):
        run_models(
            spark,
            {},
            Warehouse(spark, warehouse),
            [Model("a", "FROM {b}"), Model("b", "FROM {a}")],
        )
    with pytest.raises(MissingInput, match="nowhere"):
        run_models(
            spark, {}, Warehouse(spark, warehouse), [Model("a", "FROM {nowhere}")]
        )
    with pytest.raises(ValueError, match="uniqe"):
        Model("a", "SELECT 1", tests={"id": ["uniqe"]})


def test_dashboard_is_stored_and_exported_with_a_header(spark, folders, warehouse):
    dashboard_df = JOBS["quality_dashboard_daily"](spark, folders["awkward"], warehouse)
    stored_df = (
        Warehouse(spark, warehouse).table(MARTS, "quality_dashboard_daily").read()
    )
    exported = [
        row
        for file in Path(warehouse).rglob("*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert list(exported[0]) == dashboard_df.columns
    assert (
        sum(int(row["row_count"]) for row in exported)
        == stored_df.agg(F.sum("row_count")).first()[0]
    )


def test_error_lists_all_missing_tables(spark):
    with pytest.raises(
        MissingInput,
        match="payment_events, hall_swipes, locations, products, meal_plans",
    ):
        JOBS["table_row_counts"](
            spark, create_dataframes(spark, order_rows=[], kiosk_txns=[])
        )
