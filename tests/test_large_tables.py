"""What only large tables do to find repeated keys: the same rows, with far fewer of them shuffled."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tests import awkward
from tests.support import (
    assert_same_rows,
    collect_sorted_column,
    create_dataframes,
    make_landed_file,
    collect_rows,
    session_options,
    run_reference_sql,
    write_tables,
)
from tillproof.feeds import latest_sales
from tillproof.jobs import JOBS
from tillproof.operators import deduplicate, hashes
from tillproof.operators.key_tests import (
    KeyTestFailed,
    count_key_failures,
    require_primary_key,
)
from tillproof.plans.routines import refresh
from tillproof.sources.schemas import TABLES, schema_with_lineage
from tillproof.storage.warehouse import MARTS, RAW, STAGING, Warehouse

pytestmark = pytest.mark.usefixtures("nothing_is_small")


def count_shuffled_rows(plan) -> int:
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    rows_written = metric.get().value() if metric.isDefined() else 0
    return rows_written + sum(
        count_shuffled_rows(children.apply(index)) for index in range(children.size())
    )


def test_sales_with_unique_ids_are_not_shuffled(spark):
    tables = create_dataframes(
        spark, kiosk_txns=[{"transaction_id": f"T-{i % 4950}"} for i in range(5000)]
    )
    with session_options(spark, {"spark.sql.adaptive.enabled": "false"}):
        latest_df = latest_sales(tables["kiosk_txns"])
        assert Counter(row.copies for row in latest_df.collect()) == {1: 4900, 2: 50}
        assert (
            50
            <= count_shuffled_rows(latest_df._jdf.queryExecution().executedPlan())
            <= 100
        )


def test_refresh_scoring_reuses_staging_id_counts(
    spark, tmp_path, warehouse, monkeypatch
):
    original_count_faults = refresh.count_faults
    files_read = []

    def count_faults_spy(*args):
        faults_df = original_count_faults(*args)
        files_read.extend(faults_df.inputFiles())
        return faults_df

    monkeypatch.setattr(refresh, "count_faults", count_faults_spy)
    refresh.full_refresh_run(
        spark,
        write_tables(tmp_path / "data", awkward.tables() | {"master_files": []}),
        warehouse,
    )
    store = Warehouse(spark, warehouse)
    assert set(store.table(STAGING, "kiosk").read().inputFiles()) <= set(files_read)
    loaded_dir = write_tables(
        tmp_path / "loaded",
        {name: collect_rows(store.table(RAW, name).read()) for name in TABLES},
    )
    for name in ("quality_scorecard", "issue_register"):
        assert_same_rows(
            store.table(MARTS, name).read(), run_reference_sql(JOBS[name], loaded_dir)
        )


def test_refresh_recomputes_id_counts_when_rows_arrive_after_staging(
    spark, tmp_path, warehouse, monkeypatch
):
    original_run_once = refresh.run_once

    def load_before_scoring(store, run, step, action):
        if step == "score":
            late_df = create_dataframes(
                spark, kiosk_txns=[{"transaction_id": "T-3"}, {"transaction_id": ""}]
            )["kiosk_txns"]
            store.table(RAW, "kiosk_txns").append(
                late_df.to(schema_with_lineage("kiosk_txns"))
            )
        return original_run_once(store, run, step, action)

    monkeypatch.setattr(refresh, "run_once", load_before_scoring)
    tables = {name: [] for name in awkward.tables()} | {
        "order_files": [
            make_landed_file(1, "o_2026_02_09.csv", "Order ID,Total\nO-1,1")
        ],
        "kiosk_txns": [{"transaction_id": "T-1"}] * 2,
    }
    refresh.full_refresh_run(spark, write_tables(tmp_path / "data", tables), warehouse)
    issues = collect_rows(
        Warehouse(spark, warehouse).table(MARTS, "issue_register").read()
    )
    critical_counts = {
        row["issue"]: row["affected_rows"]
        for row in issues
        if row["severity"] == "Critical"
    }
    assert critical_counts == {"blank_id": 1, "repeated_id": 1}


@pytest.mark.parametrize("mark_words", [1, deduplicate.MARK_WORDS])
def test_latest_rows_are_correct_despite_bitmap_collisions(
    spark, monkeypatch, mark_words
):
    monkeypatch.setattr(deduplicate, "MARK_WORDS", mark_words)
    rows = [(f"k{i % 450}", "a", i % 7 or None) for i in range(500)] + [
        ("hot", "a", 1)
    ] * 300
    rows += [(None, "b", 1), ("b", None, 2), (None, None, None), (None, None, 3)]
    versions_by_key = defaultdict(list)
    for *key, version in rows:
        versions_by_key[tuple(key)].append(version)
    expected = [
        {
            "x": x,
            "y": y,
            "version": max(versions, key=lambda version: version or 0),
            "copies": len(versions),
        }
        for (x, y), versions in versions_by_key.items()
    ]
    df = spark.createDataFrame(rows, "x string, y string, version int").withColumn(
        "unused", lit(0)
    )
    assert_same_rows(
        deduplicate.get_latest_rows(df, ["x", "y"], ["version", "x"], stored=True),
        expected,
    )


def test_finds_duplicate_hashes_across_runs_and_partitions(spark, monkeypatch):
    monkeypatch.setattr(hashes, "RUN_LENGTH", 1)
    hashed_df = spark.range(50_000, numPartitions=2).select(
        xxhash64(col("id") % 49_990).alias("value")
    )
    boundaries = [-(2**63), -1, 0, 2**56, 2**63 - 1]
    edge_cases_df = spark.createDataFrame(
        [(value,) for value in [*boundaries, *[7] * 100, *boundaries, 2**63 - 2]],
        "value bigint",
    )
    first_ten_hashes = collect_sorted_column(
        spark.range(10).select(xxhash64("id").alias("value")), "value"
    )
    duplicates_df = hashes.find_duplicate_hashes(
        hashed_df.union(edge_cases_df), col("value")
    )
    assert collect_sorted_column(duplicates_df, "digest") == sorted(
        [*first_ten_hashes, *boundaries, 7]
    )
    assert hashes.find_duplicate_hashes(
        hashed_df.filter("value = 0"), col("value")
    ).isEmpty()


def test_key_checks_distinguish_hash_collisions_from_duplicates(spark, monkeypatch):
    def create_keys_df(*values):
        return spark.createDataFrame([(value,) for value in values], "key string")

    with pytest.raises(KeyTestFailed, match="1 null rows, 0 repeated keys"):
        require_primary_key(create_keys_df("a", "", None), "key")
    with pytest.raises(KeyTestFailed, match="2 null rows, 1 repeated keys"):
        require_primary_key(create_keys_df("a", "a", "a", "b", None, None), "key")
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(1).cast("bigint"))
    assert tuple(
        count_key_failures(create_keys_df("a", "b"), "key", expect_unique=True).first()
    ) == (2, 0, 0)


@pytest.mark.parametrize("job", ["stage_orders", "stage_kiosk", "stage_payments"])
def test_large_table_staging_matches_reference_sql(spark, folders, job):
    assert_same_rows(
        JOBS[job](spark, folders["awkward"]),
        run_reference_sql(JOBS[job], folders["awkward"]),
    )
