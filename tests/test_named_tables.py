"""Test attaching a warehouse by path alone and streaming the rows appended by batch loads."""

import json
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    Stopped,
    collect_sorted_column,
    create_dataframes,
    make_landed_file,
)
from tillproof.plans.ingest.loads import load_kiosk_files
from tillproof.plans.ingest.raw_tables import raw_table
from tillproof.plans.modeling.models import build_and_test_models
from tillproof.storage import catalog
from tillproof.storage.warehouse import STAGING, Warehouse
from tillproof.streaming.kiosk import stream_kiosk_hourly_sales


def test_new_session_finds_tables_and_views_and_sees_later_writes(
    spark, tmp_path, warehouse
):
    loaded_at = datetime(2026, 2, 9, 12)
    orders = pa.table(
        {
            "order_id": ["O-1", None],
            "loaded_at": pa.array([loaded_at] * 2, pa.timestamp("us")),
        }
    )
    pq.write_table(orders, tmp_path / "order_rows.parquet")
    store = Warehouse(spark, warehouse)
    table = raw_table(spark, str(tmp_path), store, "order_rows")
    build_and_test_models(spark, f"{warehouse}/raw", warehouse)
    union_sql = "SELECT order_id FROM staging.keyed_orders UNION ALL SELECT order_id FROM raw.order_rows"
    store.define_view(STAGING, "all_ids", union_sql)
    store.define_view(STAGING, "orphan", "SELECT * FROM raw.nowhere")

    session = spark.newSession()
    assert Warehouse(session, warehouse).attach() == {
        "raw.order_rows": "table",
        "staging.base_orders": "table",
        "staging.keyed_orders": "view",
        "staging.all_ids": "view",
    }
    assert (
        collect_sorted_column(session.sql("SELECT * FROM raw.order_rows"), "loaded_at")
        == [loaded_at] * 2
    )
    table.append(
        create_dataframes(spark, order_rows=[{"order_id": "O-2"}])["order_rows"]
    )
    assert collect_sorted_column(
        session.sql("SELECT * FROM staging.all_ids"), "order_id"
    ) == ["O-1", "O-1", "O-2", None]

    assert Warehouse(session, str(tmp_path / "another")).attach() == {}
    assert not session.catalog.tableExists("raw.order_rows")


def test_externally_created_schema_is_not_modified(spark, tmp_path):
    spark.sql("CREATE SCHEMA theirs")
    spark.sql("CREATE VIEW theirs.numbers AS SELECT 1 AS number")
    with pytest.raises(ValueError, match="theirs"):
        catalog.claim_datasets(spark, ["theirs"], str(tmp_path))
    assert spark.catalog.tableExists("theirs.numbers")


def test_stream_reads_committed_appends_once_and_skips_interrupted_appends(
    spark, warehouse, stop_at_write
):
    def load_sale(file_id: int, total: int) -> None:
        sale = json.dumps(
            {
                "transaction_id": f"T-{file_id}",
                "timestamp": "2026-02-03T10:00:00Z",
                "total": total,
            }
        )
        load_kiosk_files(
            spark,
            create_dataframes(
                spark, kiosk_files=[make_landed_file(file_id, "k.json", sale)]
            ),
            warehouse,
        )

    def collect_revenue() -> list:
        return collect_sorted_column(
            stream_kiosk_hourly_sales(spark, f"{warehouse}/raw", warehouse), "revenue"
        )

    load_sale(1, 1)
    stop_at_write(1)
    with pytest.raises(Stopped):
        load_sale(2, 20)
    assert collect_revenue() == [1]
    load_sale(3, 300)
    assert collect_revenue() == [301]
