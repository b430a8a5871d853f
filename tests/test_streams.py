"""Streaming output is independent of arrival order, batching, interruptions and replays."""

import json
import random
from dataclasses import replace
from pathlib import Path
from queue import Queue

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQueryListener

from tests import awkward, expected_files
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    write_landed_files,
    make_landed_file,
    collect_rows,
    run_reference_sql,
    write_tables,
)
from tillproof.jobs import JOBS
from tillproof.settings import DEFAULTS
from tillproof.sql_statements import get_job_sql

INPUTS = {
    "stream_kiosk_landing": ["kiosk_files"],
    "stream_kiosk_hourly_sales": ["kiosk_txns"],
    "stream_quality_monitor": ["kiosk_txns"],
    "stream_payment_status": ["payment_events"],
    "stream_unmatched_payments": ["payment_events", "order_rows"],
}
ONE_FILE_PER_BATCH = replace(DEFAULTS, max_files_per_batch=1)


def write_input_parts(folder: Path, table_names: list[str], *parts: int) -> None:
    """Shuffle each table, split it into three parts and write the requested parts as Parquet files."""
    for name in table_names:
        rows = awkward.tables()[name]
        shuffled = random.Random(name).sample(rows, len(rows))
        (folder / f"{name}.parquet").mkdir(exist_ok=True)
        for part in parts:
            pq.write_table(
                to_arrow_table(name, shuffled[part::3]),
                folder / f"{name}.parquet" / f"{part}.parquet",
            )


def delete_last_checkpoint_commit(warehouse: str) -> None:
    """Simulate a crash after the table is updated but before the batch is committed to the checkpoint."""
    (commits_dir,) = Path(warehouse).rglob("commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", INPUTS)
def test_stream_recovers_from_failures_before_and_after_sink_write(
    spark, folders, tmp_path, warehouse, stop_at_write, name
):
    job, full_data = JOBS[name], folders["awkward"]
    data = write_tables(tmp_path, {"locations": awkward.tables()["locations"]})
    write_input_parts(tmp_path, INPUTS[name], 0, 1)
    stop_at_write(2)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job(spark, data, warehouse, ONE_FILE_PER_BATCH)
    partial_rows = collect_rows(job(spark, data, warehouse, ONE_FILE_PER_BATCH))

    delete_last_checkpoint_commit(warehouse)
    write_input_parts(tmp_path, INPUTS[name], 2)
    expected = (
        run_reference_sql(job, full_data)
        if get_job_sql(job)
        else list(getattr(expected_files, name)(full_data))
    )
    assert_same_rows(job(spark, data, warehouse, ONE_FILE_PER_BATCH), expected)
    assert any(row not in expected for row in partial_rows)


def test_kiosk_stream_reads_folder_and_deduplicates_by_lowest_file_id(
    spark, tmp_path, warehouse
):
    def run_stream(*files):
        write_landed_files(tmp_path, "kiosk_files", files)
        rows = collect_rows(
            JOBS["stream_kiosk_landing"](spark, str(tmp_path), warehouse)
        )
        return {row["transaction_id"]: row["file_id"] for row in rows}

    def make_sales_json(*txn_ids):
        return json.dumps([{"transaction_id": txn_id} for txn_id in txn_ids])

    (tmp_path / "kiosk_files").mkdir()
    assert run_stream() == {}
    # The second file is deliberately truncated.
    assert run_stream(
        make_landed_file(5, "k.json", make_sales_json("a", "b")),
        make_landed_file(6, "k.json", make_sales_json("x")[:-1]),
    ) == {"a": 5, "b": 5}
    assert run_stream(
        make_landed_file(2, "k.json", make_sales_json("b")),
        make_landed_file(9, "k.json", make_sales_json("a", "c")),
    ) == {"a": 5, "b": 2, "c": 9}


def test_listener_receives_quality_monitor_alerts(spark, folders):
    alert_counts = Queue()

    class Listener(StreamingQueryListener):
        onQueryStarted = onQueryTerminated = staticmethod(lambda event: None)

        def onQueryProgress(self, event):
            if metrics := event.progress.observedMetrics.get("kiosk_load_quality"):
                alert_counts.put(metrics.alerts)

    listener = Listener()
    spark.streams.addListener(listener)
    try:
        loads = collect_rows(JOBS["stream_quality_monitor"](spark, folders["awkward"]))
        assert alert_counts.get(timeout=30) == sum(load["alert"] for load in loads) > 0
    finally:
        spark.streams.removeListener(listener)
