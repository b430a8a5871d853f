"""Table writes are atomic, and temporary data is stored in the shared checkpoint directory."""

import csv
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length
from pyspark.sql.types import StructType

from tests.support import Stopped, collect_sorted_column, collect_rows
from tillproof.storage.filesystem import Location
from tillproof.storage.layouts import PartitionSpec
from tillproof.storage.scratch import materialized, get_checkpoint_dir
from tillproof.storage.stored_table import StoredTable
from tillproof.storage.warehouse import export_csv


def partition_by_initial() -> PartitionSpec:
    return PartitionSpec("initial", F.ascii("key"))


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table"))


@pytest.fixture
def rows(spark):
    def make_df(**values):
        values_sql = ", ".join(f"('{key}', {value})" for key, value in values.items())
        return spark.sql(
            f"SELECT nullif(key, 'none') AS key, value FROM VALUES {values_sql} AS rows(key, value)"
        )

    return make_df


def test_missing_table_error_includes_table_name(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError, match="a table"):
        table.read()


def test_append_adds_rows_and_replace_overwrites_with_snapshot_isolation(table, rows):
    table.append(rows(a=1))
    table.append(rows(a=2).select("value", "key"))
    snapshot_df = table.read()
    table.replace(rows(b=3))
    assert collect_sorted_column(snapshot_df, "value") == [1, 2]
    assert collect_sorted_column(table.read(), "value") == [3]


def test_upsert_replaces_all_matching_rows_including_null_keys(table, rows):
    table.replace(rows(a=1, b=2, none=3).union(rows(a=4)))
    table.upsert(rows(a=5, none=6), ["key"], partition_by_initial())
    table.upsert(rows(c=7, none=8), ["key"], partition_by_initial())
    assert collect_sorted_column(table.read(), "value") == [2, 5, 7, 8]
    table.append(rows(a=9))
    assert collect_sorted_column(table.read(), "value") == [2, 5, 7, 8, 9]


def test_small_upserts_neither_read_nor_rewrite_other_partitions(spark, table, rows):
    table.upsert(rows(old=1), ["key"], partition_by_initial())
    (untouched_file,) = Path(table.folder.path).rglob("*.parquet")
    content = untouched_file.read_bytes()
    checkpoint_dir = Location(spark, get_checkpoint_dir(spark))
    # Corrupt the file so that any attempt to read it fails.
    untouched_file.write_bytes(bytes(len(content)))
    checkpoints_before = set(checkpoint_dir.names())
    for value in range(20):
        table.upsert(
            rows(new=100 + value, **{f"n{value}": value}),
            ["key"],
            partition_by_initial(),
            tag=str(value),
        )
    untouched_file.write_bytes(content)
    assert collect_sorted_column(table.read(), "value") == [0, 1, *range(1, 20), 119]
    assert len(table.read().inputFiles()) == 2 and any(
        untouched_file.name in file for file in table.read().inputFiles()
    )
    assert set(checkpoint_dir.names()) == checkpoints_before
    assert table.tag() == "19"


def test_upsert_handles_appended_rows_and_partition_spec_changes(table, rows):
    table.upsert(rows(a=1, b=2), ["key"], partition_by_initial())
    table.append(rows(a=3, bb=4))
    table.upsert(rows(a=5), ["key"], partition_by_initial())
    assert collect_sorted_column(table.read(), "value") == [2, 4, 5]
    table.upsert(rows(bb=6), ["key"], PartitionSpec("length", length("key")))
    assert collect_sorted_column(table.read(["1"]), "value") == [2, 5]
    assert collect_sorted_column(table.read(), "value") == [2, 5, 6]


def test_next_read_recovers_append_interrupted_after_commit(table, rows, monkeypatch):
    table.replace(rows(a=1))
    with monkeypatch.context() as patch:
        patch.setattr(Location, "move_once", lambda source, target: None)
        table.append(rows(a=2))
    assert collect_sorted_column(table.read(), "value") == [1, 2]


@pytest.mark.parametrize("write", ["replace", "append", "upsert"])
def test_interrupted_write_leaves_table_unchanged(table, rows, stop_at_write, write):
    table.replace(rows(a=1), ledger=rows(file=1))
    stop_at_write(1)
    with pytest.raises(Stopped):
        getattr(table, write)(
            rows(a=2),
            *((["key"], partition_by_initial()) if write == "upsert" else ()),
            ledger=rows(file=2),
        )
    assert (
        collect_sorted_column(table.read(), "value")
        == collect_sorted_column(table.ledger("value int"), "value")
        == [1]
    )


def test_rows_that_fail_their_audit_are_not_published(table, rows):
    def fail_audit(staged_df):
        raise ValueError(collect_sorted_column(staged_df, "value"))

    table.replace(rows(a=1))
    with pytest.raises(ValueError, match="2"):
        table.replace_if(rows(a=2), fail_audit)
    assert collect_sorted_column(table.read(), "value") == [1]


def test_concurrent_commit_of_same_version_fails(spark, table, rows):
    concurrent_writer = StoredTable(spark, table.folder.path)
    with pytest.raises(FileExistsError):
        table.replace_if(rows(a=1), lambda _: concurrent_writer.replace(rows(a=2)))
    assert collect_sorted_column(table.read(), "value") == [2]


def test_adopt_does_not_copy_or_modify_external_data(table, rows, tmp_path):
    rows(a=1).write.parquet(str(tmp_path / "history"))
    files_before = sorted((tmp_path / "history").iterdir())
    table.adopt(
        str(tmp_path / "history"),
        StructType.fromDDL("key string, value int, file_id bigint"),
    )
    assert not list(Path(table.folder.path).rglob("*.parquet"))
    assert collect_rows(table.read()) == [{"key": "a", "value": 1, "file_id": None}]
    table.upsert(rows(a=2), ["key"], partition_by_initial())
    assert sorted((tmp_path / "history").iterdir()) == files_before


def test_table_is_intact_after_relocation_without_unused_folders(
    spark, table, rows, tmp_path
):
    table.replace(rows(a=1))
    table.replace(rows(a=2, b=3), ledger=rows(file=1))
    table.upsert(rows(a=4), ["key"], partition_by_initial())
    table.upsert(rows(b=3), ["key"], partition_by_initial())
    unused_folders = table.unused_folders()
    assert len(unused_folders) == 3

    def ignore_unused(folder, names):
        return [name for name in names if f"{folder}/{name}" in unused_folders]

    shutil.copytree(table.folder.path, tmp_path / "moved", ignore=ignore_unused)
    moved_table = StoredTable(spark, str(tmp_path / "moved"))
    assert moved_table.version() == 4
    assert all("/moved/" in file for file in moved_table.read().inputFiles())
    assert collect_sorted_column(moved_table.read(), "value") == [3, 4]
    assert collect_sorted_column(moved_table.ledger("value int"), "value") == [1]


def test_materialized_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark, rows):
    with materialized(spark, rows(a=1)) as materialized_df:
        file = Location(spark, materialized_df.inputFiles()[0])
        assert file.uri().startswith(Location(spark, get_checkpoint_dir(spark)).uri())
        assert file.exists()
    assert not file.exists()


def test_csv_export_round_trips_with_a_standard_reader(spark, tmp_path):
    df = spark.sql(
        "SELECT ' a,\"b\"\\nc ' AS text, TIMESTAMP '2026-02-03 10:00:00Z' AS moment"
    )
    export_csv(df, str(tmp_path / "out"))
    (csv_path,) = (tmp_path / "out").glob("*.csv")
    with csv_path.open(newline="") as csv_file:
        assert list(csv.DictReader(csv_file)) == [
            {"text": ' a,"b"\nc ', "moment": "2026-02-03T10:00:00.000000Z"}
        ]
