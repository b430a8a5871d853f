"""Writing test tables, and comparing results as bags of plain Python rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillproof.operators import joins
from tillproof.settings import DEFAULTS
from tillproof.sources.schemas import LANDED_FILES_SCHEMA, RAW_TABLES, TABLES
from tillproof.sql_statements import get_job_sql

SCHEMAS = {
    **TABLES,
    **{feed.files: LANDED_FILES_SCHEMA for feed in DEFAULTS.feeds.values()},
    "master_files": StructType(
        [LANDED_FILES_SCHEMA["file_name"], LANDED_FILES_SCHEMA["content"]]
    ),
}


class Stopped(Exception):
    """Stands in for a run that is killed."""


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Make joins go the way they would on large tables: no lookup is broadcast, and hot keys are sliced."""
    with (
        session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        patch.multiple(
            joins, MAX_BROADCAST_FILE_BYTES=0, MAX_BROADCAST_ROWS=0, ROWS_PER_SLICE=5
        ),
    ):
        yield


def to_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """The rows under the table's schema. Absent columns are null, and times without a zone are UTC."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def write_tables(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def write_partitioned(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Like :func:`write_tables`, with the raw tables in partition folders: swipes by site, others by a new column."""
    write_tables(
        folder, {name: rows for name, rows in tables.items() if name not in RAW_TABLES}
    )
    for name in RAW_TABLES:
        table = to_arrow_table(name, tables[name])
        table = table.append_column(
            "day",
            pa.array(f"2026-02-0{1 + number % 3}" for number in range(len(table))),
        )
        pq.write_to_dataset(
            table,
            folder / f"{name}.parquet",
            ["day", "site_id"] if name == "hall_swipes" else ["day"],
        )
    return str(folder)


def write_landed_files(folder: Path, name: str, files: Iterable[Mapping]) -> None:
    """Write rows of a table of landed files as real files."""
    for file in files:
        path = (
            folder
            / name
            / f"site_id={file['site_id']}"
            / f"file_id={file['file_id']}"
            / file["file_name"]
        )
        path.parent.mkdir(parents=True)
        path.write_bytes((file["content"] or "").encode())


def make_landed_file(
    file_id: int, file_name: str, content: str | None, site_id: int = 1
) -> dict:
    arrived_at = datetime(2026, 2, 10, 9)
    return dict(
        zip(
            LANDED_FILES_SCHEMA.names,
            (file_id, site_id, file_name, arrived_at, content),
        )
    )


def create_dataframes(
    spark: SparkSession, **tables: Iterable[Mapping]
) -> dict[str, DataFrame]:
    return {
        name: spark.createDataFrame(to_arrow_table(name, rows))
        for name, rows in tables.items()
    }


@cache
def read_rows(data: str, name: str) -> list[dict]:
    return _to_python_rows(pq.read_table(f"{data}/{name}.parquet"))


def collect_rows(result: DataFrame) -> list[dict]:
    return _to_python_rows(result.toArrow())


def collect_sorted_column(result: DataFrame, name: str) -> list:
    """The values of one column in ascending order, nulls last."""
    return sorted(
        (row[name] for row in collect_rows(result)),
        key=lambda value: (value is None, value),
    )


def run_reference_sql(job, data: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data).glob("*.parquet"):
            if path.stem in SCHEMAS:
                connection.read_parquet(str(path)).create_view(path.stem)
        cursor = connection.execute(get_job_sql(job))
        columns = [column[0] for column in cursor.description]
        return [dict(zip(columns, row)) for row in cursor.fetchall()]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: Iterable[Mapping]
) -> None:
    """The same columns and the same rows in any order, with doubles equal to nine digits."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    left = sorted(actual, key=_sort_key)
    right = sorted(expected, key=_sort_key)
    for got, wanted in zip(left, right):
        assert list(got) == list(wanted)
        assert all(
            map(_values_match, got.values(), wanted.values())
        ), f"\n{got}\nis not\n{wanted}"
    assert len(left) == len(right)


def _to_python_rows(table: pa.Table) -> list[dict]:
    def plain(value):
        is_zoned = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_zoned else value

    return [
        {name: plain(value) for name, value in row.items()} for row in table.to_pylist()
    ]


def _sort_key(row: Mapping) -> list:
    """Exact values first, so that rounding in a double can't change the order."""
    doubles = [round(value, 6) for value in row.values() if isinstance(value, float)]
    exact = [
        value + 0 if isinstance(value, Decimal) else value for value in row.values()
    ]
    return [[repr(value) for value in exact if not isinstance(value, float)], doubles]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
