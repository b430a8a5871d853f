"""Test ad hoc loads of files outside the configured feeds. The truncated file is synthetic."""

import pytest

from tests.support import assert_same_rows, collect_sorted_column, collect_rows
from tillproof.cli import main
from tillproof.plans.ingest.one_off import load_table, read_csv, read_json

PRICES_CSV = 'Item No.,Unit Price\r\n007,"$1,200"\r\n"two\nlines",N/A\r\n'


@pytest.mark.parametrize("above", ["", 'Price list "draft\n\n'])
def test_csv_is_read_as_strings_with_or_without_preamble(spark, tmp_path, above):
    (tmp_path / "prices.csv").write_bytes(f"{above}{PRICES_CSV}".encode())
    prices_df = read_csv(spark, str(tmp_path / "*.csv"), skip_lines=above.count("\n"))
    assert collect_rows(prices_df) == [
        {"Item No.": "007", "Unit Price": "$1,200"},
        {"Item No.": "two\nlines", "Unit Price": None},
    ]


def test_json_schema_is_inferred_and_malformed_file_raises(spark, tmp_path):
    (tmp_path / "list.json").write_text(
        '[{"id": 1},\n {"id": 2, "tag": {"name": "a"}}]'
    )
    (tmp_path / "bare.json").write_text('{"id": 3}')
    expected = [
        {"id": 1, "tag": None},
        {"id": 2, "tag": {"name": "a"}},
        {"id": 3, "tag": None},
    ]
    assert_same_rows(read_json(spark, str(tmp_path)), expected)
    (tmp_path / "cut.json").write_text('[{"id": 4}, {"id"')
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        collect_rows(read_json(spark, str(tmp_path)))


def test_load_table_appends_and_requires_overwrite_for_new_columns(spark, warehouse):
    load_table(spark.range(2), warehouse, "numbers")
    assert collect_sorted_column(
        load_table(spark.range(1), warehouse, "numbers"), "id"
    ) == [0, 0, 1]
    extra_column_df = spark.range(1).selectExpr("id", "7 AS weight")
    with pytest.raises(ValueError, match="weight"):
        load_table(extra_column_df, warehouse, "numbers")
    assert collect_sorted_column(
        load_table(extra_column_df, warehouse, "numbers", replace=True), "weight"
    ) == [7]


def test_cli_loads_and_profiles_ad_hoc_file(spark, tmp_path, warehouse, capsys):
    (tmp_path / "prices.csv").write_bytes(PRICES_CSV.encode())
    assert (
        main(
            [
                "load-table",
                "prices",
                str(tmp_path / "prices.csv"),
                "--warehouse",
                warehouse,
            ]
        )
        == 0
    )
    assert main(["profile-table", "prices", "--data", f"{warehouse}/raw"]) == 0
    assert (
        "|UnitPrice|2|string|2|1|50.0|0|1|6|6|decimal|0|"
        in capsys.readouterr().out.replace(" ", "")
    )
