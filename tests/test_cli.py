"""End-to-end CLI tests against files on disk."""

import json
import re
from pathlib import Path

import pytest

from tests.support import write_landed_files, make_landed_file
from tillproof.cli import main
from tillproof.jobs import JOBS

SALE = {"transaction_id": "T-1", "timestamp": "2026-02-03T10:00:00Z", "total": 4.5}
EVENT = {
    "id": "E-1",
    "type": "payment_intent.succeeded",
    "data": {"object": {"amount": 450}},
}
REPORT = "Oak Report - February 03, 2026\n\nPlan ID,Plan Name,Swipes,Date\nP1,Open,5,\n,,,\nTotal Swipes,,5,\n"


@pytest.fixture
def landing(spark, tmp_path) -> Path:
    data_dir = tmp_path / "landing"
    write_landed_files(
        data_dir,
        "order_files",
        [
            make_landed_file(
                1, "o_2026_02_09.csv", "Order ID,Order Date,Total\nO-1,02/09/2026,40\n"
            )
        ],
    )
    write_landed_files(
        data_dir,
        "kiosk_files",
        [make_landed_file(1, "k_2026_02_03.json", json.dumps([SALE]))],
    )
    write_landed_files(
        data_dir,
        "payment_files",
        [make_landed_file(1, "p_2026_02_03.json", json.dumps([EVENT]))],
    )
    write_landed_files(
        data_dir, "hall_reports", [make_landed_file(1, "s_2026_02_03.csv", REPORT)]
    )
    return data_dir


def read_stdout(capsys) -> str:
    return capsys.readouterr().out.replace(" ", "")


def test_list_prints_all_jobs(capsys):
    assert main(["list"]) == 0
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_documentation_lists_all_jobs():
    docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert re.findall(r"^\| \[(\w+)\]", docs, re.MULTILINE) == list(JOBS)


def test_validate_reports_results_and_sets_exit_code_without_loading(
    landing, tmp_path, capsys
):
    assert main(["validate", "--data", str(landing)]) == 0
    assert "|all|4|0|true|" in read_stdout(capsys)
    # Add a deliberately truncated JSON file.
    write_landed_files(
        landing, "kiosk_files", [make_landed_file(2, "k_2026_02_04.json", "[{")]
    )
    assert main(["validate", "--data", str(landing)]) == 1
    output = read_stdout(capsys)
    for row in (
        "|k_2026_02_04.json|is_list|false|",
        "|kiosk|2|1|false|",
        "|orders|1|0|true|",
    ):
        assert row in output
    assert list(tmp_path.iterdir()) == [landing]


def test_loaded_tables_can_be_profiled_with_custom_settings(
    landing, tmp_path, warehouse, capsys
):
    assert main(["load", "--data", str(landing), "--warehouse", warehouse]) == 0
    assert main(["load-reports", "--data", str(landing), "--warehouse", warehouse]) == 0
    output = read_stdout(capsys)
    assert "|swipes|1|1|s_2026_02_03.csv|loaded|1|" in output
    assert "|swipes|NULL|1|NULL|missing|NULL|2026-02-04|" in output

    (tmp_path / "strict.toml").write_text("[rules]\nmax_amount = 30\n")
    options = [
        "--settings",
        str(tmp_path / "strict.toml"),
        "--today",
        "2026-02-08",
        "--csv",
        str(tmp_path / "out"),
    ]
    assert (
        main(["run", "order_business_rules", "--data", f"{warehouse}/raw", *options])
        == 0
    )
    (csv_path,) = (tmp_path / "out").glob("*.csv")
    assert csv_path.read_text().splitlines()[1] == "0,1,1,0,0,0,1,1"


def test_sql_queries_input_and_warehouse_tables(spark, folders, warehouse, capsys):
    options = ["--data", folders["awkward"], "--warehouse", warehouse]
    assert main(["run", "stage_payments", *options]) == 0
    query = """
        SELECT count(*) = (SELECT sum(copies) FROM staging.payments) AS all_staged
        FROM feed_readings WHERE feed = 'payments' AND NOT blank_id
    """
    assert main(["sql", query, *options]) == 0
    assert "|all_staged|\n+----------+\n|true|" in read_stdout(capsys)


def test_reloading_reports_with_skip_lines_leaves_replaced_folders_unused(
    spark, tmp_path, warehouse, capsys
):
    write_landed_files(
        tmp_path,
        "hall_reports",
        [make_landed_file(1, "s_2026_02_03.csv", f"Confidential\n{REPORT}")],
    )
    options = [
        "load-reports",
        "--by-name",
        "--replace",
        "--data",
        str(tmp_path),
        "--warehouse",
        warehouse,
    ]
    assert main(options) == 0
    assert "|no_lines|0|" in read_stdout(capsys)
    replaced_dirs = {
        str(path) for path in Path(warehouse).glob("raw/hall_swipes/[!_]*")
    }
    assert main([*options, "--skip-lines", "3"]) == 0
    assert "|loaded|2|" in read_stdout(capsys)
    assert main(["unused-folders", "--warehouse", warehouse]) == 0
    assert set(capsys.readouterr().out.splitlines()) == replaced_dirs


def test_load_window_respects_today_option(landing, warehouse, capsys):
    assert (
        main(
            [
                "load",
                "--data",
                str(landing),
                "--warehouse",
                warehouse,
                "--today",
                "2026-02-11",
            ]
        )
        == 0
    )
    assert "|k_2026_02_03.json|ignored|0|" in read_stdout(capsys)


def test_daily_pipeline_initializes_empty_warehouse(landing, warehouse, capsys):
    assert main(["daily", "--data", str(landing), "--warehouse", warehouse]) == 0
    assert "|kiosk|0|1|1|0|0|true|" in read_stdout(capsys)
    assert {"raw", "staging"} <= {path.name for path in Path(warehouse).iterdir()}


def test_failed_model_test_sets_exit_code(spark, folders, warehouse, capsys):
    options = ["--data", folders["awkward"], "--warehouse", warehouse]
    assert main(["run-models", *options]) == 0
    assert main(["test-models", *options]) == 1
    assert "|keyed_orders|order_id|not_null|view|" in read_stdout(capsys)


def test_custom_models_are_built_and_queryable_with_sql(
    spark, folders, tmp_path, warehouse, capsys
):
    (tmp_path / "models.toml").write_text(
        '[models.plans]\nsql = "SELECT count(*) AS listed FROM {meal_plans}"\n'
    )
    options = [
        "--data",
        folders["awkward"],
        "--warehouse",
        warehouse,
        "--project",
        str(tmp_path / "models.toml"),
    ]
    assert main(["run-models", *options]) == 0
    spark.catalog.dropTempView("plans")
    assert main(["sql", "SELECT listed FROM plans", *options]) == 0
    assert "|4|" in read_stdout(capsys)


@pytest.mark.parametrize(
    "text",
    ["[rule]\nmax_amount = 5", "[rules]\nmax_amont = 5", "[calendar]\nload_days = 0"],
)
def test_rejects_invalid_settings(tmp_path, capsys, text):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(SystemExit):
        main(
            [
                "validate",
                "--data",
                str(tmp_path),
                "--settings",
                str(tmp_path / "settings.toml"),
            ]
        )
    assert "unusable settings" in capsys.readouterr().err


def test_missing_input_and_missing_warehouse_are_reported(
    spark, tmp_path, warehouse, capsys
):
    assert main(["load", "--data", str(tmp_path), "--warehouse", warehouse]) == 2
    assert "no file of the orders feed" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["run", "stage_orders", "--data", str(tmp_path)])
