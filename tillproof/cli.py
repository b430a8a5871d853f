"""Command-line interface. Exits with 1 if files or models fail their checks, and with 2 if input is missing."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillproof.jobs import JOB_GROUPS, JOBS
from tillproof.operators.columns import infer_types, profile_columns
from tillproof.operators.key_tests import KeyTestFailed
from tillproof.plans.calling import call_job, writes_to_warehouse
from tillproof.plans.ingest import loads, one_off, validation
from tillproof.plans.modeling import models
from tillproof.plans.routines import daily, refresh, report
from tillproof.session import build_session
from tillproof.settings import Settings, load_settings
from tillproof.sources.tables import MissingInput, read_as_stored
from tillproof.storage.scratch import materialized
from tillproof.storage.warehouse import Warehouse, export_csv
from tillproof.views import register_views

Parser = argparse.ArgumentParser
Options = argparse.Namespace
Command = Callable[[SparkSession, Options, Settings], bool]

_FOLDER_OPTIONS = {
    "--data": "folder of the input tables and landed files",
    "--warehouse": "folder of the written tables",
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command is None:
        _list_jobs()
        return 0
    if (
        options.command is _run
        and writes_to_warehouse(JOBS[options.job])
        and not options.warehouse
    ):
        parser.error(f"{options.job} writes tables, so it needs --warehouse")

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillproof").setLevel(logging.INFO)
    try:
        settings = load_settings(options.settings, options.today)
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"unusable settings: {error}")
    try:
        return (
            0
            if options.command(build_session(options.master), options, settings)
            else 1
        )
    except (KeyTestFailed, MissingInput) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2 if isinstance(error, MissingInput) else 1


def _build_parser() -> Parser:
    parser = Parser(
        prog="tillproof", description="Load, validate, profile and score dining feeds."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser(
        "list", help="List the jobs that 'run' can start."
    ).set_defaults(command=None)

    def add_command(
        name: str,
        command: Command,
        required: Sequence[str] = tuple(_FOLDER_OPTIONS),
        optional: Sequence[str] = (),
    ) -> Parser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag in (*required, *optional):
            subparser.add_argument(
                flag, required=flag in required, help=_FOLDER_OPTIONS[flag]
            )
        subparser.add_argument(
            "--settings",
            help="TOML file with the settings that differ from the defaults",
        )
        subparser.add_argument(
            "--today",
            type=date.fromisoformat,
            help="the date to judge by, as YYYY-MM-DD",
        )
        subparser.add_argument(
            "--master", help="Spark master; by default spark-submit decides"
        )
        subparser.add_argument("--csv", help="new folder to export the whole result to")
        subparser.add_argument(
            "--rows", type=int, default=40, help="rows of the result to print"
        )
        return subparser

    add_command(
        "run", _run, required=["--data"], optional=["--warehouse"]
    ).add_argument("job", choices=JOBS, metavar="JOB")
    sql_parser = add_command(
        "sql", _sql, required=[], optional=["--data", "--warehouse"]
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--project",
        help="TOML file of models to offer as well, as they were last built",
    )
    add_command("validate", _validate, required=["--data"])
    add_command("load", _load)
    reports_parser = add_command("load-reports", _load_reports)
    reports_parser.add_argument(
        "--by-name",
        action="store_true",
        help="ignore titles, keep blank lines and append",
    )
    reports_parser.add_argument(
        "--replace",
        action="store_true",
        help="with --by-name: replace the table instead",
    )
    reports_parser.add_argument(
        "--skip-lines",
        type=int,
        help="lines above the header, if not as in the settings",
    )
    table_parser = add_command("load-table", _load_table, required=["--warehouse"])
    table_parser.add_argument("table")
    table_parser.add_argument("files", help="a file, folder or pattern")
    table_parser.add_argument("--format", choices=["csv", "json"], default="csv")
    table_parser.add_argument(
        "--skip-lines", type=int, default=0, help="lines above a CSV header"
    )
    table_parser.add_argument(
        "--replace", action="store_true", help="replace the table instead of appending"
    )
    add_command("profile-table", _profile_table, required=["--data"]).add_argument(
        "table"
    )
    for name, command in (("run-models", _run_models), ("test-models", _test_models)):
        add_command(name, command).add_argument(
            "--project", help="TOML file of models; by default the order models"
        )
    add_command("daily", _daily)
    add_command("refresh", _refresh).add_argument(
        "--run-id", help="name of the run to start or resume; by default by date"
    )
    add_command("report", _report)
    add_command("unused-folders", _unused_folders, required=["--warehouse"])
    return parser


def _list_jobs() -> None:
    for title, jobs in JOB_GROUPS.items():
        print(f"\n{title}")
        for job in jobs:
            print(f"  {job.__name__:<34}{inspect.getdoc(job).splitlines()[0]}")


def _run(spark: SparkSession, options: Options, settings: Settings) -> bool:
    """Run one job by name."""
    _output_result(
        call_job(JOBS[options.job], spark, options.data, options.warehouse, settings),
        options,
    )
    return True


def _sql(spark: SparkSession, options: Options, settings: Settings) -> bool:
    """Run a Spark SQL statement over the tables. SHOW VIEWS and SHOW VIEWS IN raw list them."""
    register_views(spark, options.data or {}, options.warehouse)
    if options.project:
        project = models.read_project(options.project)
        models.run_models(
            spark,
            options.data or {},
            Warehouse(spark, options.warehouse),
            project,
            rebuild=False,
        )
    _output_result(spark.sql(options.statement), options)
    return True


def _validate(spark: SparkSession, options: Options, settings: Settings) -> bool:
    """Validate every landed file and report results per feed and overall. Nothing is loaded."""
    with materialized(
        spark, validation.file_verdicts(spark, options.data, settings)
    ) as results_df:
        if results_df.isEmpty():
            raise MissingInput(f"no landed files in {options.data}")
        _output_result(
            validation.explode_checks(results_df),
            options,
            "passed",
            "feed",
            "file_id",
            "check",
        )
        summary_df = validation.summarize_validation(results_df)
        summary_df.orderBy(col("feed") == "all", "feed").show()
        return _all_passed(summary_df)


def _load(spark: SparkSession, options: Options, settings: Settings) -> bool:
    """Load the order, kiosk and payment files within the load window into the raw dataset."""
    load_report_df = loads.load_standard_feeds(
        spark, options.data, options.warehouse, settings
    )
    _output_result(
        load_report_df, options, "status != 'rejected'", "status", "feed", "file_id"
    )
    return True


def _load_reports(spark: SparkSession, options: Options, settings: Settings) -> bool:
    """Load the dining hall reports into the raw dataset."""
    if options.skip_lines is not None:
        feed = dataclasses.replace(
            settings.feeds["swipes"], header_line=options.skip_lines + 1
        )
        settings = dataclasses.replace(
            settings, feeds={**settings.feeds, feed.name: feed}
        )
    if options.by_name:
        loads.load_hall_reports_by_name(
            spark, options.data, options.warehouse, settings, options.replace
        )
    else:
        loads.load_hall_reports(spark, options.data, options.warehouse, settings)
    load_report_df = loads.hall_load_report(
        spark, options.data, options.warehouse, settings
    )
    _output_result(
        load_report_df, options, "status = 'loaded'", "status", "site_id", "file_day"
    )
    return True


def _load_table(spark: SparkSession, options: Options, settings: Settings) -> bool:
    """Load ad hoc CSV or JSON files that are not part of a feed into their own raw table."""
    if options.format == "json":
        source_df = one_off.read_json(spark, options.files)
    else:
        source_df = one_off.read_csv(spark, options.files, options.skip_lines)
    table_df = one_off.load_table(
        source_df, options.warehouse, options.table, options.replace
    )
    print(f"{options.table} holds {table_df.count()} rows")
    return True


def _profile_table(spark: SparkSession, options: Options, settings: Settings) -> bool:
    """Profile every column of a table and infer types for its string columns."""
    df = read_as_stored(spark, options.data, options.table)
    profile_df = profile_columns(df)
    if "string" in dict(df.dtypes).values():
        profile_df = profile_df.join(
            infer_types(df).drop("filled_count"), "column_name", "left"
        )
    _output_result(profile_df, options, "ordinal_position")
    return True


def _run_models(spark: SparkSession, options: Options, settings: Settings) -> bool:
    """Build the models in dependency order."""
    project = models.read_project(options.project)
    models.run_models(spark, options.data, Warehouse(spark, options.warehouse), project)
    for model in project:
        print(f"built {model.materialized} {model.name}")
    return True


def _test_models(spark: SparkSession, options: Options, settings: Settings) -> bool:
    """Run the declared model tests against the most recent build."""
    project = models.read_project(options.project)
    built_models = models.run_models(
        spark, options.data, Warehouse(spark, options.warehouse), project, rebuild=False
    )
    return _output_check_results(
        spark, models.check_models(project, built_models), options
    )


def _daily(spark: SparkSession, options: Options, settings: Settings) -> bool:
    """Load the landed files, rebuild the models from the raw tables and test their ID columns."""
    return _output_check_results(
        spark,
        daily.daily_load_and_test(spark, options.data, options.warehouse, settings),
        options,
    )


def _refresh(spark: SparkSession, options: Options, settings: Settings) -> bool:
    """Run the full pipeline from landed files to published scorecard, or resume an interrupted run."""
    run_log_df = refresh.full_refresh_run(
        spark, options.data, options.warehouse, settings, options.run_id
    )
    _output_result(run_log_df, options, "step_no", "subject", "measure")
    return True


def _report(spark: SparkSession, options: Options, settings: Settings) -> bool:
    """Profile the raw feeds and write tables, CSV exports and a Markdown report."""
    _output_result(
        report.data_profile_report(spark, options.data, options.warehouse, settings),
        options,
    )
    return True


def _unused_folders(spark: SparkSession, options: Options, settings: Settings) -> bool:
    """List the folders that are no longer used by any table. Nothing is deleted."""
    for table in Warehouse(spark, options.warehouse).tables().values():
        for folder in table.unused_folders():
            print(folder)
    return True


def _output_result(df: DataFrame, options: Options, *sort_exprs: str) -> None:
    """Export the full result to CSV if requested, and print its first rows."""
    if options.csv:
        export_csv(df, options.csv)
    (df.orderBy(*map(expr, sort_exprs)) if sort_exprs else df).show(
        options.rows, truncate=60
    )


def _output_check_results(
    spark: SparkSession, results_df: DataFrame, options: Options
) -> bool:
    with materialized(spark, results_df) as materialized_df:
        _output_result(materialized_df, options, "passed", *materialized_df.columns)
        return _all_passed(materialized_df)


def _all_passed(results_df: DataFrame) -> bool:
    return results_df.filter(~col("passed")).isEmpty()
