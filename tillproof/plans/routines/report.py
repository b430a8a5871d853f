"""The whole profile of the four raw feeds as tables, CSV exports and one Markdown report."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    from_json,
    inline,
    lit,
    struct,
    to_csv,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, TimestampType

from tillproof.feeds import FEEDS, ORDERS, PAYLOAD_FIELDS, PAYMENTS, with_payload_fields
from tillproof.operators.joins import broadcast_if_small
from tillproof.plans.calling import call_job
from tillproof.plans.profiling.orders import duplicate_orders
from tillproof.plans.quality.scorecard import (
    count_faults,
    issue_register,
    list_issues,
    quality_scorecard,
    score_feeds,
)
from tillproof.plans.routines.report_sections import CHAPTERS, Section
from tillproof.session import run_concurrently
from tillproof.settings import DEFAULTS, Settings
from tillproof.sources.tables import Data, read_table
from tillproof.storage.filesystem import Location
from tillproof.storage.scratch import materialized
from tillproof.storage.warehouse import MARTS, Warehouse, export_csv

log = logging.getLogger(__name__)

# The report shows the top of each result. The tables and CSV files hold all of it.
MAX_DISPLAY_ROWS = 30
_CELL_WIDTH = 80
_FINDINGS_SCHEMA = "array<struct<chapter: string, section: string, table_name: string, finding: string, value: string>>"


@dataclass(frozen=True)
class _Outcome:
    section: Section
    findings: dict[str, str | None]
    columns: list[str]
    top_rows: list[Sequence[str | None]]


def data_profile_report(
    spark: SparkSession,
    data: Data,
    warehouse: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run every profile, store and export each result, write the report, and return its findings.

    The report and the CSV folders land in a new folder under ``exports/data_profile``. The payment
    payloads are parsed once. All sections share one count of each feed's ids, days and faults.
    """
    store = Warehouse(spark, warehouse)
    folder = store.new_export_folder("data_profile")
    names = {name for feed in FEEDS for name in (feed.table, feed.master)}
    tables = {name: read_table(spark, data, name) for name in names}
    sections = [section for chapter in CHAPTERS.values() for section in chapter]

    flattened = with_payload_fields(tables[PAYMENTS.table], *PAYLOAD_FIELDS).drop(
        "payload"
    )
    with materialized(spark, flattened) as payments, ExitStack() as scratch:
        tables[PAYMENTS.table] = payments
        counts = {
            name: rows
            for feed in FEEDS
            for name, rows in feed.shared_counts(spark, tables).items()
        }
        written = run_concurrently(
            spark,
            lambda name: scratch.enter_context(materialized(spark, counts[name])),
            counts,
        )
        tables |= zip(counts, written)
        faults = scratch.enter_context(
            materialized(spark, count_faults(spark, tables, settings))
        )
        repeated_ids = (
            ORDERS.id_counts(spark, tables)
            .filter("count > 1")
            .select(xxhash64("id").alias("repeated"))
        )
        is_repeated = xxhash64("order_id") == col("repeated")
        repeated = tables[ORDERS.table].join(
            broadcast_if_small(repeated_ids), is_repeated, "left_semi"
        )
        derived = {
            quality_scorecard: score_feeds(faults, settings),
            issue_register: list_issues(faults),
            duplicate_orders: duplicate_orders(spark, {ORDERS.table: repeated}),
        }

        def run(section: Section) -> _Outcome:
            job = section.job
            rows = (
                derived[job]
                if job in derived
                else call_job(job, spark, tables, store.root, settings)
            )
            stored = store.publish(MARTS, job.__name__, rows)
            export_csv(stored, f"{folder}/{job.__name__}")
            return _summarize(section, stored)

        outcomes = iter(run_concurrently(spark, run, sections, at_once=8))

    chapters = {
        title: [next(outcomes) for _ in chapter] for title, chapter in CHAPTERS.items()
    }
    Location(spark, f"{folder}/report.md").publish_text(
        _render_markdown(chapters, settings)
    )
    log.info("wrote %s/report.md", folder)
    return store.publish(MARTS, "profile_findings", _findings_table(spark, chapters))


def _summarize(section: Section, rows: DataFrame) -> _Outcome:
    as_text = [_as_text(field) for field in rows.schema]
    drawn = [
        expr(sql).cast("string").alias(label) for label, sql in section.findings.items()
    ]
    if not section.order_by:
        return _Outcome(section, rows.select(*as_text, *drawn).first().asDict(), [], [])
    findings = rows.agg(
        count("*").cast("string").alias("rows in the result"), *drawn
    ).first()
    top = (
        rows.orderBy(*map(expr, section.order_by))
        .limit(MAX_DISPLAY_ROWS)
        .select(*as_text)
    )
    return _Outcome(section, findings.asDict(), rows.columns, top.collect())


def _as_text(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, DoubleType):
        value = coalesce(
            value.try_cast("decimal(38,2)").cast("string"), value.cast("string")
        )
    elif isinstance(field.dataType, TimestampType):
        value = to_csv(
            struct(value),
            {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX"},
        )
    return when(col(field.name).isNotNull(), value.cast("string")).alias(field.name)


def _findings_table(
    spark: SparkSession, chapters: Mapping[str, list[_Outcome]]
) -> DataFrame:
    findings = [
        {
            "chapter": chapter,
            "section": outcome.section.title,
            "table_name": outcome.section.job.__name__,
            "finding": finding,
            "value": value,
        }
        for chapter, outcomes in chapters.items()
        for outcome in outcomes
        for finding, value in outcome.findings.items()
    ]
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(findings)), _FINDINGS_SCHEMA))
    )


def _render_markdown(chapters: Mapping[str, list[_Outcome]], settings: Settings) -> str:
    lines = [
        "# Data profile",
        "",
        f"As of {settings.today}. Each section shows at most {MAX_DISPLAY_ROWS} rows.",
    ]
    for chapter, outcomes in chapters.items():
        lines += ["", f"## {chapter}"]
        for outcome in outcomes:
            name = outcome.section.job.__name__
            lines += [
                "",
                f"### {outcome.section.title}",
                "",
                f"Full result: [{name}]({name}/)",
                "",
            ]
            lines += [
                f"- {label.replace('_', ' ')}: {_format_cell(value)}"
                for label, value in outcome.findings.items()
            ]
            if outcome.top_rows:
                header = [
                    _format_table_row(outcome.columns),
                    _format_table_row("---" for _ in outcome.columns),
                ]
                body = [
                    _format_table_row(_format_cell(value, _CELL_WIDTH) for value in row)
                    for row in outcome.top_rows
                ]
                lines += ["", *header, *body]
    return "\n".join(lines) + "\n"


def _format_table_row(cells: Iterable[str]) -> str:
    return f"| {' | '.join(cells)} |"


def _format_cell(value: str | None, width: int | None = None) -> str:
    """A value that can't break the table or pass for markup, whatever the feeds sent."""
    if not value:
        return "*null*" if value is None else "*empty*"
    text = " ".join(value.splitlines())
    text = text if width is None or len(text) <= width else text[:width] + "…"
    return "".join(f"\\{char}" if char in "\\|<>*`[]" else char for char in text)
