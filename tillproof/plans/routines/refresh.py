"""Resumable full refresh pipeline, from landed files to a published scorecard."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, sha2

from tillproof.feeds import (
    FEEDS,
    KIOSK,
    ORDERS,
    PAYLOAD_FIELDS,
    PAYMENTS,
    Feed,
    with_payload_fields,
)
from tillproof.functions.numbers import rounded_percent
from tillproof.functions.times import file_day
from tillproof.operators.joins import broadcast_if_small, check_against_master
from tillproof.operators.key_tests import KeyTestFailed, count_key_failures
from tillproof.operators.projection import repartition_if_small
from tillproof.operators.summaries import (
    row_count,
    union_with_label,
    sum_or_zero,
    union_all,
)
from tillproof.plans.ingest.loads import store_masters
from tillproof.plans.ingest.merges import (
    SITE_DAY_KEYS,
    get_latest_report_lines,
    swipe_layout,
)
from tillproof.plans.ingest.raw_tables import (
    files_to_load,
    build_ledger,
    load_feed,
    master_table,
    find_unloaded_files,
    raw_table,
)
from tillproof.plans.ingest.validation import file_verdicts
from tillproof.plans.modeling.staging import (
    STAGING_KEYS,
    stage_kiosk,
    stage_orders,
    stage_payments,
    stage_swipes,
)
from tillproof.plans.quality.scorecard import count_faults, list_issues, score_feeds
from tillproof.plans.routines.steps import is_done, run_once
from tillproof.session import run_concurrently, run_actions_concurrently
from tillproof.settings import DEFAULTS, FileFeed, Settings
from tillproof.sources.editions import editions_table
from tillproof.sources.landing import read_landed_files
from tillproof.sources.masters import read_master_files
from tillproof.sources.records import record_rows, with_arrival_pushdown, with_records
from tillproof.sources.schemas import MASTER_TABLES, TABLES
from tillproof.sources.tables import Data, has_table
from tillproof.storage.layouts import partition_by_id_range
from tillproof.storage.scratch import materialize
from tillproof.storage.stored_table import StoredTable
from tillproof.storage.warehouse import (
    MARTS,
    QUARANTINE,
    RAW,
    STAGING,
    Warehouse,
    export_csv,
)

STEPS = ("validate", "hold_back", "load", "stage", "test", "score", "publish")
_LOADED_MASTER_FILES = "loaded_master_files"


def full_refresh_run(
    spark: SparkSession,
    data: Data,
    warehouse: str | None = None,
    settings: Settings = DEFAULTS,
    run_id: str | None = None,
) -> DataFrame:
    """Validate, quarantine failed files, load feeds and master data, stage, test, score and publish.

    Returns the run log, with a ``value`` per step, ``subject`` and ``measure``. An interrupted run
    resumes after its last completed step. After a completed run, a new one starts only if new files
    have landed; otherwise the same log is returned. Pass ``run_id`` to identify the run explicitly.

    Only new files are parsed. New master files are effective from today: older rows keep their scores,
    and the log reports their match rate against the latest master version.
    """
    pipeline = _RefreshPipeline(spark, data, Warehouse(spark, warehouse), settings)
    run_name = f"refresh-{run_id}" if run_id else pipeline.due_run()
    logs = [
        run_once(pipeline.warehouse, run_name, step, getattr(pipeline, step))
        for step in STEPS
    ]
    return union_all(
        log.select(lit(step_no).alias("step_no"), lit(step).alias("step"), "*")
        for step_no, (step, log) in enumerate(zip(STEPS, logs), start=1)
    )


@dataclass(frozen=True)
class _RefreshPipeline:
    """The refresh steps. All required state is in the warehouse, so a run can resume from any step.

    Within one call, scoring reuses parsed events and id counts from staging if the raw table version is unchanged.
    """

    spark: SparkSession
    data: Data
    warehouse: Warehouse
    settings: Settings
    staged_versions: dict[str, int] = field(default_factory=dict)
    events_by_version: dict[int, DataFrame] = field(default_factory=dict)

    def due_run(self) -> str:
        """Return the name of today's latest run, or of the next one if it has finished and new files have landed."""

        def is_step_done(run_no: int, step: str) -> bool:
            return is_done(
                self.warehouse, f"refresh-{self.settings.today}-{run_no}", step
            )

        last_run_no = next(
            run_no for run_no in count(1) if not is_step_done(run_no + 1, STEPS[0])
        )
        is_outdated = is_step_done(last_run_no, STEPS[-1]) and self._has_new_files()
        return f"refresh-{self.settings.today}-{last_run_no + 1 if is_outdated else last_run_no}"

    def validate(self) -> DataFrame:
        """Validate new files. Landed files are immutable, so each is validated only once."""
        results_table = self.warehouse.table(MARTS, "file_verdicts")
        results_table.append(
            file_verdicts(self.spark, self._unjudged_files(), self.settings)
        )
        return _aggregate_metrics(
            results_table.read(),
            "feed",
            files=F.count("*"),
            failed_files=count_if(~col("passed")),
        )

    def hold_back(self) -> DataFrame:
        quarantine_table = self.warehouse.table(QUARANTINE, "held_files")
        feeds = self.settings.feeds.values()
        failed_files = {
            feed.name: _find_unrecorded_files(
                quarantine_table, feed, self._files(feed, passed=False)
            )
            for feed in feeds
        }
        quarantine_table.append(union_with_label(failed_files, "feed"))
        return _aggregate_metrics(
            quarantine_table.read(), "feed", held_files=F.count("*")
        )

    def load(self) -> DataFrame:
        feeds = self.settings.feeds.values()
        load_actions = [
            partial(
                self._load_feed,
                feed,
                files_to_load(self._files(feed, passed=True), feed),
            )
            for feed in feeds
        ]
        run_actions_concurrently(self.spark, self._load_masters, *load_actions)
        return _row_count_metrics({name: self._raw(name) for name in TABLES})

    def stage(self) -> DataFrame:
        self.staged_versions.update(
            {
                feed.table: self.warehouse.table(RAW, feed.table).version()
                for feed in FEEDS
            }
        )
        stage_args = (self.spark, self.warehouse.folder(RAW), self.warehouse.root)
        run_actions_concurrently(
            self.spark,
            partial(stage_orders, *stage_args, self.settings),
            partial(stage_kiosk, *stage_args, self.settings),
            lambda: stage_payments(
                self.spark, {PAYMENTS.table: self._parsed_events()}, self.warehouse.root
            ),
            partial(stage_swipes, *stage_args),
        )
        staged = {
            feed.name: self.warehouse.table(STAGING, feed.name).read() for feed in FEEDS
        }
        quarantined = {
            feed.name: self.warehouse.table(QUARANTINE, feed.table).read()
            for feed in FEEDS
        }
        return _row_count_metrics(staged).union(
            _row_count_metrics(quarantined, "quarantined_rows")
        )

    def test(self) -> DataFrame:
        """Fail the run before scoring unless all key tests pass and row counts reconcile with the raw tables."""
        results = run_concurrently(self.spark, self._failures, FEEDS)
        failures = materialize(
            union_with_label(
                {feed.name: result for feed, result in zip(FEEDS, results)}, "feed"
            )
        )
        if failed := failures.filter(
            greatest("not_null", "unique", F.abs("lost_rows")) > 0
        ).collect():
            raise KeyTestFailed(f"staging tables fail their tests: {failed}")
        return _aggregate_metrics(
            failures,
            "feed",
            null_keys=F.sum("not_null"),
            repeated_keys=F.sum("unique"),
            lost_rows=F.sum("lost_rows"),
        )

    def score(self) -> DataFrame:
        tables = self._tables_to_score()
        fault_counts = materialize(count_faults(self.spark, tables, self.settings))
        self.warehouse.publish(MARTS, "issue_register", list_issues(fault_counts))
        scorecard = self.warehouse.publish(
            MARTS, "quality_scorecard", score_feeds(fault_counts, self.settings)
        )
        scores = scorecard.unpivot("dimension", None, "subject", "value")
        changed_master_feeds = [
            feed
            for feed in FEEDS
            if self.warehouse.table(RAW, editions_table(feed.master)).exists()
        ]
        metrics = scores.select("subject", col("dimension").alias("measure"), "value")
        return union_all(
            [
                metrics,
                *(
                    _latest_master_consistency(tables, feed)
                    for feed in changed_master_feeds
                ),
            ]
        )

    def publish(self) -> DataFrame:
        tables = {
            name: self.warehouse.table(MARTS, name).read()
            for name in ("quality_scorecard", "issue_register")
        }
        for name, df in tables.items():
            export_csv(df, self.warehouse.new_export_folder(name))
        return _row_count_metrics(tables)

    def _files(self, feed: FileFeed, passed: bool) -> DataFrame:
        """Return the feed's files with the given validation result. Files that landed later are left for the next run."""
        results = self.warehouse.table(MARTS, "file_verdicts").read()
        file_ids = results.filter(
            (col("feed") == feed.name) & (col("passed") == passed)
        ).select("file_id")
        return read_landed_files(self.spark, self.data, feed.files).join(
            broadcast_if_small(file_ids), "file_id", "left_semi"
        )

    def _unjudged_files(self) -> dict[str, DataFrame]:
        results_table = self.warehouse.table(MARTS, "file_verdicts")
        return {
            feed.files: _find_unrecorded_files(
                results_table,
                feed,
                read_landed_files(self.spark, self.data, feed.files),
            )
            for feed in self.settings.feeds.values()
        }

    def _has_new_files(self) -> bool:
        new_master_files = self._master_digests().subtract(
            self.warehouse.table(STAGING, _LOADED_MASTER_FILES).read()
        )
        return not all(
            files.isEmpty()
            for files in (*self._unjudged_files().values(), new_master_files)
        )

    def _master_digests(self) -> DataFrame:
        return read_master_files(self.spark, self.data).select(
            "file_name", sha2("content", 256).alias("digest")
        )

    def _raw(self, name: str) -> DataFrame:
        return self.warehouse.table(RAW, name).read()

    def _parsed_events(self) -> DataFrame:
        """Return the raw payment events with parsed payload fields, cached per table version."""
        table = self.warehouse.table(RAW, PAYMENTS.table)
        version = table.version()
        if version not in self.events_by_version:
            self.events_by_version[version] = materialize(
                with_payload_fields(table.read(), *PAYLOAD_FIELDS)
            )
        return self.events_by_version[version]

    def _tables_to_score(self) -> dict[str, DataFrame]:
        """Return the raw tables, plus any id counts that staging computed from the same table version.

        Swipes are staged on a key other than their id, so the scorecard computes their id counts itself.
        """
        table_names = [*TABLES, *map(editions_table, MASTER_TABLES)]
        tables = {
            name: self._raw(name)
            for name in table_names
            if self.warehouse.table(RAW, name).exists()
        }
        for feed in (ORDERS, KIOSK, PAYMENTS):
            if (
                self.staged_versions.get(feed.table)
                == self.warehouse.table(RAW, feed.table).version()
            ):
                staged = self.warehouse.table(STAGING, feed.name).read()
                blank_id_counts = feed.id_counts(
                    self.spark, self.warehouse.folder(QUARANTINE)
                )
                tables[f"{feed.table}.id_counts"] = blank_id_counts.union(
                    staged.select(feed.id(), lit(False), "copies")
                )
        return tables | {PAYMENTS.table: self._parsed_events()}

    def _failures(self, feed: Feed) -> DataFrame:
        staged = self.warehouse.table(STAGING, feed.name).read()
        quarantined = self.warehouse.table(QUARANTINE, feed.table).read()
        accounted_rows = staged.agg(sum_or_zero("copies")).scalar() + row_count(
            quarantined
        )
        lost_rows = row_count(self._raw(feed.table)) - accounted_rows
        return count_key_failures(
            staged, *STAGING_KEYS[feed.name], expect_unique=True
        ).withColumn("lost_rows", lost_rows)

    def _load_masters(self) -> None:
        """Load master data, using any master tables in the input as the initial version."""
        for name in MASTER_TABLES:
            if has_table(self.spark, self.data, name):
                master_table(self.spark, self.data, self.warehouse, name)
        digests = materialize(self._master_digests())
        store_masters(self.spark, self.data, self.warehouse, self.settings.today)
        self.warehouse.publish(STAGING, _LOADED_MASTER_FILES, digests)

    def _load_feed(self, feed: FileFeed, files: DataFrame) -> None:
        """Load a feed, preserving history: upsert orders by id and swipes by site and day, and append other feeds."""
        table = raw_table(self.spark, self.data, self.warehouse, feed.table)
        if feed.name not in ("orders", "swipes"):
            load_feed(self.warehouse, feed, files)
            return
        new_files = find_unloaded_files(self.warehouse, feed, files)
        if feed.name == "orders":
            updates = materialize(
                record_rows(with_records(repartition_if_small(new_files), feed))
            )
            keys = ["order_id"]
            layout = partition_by_id_range("order_id", self.settings.partition_ids)
        else:
            # A late-arriving report may not be the latest version, so compare all reports for its site and day.
            dated_files, dated_new_files = (
                df.withColumn("day", file_day("file_name")) for df in (files, new_files)
            )
            candidates = dated_files.join(
                broadcast_if_small(dated_new_files.select("site_id", "day")),
                ["site_id", "day"],
                "left_semi",
            )
            updates = get_latest_report_lines(
                repartition_if_small(with_arrival_pushdown(candidates)), feed
            )
            keys = SITE_DAY_KEYS
            layout = swipe_layout(self.settings)
        table.upsert(
            updates, keys, layout, build_ledger(new_files, updates, lit("loaded"))
        )


def _latest_master_consistency(tables: dict[str, DataFrame], feed: Feed) -> DataFrame:
    key_matches = check_against_master(
        feed.prepare(tables[feed.table]),
        feed.link,
        tables[feed.master],
        feed.master_key,
    )
    match_pct = rounded_percent(sum_or_zero("rows", col("matched")), F.sum("rows"))
    return _aggregate_metrics(
        union_with_label({feed.name: key_matches}, "feed"),
        "feed",
        consistency_with_newest_master=match_pct,
    )


def _find_unrecorded_files(
    table: StoredTable, feed: FileFeed, files: DataFrame
) -> DataFrame:
    """Return the feed's files not yet recorded in ``table``, which must have ``feed`` and ``file_id`` columns."""
    if not table.exists():
        return files
    recorded_ids = table.read().filter(col("feed") == feed.name).select("file_id")
    return with_arrival_pushdown(
        files.join(broadcast_if_small(recorded_ids), "file_id", "left_anti")
    )


def _aggregate_metrics(
    rows: DataFrame, subject_col: str, **measures: Column
) -> DataFrame:
    agg_exprs = [expr.cast("double").alias(name) for name, expr in measures.items()]
    return (
        rows.groupBy(col(subject_col).alias("subject"))
        .agg(*agg_exprs)
        .unpivot("subject", None, "measure", "value")
    )


def _row_count_metrics(
    tables: dict[str, DataFrame], measure: str = "rows"
) -> DataFrame:
    counts = union_with_label(
        {name: df.agg(F.count("*").alias("n")) for name, df in tables.items()},
        "subject",
    )
    return counts.select(
        "subject", lit(measure).alias("measure"), col("n").cast("double").alias("value")
    )
