"""Parquet tables with atomic, manifest-based commits.

Overwriting a Parquet directory in place deletes the old rows before the new ones exist, and a failed
append leaves partial output behind. Instead, every write goes to a new directory and is committed by
a small versioned manifest, written last, that lists the table's directories. A run that fails before
the commit leaves the table unchanged. Data is never deleted, and a table supports one writer at a time.

Updates are copy-on-write at the partition level, so reads are always plain scans.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillproof.functions.text import named
from tillproof.operators.joins import null_safe_join_condition
from tillproof.operators.summaries import empty_df
from tillproof.storage.filesystem import Location
from tillproof.storage.layouts import PartitionSpec
from tillproof.storage.scratch import materialized

_PARTITION_COLUMN = "_partition"


@dataclass(frozen=True)
class Manifest:
    """A table snapshot, made up of external ``adopted`` data, ``folders`` and ``partitions`` keyed by label.

    Managed paths are relative to the table root, so the table can be relocated. All ``folders`` share
    one ``home`` directory, which a stream can monitor. An append is therefore staged elsewhere, in
    ``draft``, and moved to its final path (the last entry in ``folders``) only after the commit.
    """

    schema: dict
    home: str
    adopted: str | None = None
    folders: list[str] = field(default_factory=list)
    draft: str | None = None
    layout: str | None = None
    partitions: dict[str, str] = field(default_factory=dict)
    ledgers: list[str] = field(default_factory=list)
    tag: str | None = None

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema).toNullable()


class StoredTable:
    """A versioned Parquet table rooted at ``folder``. Reads return a snapshot that later writes don't affect.

    A write may include a ``ledger`` (the files it loaded) or a ``tag`` (the micro-batch it contains).
    Both are committed atomically with the data, so a restarted job can tell what was already processed.
    ``on_change`` is called after each commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        on_change: Callable[[], None] = lambda: None,
    ) -> None:
        self.spark = spark
        self.folder = Location(spark, folder)
        self._on_change = on_change

    def exists(self) -> bool:
        return self._manifest_file(1).exists()

    def version(self) -> int:
        """Return the current version, which is the number of commits.

        Uses exponential search because a stream creates too many manifests to list on every micro-batch.
        """
        upper_bound = 1
        while self._manifest_file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._manifest_file(version).exists(),
        )

    def manifest(self) -> Manifest:
        _, manifest = self._current()
        if manifest is None:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        return manifest

    def tag(self) -> str | None:
        """Return the tag of the latest commit, if any."""
        _, manifest = self._current()
        return manifest.tag if manifest else None

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read the table, pruning partitions not in ``labels`` if given. Unpartitioned data is always included."""
        return self._rows(self.manifest(), labels)

    def scans(self) -> list[DataFrame]:
        """Return the table as direct file scans, which expose Spark's ``_metadata`` column."""
        return self._scans(self.manifest())

    def ledger(self, schema: str) -> DataFrame | None:
        """Read all ledgers committed since the table was last overwritten, or return None if there are none."""
        _, manifest = self._current()
        return (
            self._scan(manifest.ledgers, schema)
            if manifest and manifest.ledgers
            else None
        )

    def unused_folders(self) -> list[str]:
        """List directories orphaned by superseded or failed writes. Safe to delete while no job uses the table."""
        _, manifest = self._current()
        referenced = (
            {manifest.home, *manifest.partitions.values(), *manifest.ledgers}
            if manifest
            else set()
        )
        partition_roots = {path.partition("/")[0] for path in referenced if "/" in path}
        candidates = {
            name for name in self.folder.names() if re.fullmatch("[0-9a-f]{32}", name)
        } - partition_roots
        candidates |= {
            path
            for name in partition_roots
            for path in self._partitions_in(name).values()
        }
        return sorted(self.resolve(path) for path in candidates - referenced)

    def resolve(self, path: str) -> str:
        return f"{self.folder.path}/{path}"

    def adopt(self, path: str, schema: StructType) -> None:
        """Create the table over existing Parquet data, partitioned or not, without copying it.

        Columns missing from the data are read as null.
        """
        self._publish(
            0,
            Manifest(
                schema.jsonValue(),
                _generate_unique_name(),
                adopted=Location(self.spark, path).uri(),
            ),
        )

    def replace(
        self, df: DataFrame, ledger: DataFrame | None = None, tag: str | None = None
    ) -> None:
        version = self.version()
        self._publish(
            version,
            replace(self._write_whole(df), ledgers=self._write_ledger(ledger), tag=tag),
        )

    def replace_if(self, df: DataFrame, audit: Callable[[DataFrame], None]) -> None:
        """Overwrite the table using write-audit-publish: commit unless ``audit`` raises on the written data."""
        version = self.version()
        manifest = self._write_whole(df)
        audit(self._rows(manifest))
        self._publish(version, manifest)

    def append(
        self, df: DataFrame, ledger: DataFrame | None = None, tag: str | None = None
    ) -> None:
        version, manifest = self._current()
        if manifest is None:
            return self.replace(df, ledger, tag)
        staging_dir = _generate_unique_name()
        df.to(manifest.columns).write.parquet(self.resolve(staging_dir))
        folders = [*manifest.folders, f"{manifest.home}/{version}"]
        ledgers = manifest.ledgers + self._write_ledger(ledger)
        self._publish(
            version,
            replace(
                manifest, folders=folders, draft=staging_dir, ledgers=ledgers, tag=tag
            ),
        )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        partition_spec: PartitionSpec,
        ledger: DataFrame | None = None,
        tag: str | None = None,
    ) -> None:
        """Upsert ``df``, replacing all existing rows that match on ``keys``. Key comparison is null-safe.

        Rows with the same keys must map to the same partition.
        """

        def apply_upsert(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            # A null-safe join reshuffles both sides, which lets AQE split skewed partitions.
            unmatched_df = target_df.alias("stored").join(
                source_df.alias("new"),
                null_safe_join_condition("stored", "new", keys),
                "left_anti",
            )
            return unmatched_df.union(source_df.to(target_df.schema))

        self.merge(df, partition_spec, apply_upsert, ledger, tag)

    def merge(
        self,
        df: DataFrame,
        partition_spec: PartitionSpec,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        ledger: DataFrame | None = None,
        tag: str | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``df`` with ``combine(target_df, df)``. ``df`` is evaluated once.

        Existing rows not yet partitioned by this spec, such as adopted data, are repartitioned in the same write.
        """
        if not self.exists():
            return self.replace_partitions(df, partition_spec, (), ledger, tag)
        manifest = self.manifest()
        with materialized(self.spark, df) as source_df:
            if manifest.layout != partition_spec.name:
                labels = set(manifest.partitions)
            else:
                labels = partition_spec.labels(
                    self._rows(manifest, ()).union(source_df.to(manifest.columns))
                )
            self.replace_partitions(
                combine(self._rows(manifest, labels), source_df),
                partition_spec,
                labels,
                ledger,
                tag,
            )

    def replace_partitions(
        self,
        df: DataFrame,
        partition_spec: PartitionSpec,
        labels: Collection[str],
        ledger: DataFrame | None = None,
        tag: str | None = None,
    ) -> None:
        """Replace the partitions in ``labels`` and any unpartitioned data with ``df``. Keep all other partitions."""
        version, manifest = self._current()
        manifest, dir_name = (
            manifest or Manifest(df.schema.jsonValue(), _generate_unique_name()),
            _generate_unique_name(),
        )
        labeled_df = df.to(manifest.columns).withColumn(
            _PARTITION_COLUMN, partition_spec.label
        )
        labeled_df.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(self.resolve(dir_name))
        retained_partitions = {
            label: path
            for label, path in manifest.partitions.items()
            if label not in labels
        }
        new_partitions = self._partitions_in(dir_name)
        if conflicting_labels := sorted(
            retained_partitions.keys() & new_partitions.keys()
        ):
            raise ValueError(
                f"rows fall into the partitions {conflicting_labels}, which were not to be replaced"
            )
        new_manifest = Manifest(
            manifest.schema,
            _generate_unique_name(),
            layout=partition_spec.name,
            partitions=retained_partitions | new_partitions,
        )
        ledgers = manifest.ledgers + self._write_ledger(ledger)
        self._publish(version, replace(new_manifest, ledgers=ledgers, tag=tag))

    def _rows(
        self, manifest: Manifest, labels: Collection[str] | None = None
    ) -> DataFrame:
        scans = [
            scan.select(*map(named, manifest.columns.names))
            for scan in self._scans(manifest, labels)
        ]
        return (
            reduce(DataFrame.union, scans)
            if scans
            else empty_df(self.spark, manifest.columns)
        )

    def _scans(
        self, manifest: Manifest, labels: Collection[str] | None = None
    ) -> list[DataFrame]:
        """Build the file scans. Adopted data is scanned separately, as it may have its own partition directories."""
        partition_paths = [
            path
            for label, path in manifest.partitions.items()
            if labels is None or label in labels
        ]
        managed_paths = manifest.folders + partition_paths
        scans = (
            [self.spark.read.schema(manifest.columns).parquet(manifest.adopted)]
            if manifest.adopted
            else []
        )
        return (
            [*scans, self._scan(managed_paths, manifest.columns)]
            if managed_paths
            else scans
        )

    def _scan(self, paths: Sequence[str], schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self.resolve, paths))

    def _write_whole(self, df: DataFrame) -> Manifest:
        base_dir = _generate_unique_name()
        df.write.parquet(self.resolve(f"{base_dir}/0"))
        return Manifest(df.schema.jsonValue(), base_dir, folders=[f"{base_dir}/0"])

    def _write_ledger(self, ledger: DataFrame | None) -> list[str]:
        if ledger is None:
            return []
        dir_name = _generate_unique_name()
        ledger.write.parquet(self.resolve(dir_name))
        return [dir_name]

    def _partitions_in(self, dir_name: str) -> dict[str, str]:
        partition_dirs = (
            entry
            for entry in (self.folder / dir_name).names()
            if entry.startswith(f"{_PARTITION_COLUMN}=")
        )
        return {
            entry.partition("=")[2]: f"{dir_name}/{entry}" for entry in partition_dirs
        }

    def _current(self) -> tuple[int, Manifest | None]:
        version = self.version()
        if not version:
            return 0, None
        manifest = Manifest(**json.loads(self._manifest_file(version).read_text()))
        self._place_draft(manifest)
        return version, manifest

    def _publish(self, previous_version: int, manifest: Manifest) -> None:
        self._manifest_file(previous_version + 1).publish_text(
            json.dumps(asdict(manifest))
        )
        self._place_draft(manifest)
        self._on_change()

    def _place_draft(self, manifest: Manifest) -> None:
        """Move a staged append to its final path.

        If the writer fails right after committing, the next reader or writer completes the move.
        """
        if manifest.draft:
            (self.folder / manifest.draft).move_once(self.folder / manifest.folders[-1])

    def _manifest_file(self, version: int) -> Location:
        return self.folder / f"_manifests/{version:010d}.json"


def _generate_unique_name() -> str:
    return uuid.uuid4().hex
