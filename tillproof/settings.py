"""Job configuration: calendar, business rules and file layouts."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from importlib import resources
from pathlib import Path
from typing import NamedTuple


class DayRange(NamedTuple):
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date


@dataclass(frozen=True)
class FileFeed:
    """The file layout and target raw table of a feed.

    ``columns`` maps each raw column to its CSV header or JSON key. ``nested_columns`` are kept as
    JSON strings. Each file of a ``cumulative`` feed is a snapshot that supersedes its site's earlier
    files. A load cannot proceed if a ``required`` feed has no file.
    """

    name: str
    files: str
    table: str
    format: str
    columns: Mapping[str, str]
    nested_columns: Sequence[str] = ()
    header_line: int = 1
    cumulative: bool = False
    required: bool = False

    def __post_init__(self) -> None:
        if self.format not in ("csv", "json"):
            raise ValueError(
                f"feed {self.name}: format must be 'csv' or 'json', not {self.format!r}"
            )


@dataclass(frozen=True)
class Settings:
    """Job configuration. See ``defaults.toml`` for a description of each value."""

    today: date
    time_zone: str
    season_start: date
    load_days: int
    week_start_day: str
    week_start_hour: int
    earliest_day: date
    max_amount: float
    timeliness_penalty_per_day: float
    anomaly_z_score: float
    drift_index: float
    expected_blank_pct: Mapping[str, Mapping[str, float]]
    expected_null_pct: Mapping[str, Mapping[str, float]]
    null_rate_tolerance_pct: float
    silence_hours: int
    double_charge_seconds: int
    double_charge_chance: float
    alert_fault_pct: float
    file_deadline_hours: float
    order_hours_before_payment: int
    order_hours_after_payment: int
    partition_days: int
    partition_ids: int
    max_files_per_batch: int
    poll_seconds: int
    feeds: Mapping[str, FileFeed]

    def __post_init__(self) -> None:
        if self.load_days < 1 or self.season_start >= self.today:
            raise ValueError(
                "the season and the load window must each hold a day before today"
            )

    @property
    def yesterday(self) -> date:
        return self.today - timedelta(days=1)

    @property
    def season(self) -> DayRange:
        return DayRange(self.season_start, self.yesterday)

    @property
    def load_window(self) -> DayRange:
        """The date range for which the current load expects files."""
        return DayRange(self.today - timedelta(days=self.load_days), self.yesterday)


def load_settings(path: str | None = None, today: date | None = None) -> Settings:
    """Load the default settings, with optional overrides from the TOML file at ``path`` and from ``today``."""
    config = tomllib.loads(
        resources.files(__package__).joinpath("defaults.toml").read_text("utf-8")
    )
    if path is not None:
        overrides = tomllib.loads(Path(path).read_text("utf-8"))
        if unknown_sections := sorted(overrides.keys() - config.keys()):
            raise ValueError(f"{path} has unknown sections: {unknown_sections}")
        config = _deep_merge(config, overrides)
    if today is not None:
        config = _deep_merge(config, {"calendar": {"today": today}})
    feeds = {
        name: FileFeed(name, **options) for name, options in config["feeds"].items()
    }
    return Settings(
        **config["calendar"],
        **config["rules"],
        **config["storage"],
        **config["streams"],
        feeds=feeds,
    )


def _deep_merge(base: dict, overrides: dict) -> dict:
    merged = dict(base)
    for key, value in overrides.items():
        merged[key] = (
            _deep_merge(base.get(key, {}), value) if isinstance(value, dict) else value
        )
    return merged


DEFAULTS = load_settings()
