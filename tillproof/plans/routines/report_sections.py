"""Chapter, section and finding definitions for the data profile report."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tillproof.plans.profiling import catalogue, kiosk, orders, payments, swipes, venues
from tillproof.plans.quality import metrics, reconciliation, scorecard, volumes


@dataclass(frozen=True)
class Section:
    """A report section that presents one job's result.

    ``order_by`` sorts the most relevant rows first. ``findings`` maps a label to a SQL aggregate over
    the full result. A section without ``order_by`` has a single row: each column is a finding, and
    ``findings`` are non-aggregate expressions over those columns.
    """

    title: str
    job: Callable[..., DataFrame]
    order_by: tuple[str, ...] = ()
    findings: Mapping[str, str] = field(default_factory=dict)


def _percentage_sql(column: str, condition: str) -> str:
    return f"round(try_divide(100 * coalesce(sum({column}) FILTER (WHERE {condition}), 0), sum({column})), 2)"


def _percentage_findings(total_column: str, *columns: str) -> dict[str, str]:
    return {
        f"{column} (%)": f"round(try_divide(100 * {column}, {total_column}), 2)"
        for column in columns
    }


def _sorted_list_sql(expr: str, condition: str) -> str:
    return (
        f"array_join(sort_array(collect_list({expr}) FILTER (WHERE {condition})), ', ')"
    )


def _max_by_sql(column: str, by: str) -> str:
    return f"max(struct({by}, {column})).{column}"


CHAPTERS = {
    "Summary": [
        Section(
            "Scorecard",
            scorecard.quality_scorecard,
            ("dimension = 'overall'", "dimension"),
            {"overall score": "max(overall) FILTER (WHERE dimension = 'overall')"},
        ),
        Section(
            "Issues by priority",
            scorecard.issue_register,
            ("priority",),
            {
                f"{level.lower()} issues": f"count_if(severity = '{level}')"
                for level in scorecard.SEVERITIES
            },
        ),
        Section("Order feed metrics", metrics.quality_metrics_summary, ("metric",)),
        Section("Key scores", metrics.key_scores, ("feed",)),
        Section("Links to the masters", metrics.master_match_rates, ("link",)),
        Section(
            "Expected share of missing values",
            metrics.null_rate_expectations,
            ("table_name", "column_name"),
            {
                "columns off expectation": _sorted_list_sql(
                    "concat(table_name, '.', column_name)", "status = 'FAIL'"
                )
            },
        ),
    ],
    "Orders": [
        Section("Basic statistics", orders.profile_orders),
        Section("Most frequent dates", orders.order_date_formats, ("position",)),
        Section(
            "Date formats",
            orders.order_date_format_shares,
            ("-order_count", "date_format"),
            {"formats found": _sorted_list_sql("date_format", "true")},
        ),
        Section(
            "Venue spellings",
            venues.venue_name_variants,
            ("-variants", "venue_key", "venue"),
            {
                "spellings": "count(venue)",
                "spellings that share their key": "count_if(variants > 1)",
            },
        ),
        Section("Amount percentiles", orders.order_amount_quantiles, ("percentile",)),
        Section(
            "Outlying amounts",
            orders.order_amount_outliers,
            (
                "-greatest(amount - upper_fence, lower_fence - amount)",
                "order_id",
                "venue",
            ),
            {
                "too low": "count_if(side = 'low')",
                "too high": "count_if(side = 'high')",
            },
        ),
        Section(
            "Repeated order ids",
            orders.duplicate_orders,
            ("-duplicate_count", "order_id"),
            {
                "repeated ids": "count(*)",
                "ids whose copies differ": "count_if(versions > 1)",
            },
        ),
        Section(
            "Venues against the master",
            venues.venue_master_check,
            ("-order_count", "venue"),
            {
                "venues not in the master": "count_if(in_master != 'IN MASTER')",
                "matching orders (%)": _percentage_sql(
                    "order_count", "in_master = 'IN MASTER'"
                ),
            },
        ),
        Section("Business rules", orders.order_business_rules),
    ],
    "Kiosk sales": [
        Section("Basic statistics", kiosk.profile_kiosk),
        Section(
            "Activity per day",
            kiosk.kiosk_daily_activity,
            ("-transactions", "txn_day"),
            {"times not marked as UTC": "sum(not_marked_utc)"},
        ),
        Section(
            "Venue names",
            kiosk.kiosk_venue_share,
            ("-transaction_count", "venue_name"),
            {
                "sales without a venue (%)": _percentage_sql(
                    "transaction_count", "coalesce(venue_name, '') = ''"
                )
            },
        ),
        Section(
            "Hours of the day (UTC)",
            kiosk.kiosk_hourly_share,
            ("hour_of_day",),
            {
                "peak hour": _sorted_list_sql("hour_of_day", "is_peak"),
                "quietest hour": _sorted_list_sql("hour_of_day", "is_low"),
            },
        ),
        Section(
            "Kiosks against the master",
            kiosk.kiosk_location_mapping,
            ("-transaction_count", "kiosk_id"),
            {
                "unmapped kiosk ids": "count_if(mapping_status = 'UNMAPPED')",
                "mapped sales (%)": _percentage_sql(
                    "transaction_count", "mapping_status = 'MAPPED'"
                ),
            },
        ),
    ],
    "Payments": [
        Section(
            "Basic statistics",
            payments.profile_payments,
            findings=_percentage_findings(
                "total_events", "has_order_id", "has_location_id", "has_customer_id"
            ),
        ),
        Section(
            "Event types",
            payments.payment_type_share,
            ("-event_count", "event_type"),
            {"most common type": _max_by_sql("event_type", by="event_count")},
        ),
        Section(
            "Orders with the most events",
            payments.orders_with_many_events,
            ("-event_count", "order_id"),
        ),
        Section(
            "Payments without an order",
            reconciliation.payments_without_order,
            ("-payment_events", "order_id"),
            {"unknown order ids": "count(*)"},
        ),
        Section(
            "Reconciliation with orders", reconciliation.payment_reconciliation_rate
        ),
    ],
    "Dining hall swipes": [
        Section(
            "Basic statistics",
            swipes.profile_swipes,
            findings=_percentage_findings(
                "total_rows", "blank_dates", "blank_plan_ids", "blank_swipes"
            ),
        ),
        Section(
            "Swipes per plan",
            swipes.swipes_by_plan,
            ("-coalesce(total_swipes, 0)", "plan_id", "plan_name"),
            {"most used plan": _max_by_sql("plan_id", by="total_swipes")},
        ),
        Section(
            "Swipes per date",
            swipes.swipes_by_date,
            ("-records", "report_date"),
            {"dates": "count(report_date)"},
        ),
        Section(
            "Plans against the master",
            swipes.plan_master_check,
            ("-records", "plan_id"),
            {
                "plan ids not in the master": "count_if(in_master != 'IN MASTER')",
                "matching records (%)": _percentage_sql(
                    "records", "in_master = 'IN MASTER'"
                ),
            },
        ),
        Section(
            "Days of the load window",
            swipes.swipe_date_completeness,
            ("expected_day",),
            {
                "missing days": _sorted_list_sql("expected_day", "status = 'MISSING'"),
                "days present (%)": "round(max(completeness_pct), 2)",
            },
        ),
    ],
    "Across feeds": [
        Section(
            "Freshness",
            volumes.feed_freshness,
            ("feed",),
            {"most days behind": "max(past_days_behind)"},
        ),
        Section(
            "Transactions and revenue",
            reconciliation.cross_feed_totals,
            ("feed",),
            {
                "order revenue not matched by card payments": "round(sum(CASE feed WHEN 'orders' THEN total_revenue "
                "WHEN 'payments' THEN -total_revenue END), 2)"
            },
        ),
        Section(
            "Daily volume",
            volumes.daily_volume_by_feed,
            ("-daily_count", "feed", "volume_day"),
        ),
        Section(
            "Volume trend",
            volumes.daily_volume_trend,
            ("feed",),
            {
                f"{trend} feeds": _sorted_list_sql("feed", f"trend = '{trend}'")
                for trend in ("rising", "falling", "level")
            },
        ),
        Section(
            "Volume anomalies",
            volumes.daily_volume_anomalies,
            ("-abs(coalesce(z_score, 0))", "feed", "volume_day"),
            {
                "anomalous days": _sorted_list_sql(
                    "concat(feed, ' ', volume_day)", "is_anomaly"
                )
            },
        ),
        Section(
            "Unreadable values",
            catalogue.unreadable_value_audit,
            ("-occurrences", "field", "raw_value"),
            {"unreadable values": "coalesce(sum(occurrences), 0)"},
        ),
    ],
}
