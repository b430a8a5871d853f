"""Registry of all jobs that can be run by name."""

from __future__ import annotations

from tillproof.plans.calling import Job
from tillproof.plans.ingest import (
    audits,
    deliveries,
    editions,
    loads,
    merges,
    validation,
)
from tillproof.plans.modeling import key_counts, marts, models, publishing, staging
from tillproof.plans.profiling import (
    catalogue,
    kiosk,
    masters,
    orders,
    payments,
    swipes,
    venues,
)
from tillproof.plans.quality import (
    drift,
    kiosk_norms,
    metrics,
    payment_checks,
    reconciliation,
    repeats,
    scorecard,
    suspects,
    volumes,
)
from tillproof.plans.routines import daily, refresh, report
from tillproof.streaming import kiosk as kiosk_streams
from tillproof.streaming import payments as payment_streams

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "Checking and loading files": (
        audits.missing_file_report,
        audits.order_snapshot_changes,
        audits.hall_report_total_check,
        deliveries.file_arrival_delays,
        deliveries.resent_files,
        deliveries.landed_schema_drift,
        editions.master_edition_changes,
        loads.load_standard_feeds,
        loads.load_order_snapshot,
        loads.load_kiosk_files,
        loads.load_payment_files,
        loads.load_hall_reports,
        loads.load_hall_reports_by_name,
        loads.load_master_files,
        merges.upsert_order_snapshot,
        merges.merge_payment_files,
        merges.replace_hall_days,
        validation.validate_all_feeds,
        validation.validate_order_files,
        validation.validate_kiosk_files,
        validation.validate_payment_files,
        validation.validate_hall_reports,
        validation.landed_file_checks,
        validation.landed_feed_verdicts,
    ),
    "Profiles": (
        catalogue.table_row_counts,
        catalogue.column_profile,
        catalogue.unreadable_value_audit,
        catalogue.value_format_profile,
        catalogue.approx_column_cardinality,
        catalogue.missing_value_patterns,
        catalogue.inferred_column_types,
        kiosk.profile_kiosk,
        kiosk.kiosk_daily_activity,
        kiosk.kiosk_venue_share,
        kiosk.kiosk_hourly_share,
        kiosk.kiosk_location_mapping,
        kiosk.kiosk_local_peak_hours,
        kiosk.kiosk_fiscal_weeks,
        kiosk.kiosk_silent_periods,
        kiosk.approx_amount_quantiles_by_kiosk,
        masters.tender_acceptance,
        masters.allergen_and_diet_counts,
        masters.master_data_defects,
        orders.profile_orders,
        orders.order_date_formats,
        orders.order_amount_quantiles,
        orders.duplicate_orders,
        orders.order_number_gaps,
        orders.order_business_rules,
        orders.order_amount_rank,
        orders.order_amount_outliers,
        orders.trial_sample,
        payments.profile_payments,
        payments.payment_type_share,
        payments.orders_with_many_events,
        payments.payload_field_inventory,
        swipes.profile_swipes,
        swipes.swipes_by_plan,
        swipes.swipes_by_date,
        swipes.plan_master_check,
        swipes.swipe_date_completeness,
        swipes.site_report_gaps,
        venues.venue_name_variants,
        venues.venue_master_check,
        venues.venue_alias_suggestions,
        venues.venue_spelling_clusters,
    ),
    "Quality": (
        kiosk_norms.kiosk_normal_amount_ranges,
        kiosk_norms.kiosk_volume_forecast,
        kiosk_norms.kiosk_trade_patterns,
        metrics.quality_metrics_summary,
        metrics.key_scores,
        metrics.master_match_rates,
        metrics.null_rate_expectations,
        reconciliation.payments_without_order,
        reconciliation.payment_reconciliation_rate,
        reconciliation.order_payment_reconciliation,
        reconciliation.daily_revenue_gap,
        reconciliation.cross_feed_totals,
        payment_checks.payment_sequence_faults,
        payment_checks.order_payment_conflicts,
        repeats.reload_corrections,
        repeats.kiosk_double_charges,
        drift.weekly_amount_drift,
        scorecard.quality_scorecard,
        scorecard.issue_register,
        scorecard.quality_dashboard_daily,
        suspects.suspect_order_scores,
        volumes.feed_freshness,
        volumes.daily_volume_by_feed,
        volumes.daily_volume_anomalies,
        volumes.arrival_lag_profile,
    ),
    "Staging, models and marts": (
        marts.plan_allowance_use,
        marts.location_daily_revenue,
        marts.plan_tender_violations,
        marts.plan_swipes_by_fiscal_week,
        key_counts.approx_weekly_key_counts,
        models.build_and_test_models,
        publishing.publish_warehouse,
        staging.stage_orders,
        staging.stage_kiosk,
        staging.stage_payments,
        staging.stage_swipes,
    ),
    "Routines": (
        daily.daily_load_and_test,
        refresh.full_refresh_run,
        report.data_profile_report,
    ),
    "Streams": (
        kiosk_streams.stream_kiosk_landing,
        kiosk_streams.stream_kiosk_hourly_sales,
        kiosk_streams.stream_quality_monitor,
        payment_streams.stream_payment_status,
        payment_streams.stream_unmatched_payments,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs
}
