"""Data quality checks for the feeds: scoring, cross-feed reconciliation and anomaly detection."""
