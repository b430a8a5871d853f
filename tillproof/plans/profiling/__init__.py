"""Single-table data profiling for the raw and master tables."""
