"""Storage layer: Parquet tables with atomic commits, CSV exports and temporary storage."""
