"""Ingestion jobs: validate landed files, load them into raw tables, and merge them into history."""
