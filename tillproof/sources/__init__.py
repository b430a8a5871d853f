"""Readers for tables with declared schemas and for landed CSV, JSON and YAML files."""
