"""Shared column expressions and fragments of the DuckDB check SQL."""
