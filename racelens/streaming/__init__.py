"""Incremental jobs over arriving results."""
