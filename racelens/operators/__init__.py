"""Analytic queries over the raw results tables, one DataFrame function each."""
