"""Queries that load the raw exports into tables."""
