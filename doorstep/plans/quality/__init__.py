"""Queries that validate the raw exports and audit data cleaning."""
