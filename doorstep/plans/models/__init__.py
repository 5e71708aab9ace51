"""Queries that prepare features and train models."""
