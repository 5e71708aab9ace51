"""Queries on seasonality, routes, sellers and buyers."""
