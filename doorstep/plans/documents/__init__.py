"""Queries on order lines and order documents."""
