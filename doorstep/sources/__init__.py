"""Readers and writers for raw exports, stored tables, JSON Lines and relational databases."""
