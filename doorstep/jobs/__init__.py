"""Batch job entry points. Each reads stored data, runs one pipeline step and writes the result."""
