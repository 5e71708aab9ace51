"""Data quality checks on the raw exports, and audits of the loading and cleaning steps."""
