"""Data quality checks and audits for the raw feed, staged quotes and incremental tables."""
