"""Ingestion of raw logs and database changes as messages, and data quality checks on the feeds."""
