"""Ingestion: strict parsing of delivered files, merges into stored tables, and quality checks."""
