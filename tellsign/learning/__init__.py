"""Spark ML models for patterns that rule-based detection cannot capture."""
