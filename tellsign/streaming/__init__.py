"""Structured Streaming jobs that keep late rows and converge to their batch analysis results."""
