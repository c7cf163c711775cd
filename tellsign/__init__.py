"""Behavioural analytics on Spark: account takeover, insider threats and customer value."""
