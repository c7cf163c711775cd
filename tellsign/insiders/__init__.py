"""Insider threats: exfiltration outside working hours, slow leaks, and access reviews."""
