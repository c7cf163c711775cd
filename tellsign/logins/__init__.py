"""Account takeover detection: brute force, impossible travel, and supporting evidence."""
