"""Generic DataFrame operators that stay exact and evenly partitioned under heavy key skew."""
