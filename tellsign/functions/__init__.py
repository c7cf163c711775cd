"""Native column expressions (no UDFs), independent of the session time zone and ANSI mode."""
