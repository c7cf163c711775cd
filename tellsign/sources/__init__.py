"""Data sources and sinks: declared schemas, Parquet, CSV, scratch tables and restartable stores."""
