"""Runnable jobs that wire the analyses to their inputs and outputs.

Each job takes a Spark session and the directory of Parquet input tables, and returns its result. A
job that also writes takes an ``output_dir``; without one it writes to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules define the same results in plain DuckDB SQL, and the
tests validate the jobs against those reference queries.
"""
