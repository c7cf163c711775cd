"""Jobs that export full tables as CSV for downstream tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellsign.customers.value import sort_chronological
from tellsign.logins.reports import sort_user_timeline
from tellsign.operators.joins import bloom_lookup_join
from tellsign.operators.tables import union_all
from tellsign.sources import csv
from tellsign.sources.parquet import read_table, read_tables, with_source_row_id
from tellsign.sources.scratch import checkpoint_sorted, resolve_output_path


def label_holdout_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the login log with and without ground-truth labels; return both copies as written."""
    logins, labels = read_tables(spark, data_dir, "auth_logs", "login_labels")
    output_path = resolve_output_path(spark, output_dir, "label_holdout")
    exports = csv.label_holdout_export(
        logins,
        ["threat_type"],
        f"{output_path}/raw",
        f"{output_path}/labelled",
        attach_labels=lambda df: bloom_lookup_join(df, labels, "row_id"),
    )
    return union_all(
        df.select(F.lit(name).alias("copy_name"), "*") for name, df in exports.items()
    )


def user_timeline_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the login log sorted by user and timestamp, giving a timeline for each account."""
    timeline = checkpoint_sorted(
        sort_user_timeline(read_table(spark, data_dir, "auth_logs"))
    )
    csv.csv_sink(timeline, resolve_output_path(spark, output_dir, "user_timeline"))
    return timeline


def chronological_ledger_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full ledger sorted by timestamp, including late-arriving rows."""
    ledger = with_source_row_id(
        read_table(spark, data_dir, "transaction_history"), "origin"
    )
    sorted_ledger = checkpoint_sorted(sort_chronological(ledger, tiebreak=["origin"]))
    csv.csv_sink(
        sorted_ledger, resolve_output_path(spark, output_dir, "chronological_ledger")
    )
    return sorted_ledger
