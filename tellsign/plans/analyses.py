"""Jobs that run analyses end to end. Most first stage the Parquet input tables as CSV."""

from pyspark.sql import DataFrame, SparkSession

from tellsign.analyses import (
    ANALYSES,
    CUSTOMERS,
    INSIDER,
    TAKEOVER,
    Analysis,
    run_analyses,
    run_analysis,
    get_pending_analyses,
)
from tellsign.refresh import IncrementalInputs
from tellsign.rollout import roll_out_rules
from tellsign.rules import Limits
from tellsign.sources.csv import repartition_large_files
from tellsign.sources.inputs import InputCatalog, stage_as_csv
from tellsign.sources.parquet import read_table
from tellsign.sources.scratch import resolve_output_path, scratch_scope

# Default thresholds for the rule change rollout.
PROPOSED_LIMITS = Limits().changed(
    max_failures=20,
    max_kmh=900.0,
    massive_bytes=2_000_000_000,
    max_z=3.0,
    min_bytes=50_000_000,
    top_quantile=0.9,
    recent_days=21,
    risk_days=45,
    churn_days=120,
    new_days=30,
)


def account_takeover_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Label every login as brute force, impossible travel or benign, from CSV to CSV."""
    return _run_staged(spark, TAKEOVER.under(limits), data_dir, output_dir)


def insider_threat_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Label every access as off-shift exfiltration, slow leak or benign, from CSV to CSV."""
    return _run_staged(spark, INSIDER.under(limits), data_dir, output_dir)


def customer_segment_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Build the customer master with recency, frequency, value and segment, from CSV to CSV."""
    return _run_staged(spark, CUSTOMERS.under(limits), data_dir, output_dir)


def all_analyses_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Publish any analyses missing from the output directory, and summarise all three."""
    output_path = resolve_output_path(spark, output_dir, "analyses")
    required_tables = [
        table
        for analysis in get_pending_analyses(spark, output_path)
        for table in analysis.tables
    ]
    analyses = [analysis.under(limits) for analysis in ANALYSES]
    with scratch_scope():
        return run_analyses(
            spark, stage_as_csv(spark, data_dir, required_tables), output_path, analyses
        )


def delivery_refresh_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Ingest the delivered feeds, export the tables, rerun the analyses and report the changes."""
    tables = [table for analysis in ANALYSES for table in analysis.tables]
    initial_tables = {table: read_table(spark, data_dir, table) for table in tables}
    inputs = IncrementalInputs(
        spark, resolve_output_path(spark, output_dir, "deliveries"), initial_tables
    )
    return inputs.refresh(read_table(spark, data_dir, "csv_lines"), limits)


def rule_change_rollout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: Limits = PROPOSED_LIMITS,
) -> DataFrame:
    """Write analyses, dashboards and watchlist with new thresholds, and count the label changes."""
    return roll_out_rules(
        spark,
        InputCatalog(data_dir),
        resolve_output_path(spark, output_dir, "rollout"),
        limits,
    )


def _run_staged(
    spark: SparkSession, analysis: Analysis, data_dir: str, output_dir: str | None
) -> DataFrame:
    output_path = resolve_output_path(spark, output_dir, analysis.name)
    with scratch_scope():
        inputs = stage_as_csv(spark, data_dir, analysis.tables)
        result_df = run_analysis(spark, analysis, inputs, output_path)
    return repartition_large_files(result_df, f"{output_path}/{analysis.output}")
