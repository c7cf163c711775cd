"""Run the three analyses end to end: read input files, write labelled CSV and label counts."""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellsign.customers.segments import segment_customers
from tellsign.insiders.detection import flag_insider_threats
from tellsign.logins.detection import flag_auth_threats
from tellsign.operators.tables import record, union_all
from tellsign.rules import (
    ACCESS_THREAT_LABELS,
    CUSTOMER_SEGMENTS,
    LOGIN_THREAT_LABELS,
    InsiderRules,
    Limits,
    LoginRules,
    Rules,
    SegmentRules,
)
from tellsign.sources import files
from tellsign.sources.csv import read_csv_source, csv_sink
from tellsign.sources.inputs import (
    FILE_ORDER,
    ROW_KEY,
    InputCatalog,
    get_login_order_columns,
)
from tellsign.sources.limits import record_or_validate_limits
from tellsign.sources.scratch import row_count, scratch_scope

logger = logging.getLogger(__name__)

# Spark config: flagged logs above this row count are gzipped, as they exceed spreadsheet limits.
MAX_PLAIN_ROWS_SETTING = "spark.tellsign.maxPlainRows"
MAX_PLAIN_ROWS = 1 << 20

_SUMMARY_TABLE = "label_summary"
_SUMMARY_SCHEMA = "analysis string, label string, row_count bigint"


@dataclass(frozen=True)
class Analysis:
    """Definition of an analysis: its inputs, labelling logic and output.

    Attributes:
        tables: Input table names, in the order they are passed to ``analyse`` before the rules.
        output: Name of the output directory for labelled rows.
        subject: Column that identifies the user, employee or account.
        label: Column whose values, listed in ``labels``, are counted for the summary.
        log: Input table whose rows are all preserved in the output, if any.
        compression: Compression codec for the labelled CSV files.
    """

    name: str
    tables: tuple[str, ...]
    analyse: Callable[..., DataFrame]
    rules: Rules
    output: str
    subject: str
    label: str
    labels: tuple[str, ...]
    log: str | None = None
    compression: str = "none"

    def under(self, limits: Limits) -> "Analysis":
        """Return a copy of this analysis with the relevant limits applied to its rules."""
        overrides = {name: limits.by_name()[name] for name in asdict(self.rules)}
        return replace(self, rules=replace(self.rules, **overrides))

    def write(self, tables: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
        """Write the labelled rows and label counts as CSV, and return the written rows."""
        labelled = self.analyse(*[tables[name] for name in self.tables], self.rules)
        spark = labelled.sparkSession
        observation = Observation()
        counters = [
            F.count_if(F.col(self.label) == label).alias(label) for label in self.labels
        ]
        observed = labelled.observe(observation, *counters)
        written = csv_sink(
            observed, f"{output_dir}/{self.output}", compression=self.compression
        )
        rows = [
            record(analysis=self.name, label=label, row_count=count)
            for label, count in sorted(
                observation.get.items(), key=lambda item: (-item[1], item[0])
            )
        ]
        counts = (
            spark.range(1)
            .select(F.inline(F.array(*rows)))
            .filter(F.col("row_count") > 0)
        )
        _write_summary(counts, output_dir)
        record_or_validate_limits(spark, output_dir, asdict(self.rules), in_use=False)
        return written

    def check_limits(self, spark: SparkSession, output_dir: str) -> None:
        """Raise an error if the existing output was produced with different limits."""
        record_or_validate_limits(spark, output_dir, asdict(self.rules), in_use=True)


def _flag_logins(logins: DataFrame, rules: LoginRules) -> DataFrame:
    row_key = ROW_KEY if ROW_KEY in logins.columns else None
    flagged = flag_auth_threats(
        logins, rules, tiebreak=get_login_order_columns(logins), row_key=row_key
    )
    return flagged.drop(FILE_ORDER, ROW_KEY)


def _build_customer_master(
    transactions: DataFrame, profiles: DataFrame, rules: SegmentRules
) -> DataFrame:
    return segment_customers(transactions, profiles, rules).orderBy("account_id")


TAKEOVER = Analysis(
    name="takeover",
    tables=("auth_logs",),
    analyse=_flag_logins,
    rules=LoginRules(),
    output="flagged_logins",
    subject="user_id",
    label="flagged_threat",
    labels=LOGIN_THREAT_LABELS,
    log="auth_logs",
)
INSIDER = Analysis(
    name="insider",
    tables=("access_logs", "hr_roster"),
    analyse=flag_insider_threats,
    rules=InsiderRules(),
    output="flagged_accesses",
    subject="employee_id",
    label="flagged_threat",
    labels=ACCESS_THREAT_LABELS,
    log="access_logs",
)
CUSTOMERS = Analysis(
    name="customers",
    tables=("transaction_history", "customer_profiles"),
    analyse=_build_customer_master,
    rules=SegmentRules(),
    output="customer_master",
    subject="account_id",
    label="customer_segment",
    labels=CUSTOMER_SEGMENTS,
)
ANALYSES = (TAKEOVER, INSIDER, CUSTOMERS)


def run_analysis(
    spark: SparkSession, analysis: Analysis, inputs: InputCatalog, output_dir: str
) -> DataFrame:
    """Run one analysis, overwriting any previous output.

    Returns the labelled rows. Use :func:`read_summary` for the label counts.
    """
    with scratch_scope():
        tables = {name: inputs.load(spark, name) for name in analysis.tables}
        return analysis.write(tables, output_dir)


def run_analyses(
    spark: SparkSession,
    inputs: InputCatalog,
    output_dir: str,
    analyses: Sequence[Analysis] = ANALYSES,
) -> DataFrame:
    """Run analyses as one restartable unit, then write and return their combined label summary.

    All inputs are read and validated before anything is written. The analyses run concurrently,
    each in a staging directory that is renamed to ``output_dir/<name>`` on completion. Analyses
    with existing output are skipped, so use a separate output directory for each scheduled run.

    Flagged logs with more rows than ``MAX_PLAIN_ROWS_SETTING`` are published as ``*.csv.gz``.
    """
    pending = get_pending_analyses(spark, output_dir, analyses)
    for analysis in set(analyses) - set(pending):
        analysis.check_limits(spark, f"{output_dir}/{analysis.name}")
    with scratch_scope():
        tables = {
            name: inputs.load(spark, name)
            for analysis in pending
            for name in analysis.tables
        }
        run_concurrently(
            spark,
            [
                partial(_publish_analysis, spark, analysis, tables, output_dir)
                for analysis in pending
            ],
        )
    analysis_dirs = [f"{output_dir}/{analysis.name}" for analysis in analyses]
    return _write_summary(read_summary(spark, *analysis_dirs), output_dir)


def run_concurrently(
    spark: SparkSession, tasks: Sequence[Callable[[], object]]
) -> None:
    """Run independent tasks concurrently, waiting for all to finish before raising any error."""
    with ThreadPoolExecutor(len(tasks) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    for future in futures:
        future.result()


def get_pending_analyses(
    spark: SparkSession, output_dir: str, analyses: Sequence[Analysis] = ANALYSES
) -> list[Analysis]:
    """Return the analyses that :func:`run_analyses` has not yet completed in ``output_dir``."""
    return [
        analysis
        for analysis in analyses
        if not files.exists(spark, f"{output_dir}/{analysis.name}")
    ]


def read_summary(spark: SparkSession, *output_dirs: str) -> DataFrame:
    """Read the label counts from the output directories and rank them within each analysis."""
    schema = StructType.fromDDL(_SUMMARY_SCHEMA)
    counts = union_all(
        read_csv_source(spark, f"{directory}/{_SUMMARY_TABLE}", schema)
        for directory in output_dirs
    )
    rank_window = Window.partitionBy("analysis").orderBy(F.desc("row_count"), "label")
    ranked = counts.withColumn("label_rank", F.row_number().over(rank_window))
    return ranked.orderBy("analysis", "label_rank")


def _publish_analysis(
    spark: SparkSession,
    analysis: Analysis,
    tables: Mapping[str, DataFrame],
    output_dir: str,
) -> None:
    staging_path = f"{output_dir}/_drafts/{analysis.name}-{uuid.uuid4().hex}"
    max_plain_rows = int(spark.conf.get(MAX_PLAIN_ROWS_SETTING, str(MAX_PLAIN_ROWS)))
    if analysis.log and row_count(tables[analysis.log]) > max_plain_rows:
        analysis = replace(analysis, compression="gzip")
    with scratch_scope():
        analysis.write(tables, staging_path)
    files.rename(spark, staging_path, f"{output_dir}/{analysis.name}")
    logger.info("published %s/%s", output_dir, analysis.name)


def _write_summary(counts: DataFrame, output_dir: str) -> DataFrame:
    """Write the summary as a single CSV file, since it has only one row per label."""
    return csv_sink(counts.coalesce(1), f"{output_dir}/{_SUMMARY_TABLE}")
