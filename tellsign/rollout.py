"""Roll out new rule limits to all three analyses, their dashboards and the watchlist in one job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellsign.analyses import ANALYSES, CUSTOMERS, INSIDER, TAKEOVER, Analysis
from tellsign.customers import segments, value
from tellsign.insiders import detection as insiders
from tellsign.insiders import reports as insider_reports
from tellsign.logins import detection as logins
from tellsign.logins import reports as login_reports
from tellsign.logins.failures import failure_evidence
from tellsign.operators.tables import attach_scalar, apply_to_subset, union_all
from tellsign.rules import InsiderRules, Limits, LoginRules, SegmentRules
from tellsign.sources.csv import empty_strings_to_null, csv_sink
from tellsign.sources.inputs import (
    FILE_ORDER,
    ROW_KEY,
    InputCatalog,
    get_login_order_columns,
)
from tellsign.sources.limits import record_or_validate_limits
from tellsign.sources.parquet import write_table
from tellsign.sources.scratch import materialize, scratch_scope

_OLD_LABEL_COLUMN = "old_label"


def roll_out_rules(
    spark: SparkSession,
    inputs: InputCatalog,
    output_dir: str,
    limits: Limits,
    old_limits: Limits = Limits(),
) -> DataFrame:
    """Overwrite every output using the new limits and return row counts by old and new label.

    Login hops, baselines and account totals are computed once and evaluated against both sets of
    limits. Each dashboard is built from the same materialized rows as its output, so the two are
    consistent. The limits are recorded last, after all other writes have succeeded.
    """
    with scratch_scope():
        logins_df, accesses_df, roster_df, ledger_df, profiles_df = [
            empty_strings_to_null(inputs.load(spark, table))
            for analysis in ANALYSES
            for table in analysis.tables
        ]
        labelled_logins_df = materialize(
            _relabel_logins(logins_df, old_limits.logins, limits.logins)
        )
        labelled_accesses_df = materialize(
            _relabel_accesses(
                accesses_df, roster_df, old_limits.insiders, limits.insiders
            )
        )
        master_df = materialize(
            _relabel_accounts(
                ledger_df, profiles_df, old_limits.segments, limits.segments
            )
        )
        outputs = {
            TAKEOVER: labelled_logins_df,
            INSIDER: labelled_accesses_df,
            CUSTOMERS: master_df.select(
                *segments.get_master_columns(profiles_df),
                CUSTOMERS.label,
                _OLD_LABEL_COLUMN,
            ),
        }
        reports = {
            "login_threat_dashboard": login_reports.threat_dashboard(
                labelled_logins_df
            ),
            "insider_threat_dashboard": insider_reports.build_threat_dashboard(
                labelled_accesses_df
            ),
            "segment_revenue_dashboard": value.build_revenue_dashboard(master_df),
            "watchlist": failure_evidence(logins_df, limits.logins).filter(
                "suspicious"
            ),
        }
        for analysis, df in outputs.items():
            csv_sink(df.drop(_OLD_LABEL_COLUMN), f"{output_dir}/{analysis.output}")
        for name, report_df in reports.items():
            write_table(report_df, f"{output_dir}/{name}")
        changes_df = union_all(_label_changes(*output) for output in outputs.items())
        written_df = write_table(changes_df, f"{output_dir}/label_changes")
    record_or_validate_limits(spark, output_dir, limits.by_name(), in_use=False)
    return written_df


def _relabel_logins(
    logins_df: DataFrame, old_rules: LoginRules, new_rules: LoginRules
) -> DataFrame:
    def relabel_travel(successful_df: DataFrame) -> DataFrame:
        hops_df = logins.with_previous_login(
            successful_df, get_login_order_columns(logins_df)
        )
        old_labels_df = logins.label_impossible_travel(
            logins.with_travel_metrics(hops_df, old_rules)
        )
        return logins.label_impossible_travel(
            logins.with_travel_metrics(
                _rename_to_old_label(old_labels_df, TAKEOVER), new_rules
            )
        )

    def relabel_brute_force(remaining_df: DataFrame) -> DataFrame:
        old_labels_df = _rename_to_old_label(
            logins.detect_brute_force(remaining_df, old_rules), TAKEOVER
        )
        return logins.label_brute_force(
            old_labels_df, logins.suspicious_ips(remaining_df, new_rules)
        )

    flagged_df = apply_to_subset(
        logins_df, logins.is_successful_login(), relabel_travel, relabel_brute_force
    )
    return flagged_df.select(
        *logins_df.columns, TAKEOVER.label, _OLD_LABEL_COLUMN
    ).drop(FILE_ORDER, ROW_KEY)


def _relabel_accesses(
    accesses_df: DataFrame,
    roster_df: DataFrame,
    old_rules: InsiderRules,
    new_rules: InsiderRules,
) -> DataFrame:
    flagged_df = insiders.flag_insider_threats(
        accesses_df, roster_df, new_rules, evidence=True
    )
    return flagged_df.withColumn(
        _OLD_LABEL_COLUMN, insiders.threat_label(old_rules)
    ).drop(*insiders.EVIDENCE_COLUMNS)


def _relabel_accounts(
    ledger_df: DataFrame,
    profiles_df: DataFrame,
    old_rules: SegmentRules,
    new_rules: SegmentRules,
) -> DataFrame:
    rfm_df = segments.compute_account_rfm(ledger_df)
    old_labels_df = _rename_to_old_label(
        segments.segment_accounts(rfm_df, profiles_df, old_rules), CUSTOMERS
    )
    cutoff_df = segments.compute_value_cutoff(rfm_df, new_rules.top_quantile)
    return segments.label_segments(attach_scalar(old_labels_df, cutoff_df), new_rules)


def _rename_to_old_label(df: DataFrame, analysis: Analysis) -> DataFrame:
    return df.withColumnRenamed(analysis.label, _OLD_LABEL_COLUMN)


def _label_changes(analysis: Analysis, df: DataFrame) -> DataFrame:
    counts_df = df.groupBy(
        _OLD_LABEL_COLUMN, F.col(analysis.label).alias("new_label")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(analysis.subject).alias("subject_count"),
    )
    return counts_df.select(F.lit(analysis.name).alias("analysis"), "*")
