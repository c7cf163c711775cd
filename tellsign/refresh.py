"""Incremental refresh: ingest the four feeds, export the tables as CSV, and rerun the analyses."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellsign.analyses import (
    ANALYSES,
    Analysis,
    run_analyses,
    run_concurrently,
    get_pending_analyses,
)
from tellsign.ingest.deliveries import AccessTable, Ledger, LoginTable, Roster
from tellsign.operators.tables import union_all
from tellsign.rules import Limits
from tellsign.sources import files
from tellsign.sources.csv import empty_strings_to_null, read_csv_source, csv_sink
from tellsign.sources.inputs import InputCatalog
from tellsign.sources.scratch import scratch_scope


class IncrementalInputs:
    """The five analysis input tables, updated incrementally from deliveries stored under ``path``.

    Args:
        initial_tables: Snapshot of each input table before the first delivery.
    """

    def __init__(
        self, spark: SparkSession, path: str, initial_tables: Mapping[str, DataFrame]
    ):
        self._spark = spark
        self._path = path
        self._opening = initial_tables
        self.logins = LoginTable(spark, f"{path}/delivered_logins")
        self.accesses = AccessTable(spark, f"{path}/delivered_accesses")
        self.ledger = Ledger(spark, f"{path}/ledger")
        self.roster = Roster(spark, f"{path}/roster")

    def tables(self) -> dict[str, DataFrame]:
        """Return the current inputs. Delivered logins have a ``line_id`` instead of a ``row_id``."""
        accesses_df = self.accesses.rows().drop("line_id")
        return {
            "auth_logs": union_all([self._opening["auth_logs"], self.logins.rows()]),
            "access_logs": union_all([self._opening["access_logs"], accesses_df]),
            "hr_roster": self.roster.rows(),
            "transaction_history": self.ledger.rows(),
            "customer_profiles": self._opening["customer_profiles"],
        }

    def refresh(self, lines_df: DataFrame, limits: Limits = Limits()) -> DataFrame:
        """Ingest a delivery and return per-subject label counts for the initial and current tables.

        The n-th delivery is written to ``editions/<n>``, with the updated ``tables`` and the
        published ``analyses`` as CSV. Deliveries are identified by content, so this is idempotent:
        a rerun resumes an interrupted refresh and is otherwise a no-op.
        """
        edition_dir = f"{self._path}/editions/{self._load(lines_df)}"
        analyses = [analysis.under(limits) for analysis in ANALYSES]
        analyses_dir = f"{edition_dir}/analyses"
        report_path = f"{edition_dir}/label_changes"
        if get_pending_analyses(self._spark, analyses_dir):
            with scratch_scope():
                export_tasks = [
                    partial(csv_sink, df, f"{edition_dir}/tables/{table}")
                    for table, df in self.tables().items()
                ]
                run_concurrently(self._spark, export_tasks)
        if not files.exists(self._spark, f"{report_path}/_SUCCESS"):
            run_analyses(
                self._spark,
                InputCatalog(f"{edition_dir}/tables"),
                analyses_dir,
                analyses,
            )
            with scratch_scope():
                changes_df = union_all(
                    self._label_changes(analysis, analyses_dir) for analysis in analyses
                )
                changes_df.write.mode("overwrite").parquet(report_path)
        for analysis in analyses:
            analysis.check_limits(self._spark, f"{analyses_dir}/{analysis.name}")
        return self._spark.read.parquet(report_path)

    def _load(self, lines_df: DataFrame) -> int:
        """Load a delivery into each store that doesn't have it yet; return its sequence number."""
        line_count, checksum = lines_df.agg(
            F.count("*"), F.bit_xor(F.xxhash64(*lines_df.columns))
        ).first()
        delivery_name = f"delivery-{line_count}-{checksum}"
        self.ledger.open(self._opening["transaction_history"])
        self.roster.open(self._opening["hr_roster"])
        stores = (self.logins, self.accesses, self.ledger, self.roster)
        run_concurrently(
            self._spark,
            [partial(store.load, lines_df, delivery_name) for store in stores],
        )
        return self.roster.store.number_of(delivery_name)

    def _label_changes(self, analysis: Analysis, analyses_dir: str) -> DataFrame:
        initial_dfs = [
            empty_strings_to_null(self._opening[table]) for table in analysis.tables
        ]
        before_df = analysis.analyse(*initial_dfs, analysis.rules).select(
            analysis.subject, analysis.label
        )
        path = f"{analyses_dir}/{analysis.name}/{analysis.output}"
        after_df = read_csv_source(self._spark, path, before_df.schema).select(
            before_df.columns
        )
        combined_df = union_all([before_df, after_df.withColumn("after", F.lit(True))])
        counts_df = (
            combined_df.toDF("subject_id", "label", "after")
            .groupBy("subject_id", "label")
            .agg(
                F.count_if(F.isnull("after")).alias("rows_before"),
                F.count("after").alias("rows_after"),
            )
        )
        return counts_df.select(F.lit(analysis.name).alias("analysis"), "*")
