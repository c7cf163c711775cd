"""Jobs that incrementally load new events into a stored result and report the changes.

If ``load`` is given, the input table holds only new events and is loaded under that name.
Otherwise it holds the full history: events before ``since`` are loaded first, then the rest.
In both modes, reruns are idempotent and an interrupted job resumes where it stopped.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellsign.customers.incremental import CustomerMaster
from tellsign.functions.times import timestamp_ntz_literal
from tellsign.insiders.incremental import AlertBook
from tellsign.logins.incremental import FlaggedLog
from tellsign.rules import Limits
from tellsign.sources.parquet import read_tables
from tellsign.sources.scratch import resolve_output_path

NEW_PERIOD = date(2025, 12, 1)


def incremental_login_flags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = NEW_PERIOD,
    load: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Load a batch of logins into the flagged log, updating existing rows whose flag changes."""
    log = FlaggedLog(
        spark, resolve_output_path(spark, output_dir, "flagged_log"), limits.logins
    )
    return _apply_loads(log, read_tables(spark, data_dir, "auth_logs"), since, load)


def incremental_insider_flags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = NEW_PERIOD,
    load: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Load a batch of accesses, raising or withdrawing alerts on older rows as baselines change."""
    alert_store = AlertBook(
        spark, resolve_output_path(spark, output_dir, "insider_alerts"), limits.insiders
    )
    return _apply_loads(
        alert_store,
        read_tables(spark, data_dir, "access_logs", "hr_roster"),
        since,
        load,
    )


def incremental_segment_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = NEW_PERIOD,
    load: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Merge a batch of transactions into the customer master and report segment changes."""
    output_path = resolve_output_path(spark, output_dir, "customer_totals")
    master = CustomerMaster(spark, output_path, limits.segments)
    tables = read_tables(spark, data_dir, "transaction_history", "customer_profiles")
    return _apply_loads(master, tables, since, load)


def _apply_loads(
    target: FlaggedLog | AlertBook | CustomerMaster,
    tables: list[DataFrame],
    since: date,
    load: str | None,
) -> DataFrame:
    events, *lookup_tables = tables
    loads = {load: events} if load else _split_by_period(events, since)
    if not load and set(target.store.loads()) - loads.keys():
        raise ValueError(
            f"{target.store.path} holds other loads, which the history would repeat"
        )
    for load_name, batch_df in loads.items():
        target.add(load_name, batch_df, *lookup_tables)
    return target.changes_from(list(loads)[-1])


def _split_by_period(events: DataFrame, since: date) -> dict[str, DataFrame]:
    """Split events into two loads at ``since``. Null timestamps go to the later load."""
    event_time = F.col("timestamp")
    cutoff = timestamp_ntz_literal(since)
    return {
        f"before-{since}": events.filter(event_time < cutoff),
        f"since-{since}": events.filter((event_time >= cutoff) | event_time.isNull()),
    }
