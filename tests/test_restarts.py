"""Streams, loads and deliveries end up right however they are cut, stopped or repeated."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tellsign.customers.incremental import CustomerMaster
from tellsign.ingest.deliveries import (
    FILE_REPORT,
    DuplicateKeyError,
    Ledger,
    LoginTable,
    Roster,
)
from tellsign.ingest.feeds import QUARANTINE
from tellsign.insiders.detection import transfer_baselines
from tellsign.insiders.incremental import AlertBook
from tellsign.logins.incremental import FlaggedLog
from tellsign.plans import shared_sql, steps_sql, streams_sql
from tellsign.plans.incremental import incremental_login_flags
from tellsign.plans.streams import stream_ip_failure_counts, stream_login_dedup
from tellsign.rules import Limits
from tellsign.sources.limits import OtherLimitsError
from tellsign.sources.parquet import read_table, read_tables
from tellsign.sources.replay import read_directory_stream
from tellsign.sources.schemas import get_column_names
from tellsign.sources.store import hash_bucket
from tellsign.streaming.customers import LiveAccounts
from tellsign.streaming.insiders import AccessIngest, DataLossAlerts, WorkingSessions
from tellsign.streaming.job import AppendingJob
from tellsign.streaming.logins import (
    BreachAlerts,
    BruteForceWindows,
    FailureWatchlist,
    LoginDeduplication,
    TravelAlerts,
)
from tellsign.streaming.sprays import SprayWaves
from tests.support import (
    assert_rows,
    assert_tables_equal,
    at,
    create_df,
    collect_rows,
    run_sql,
    get_sample_data_dir,
    write_rows,
    write_tables,
)


def shuffle_into_batches(rows: list[tuple], parts: int) -> list[list[tuple]]:
    shuffled = random.Random(11).sample(rows, len(rows))
    return [shuffled[start::parts] for start in range(parts)]


def inject_commit_failure(store, number: int, *, committed: bool) -> None:
    """Make a store fail in its load of that number, just before or just after the commit."""
    apply = store.apply

    def failing_apply(load, step):
        if len(store.loads()) != number:
            return apply(load, step)
        store.apply = apply

        def step_then_fail(commit) -> None:
            step(commit)
            raise InterruptedError("stopped")

        apply(load, step if committed else step_then_fail)
        raise InterruptedError("stopped")

    store.apply = failing_apply


def simulate_sink_crash(folder, number: int, *, committed: bool) -> None:
    """Leave a file sink as a stop would, just before or just after it commits that batch."""
    for log in ["_checkpoint/commits", *["rows/_spark_metadata"] * (not committed)]:
        for name in (
            f"{number}",
            f".{number}.crc",
            f"{number}.crc",
            f".{number}.crc.crc",
        ):
            (folder / log / name).unlink(missing_ok=True)


def to_login_dicts(attempts: list[tuple]) -> list[dict]:
    names = get_column_names("portal_logins")
    return [dict(zip(names, attempt)) for attempt in attempts]


def data_loss_alerts(spark, path: str, data_dir: str) -> DataLossAlerts:
    accesses, roster = read_tables(spark, data_dir, "access_logs", "hr_roster")
    history = accesses.filter(F.col("timestamp") < "2025-10-01")
    return DataLossAlerts(spark, path, roster, transfer_baselines(history))


# For each stream: its input table, the method that reads its result, and what that must equal.
STREAMING_CASES = {
    LoginDeduplication: ("auth_logs", "logins", streams_sql.STREAM_LOGIN_DEDUP),
    FailureWatchlist: ("auth_logs", "addresses", streams_sql.STREAM_IP_FAILURE_COUNTS),
    BruteForceWindows: ("auth_logs", "alerts", streams_sql.STREAM_BRUTE_FORCE_WINDOWS),
    BreachAlerts: ("auth_logs", "alerts", streams_sql.STREAM_BREACH_ALERTS),
    TravelAlerts: ("auth_logs", "alerts", streams_sql.STREAM_IMPOSSIBLE_TRAVEL),
    SprayWaves: ("auth_logs", "waves", streams_sql.STREAM_PASSWORD_SPRAYS),
    AccessIngest: ("csv_lines", "lines", streams_sql.STREAM_ACCESS_INGEST),
    DataLossAlerts: ("access_logs", "alerts", streams_sql.STREAM_INSIDER_ALERTS),
    WorkingSessions: ("access_logs", "sessions", streams_sql.STREAM_ACCESS_SESSIONS),
    LiveAccounts: ("transaction_history", "accounts", streams_sql.STREAM_RFM_UPSERT),
}


@pytest.mark.parametrize("kind", STREAMING_CASES)
def test_a_stream_of_shuffled_rows_survives_two_stops(
    spark, large_spark, hostile, hostile_dir, tmp_path, side_by_side, kind
):
    def check(job_class) -> None:
        table, method, expected = STREAMING_CASES[job_class]
        folder = tmp_path / job_class.__name__
        portal = (
            to_login_dicts(hostile["portal_logins"]) if job_class is SprayWaves else []
        )
        batches = shuffle_into_batches(hostile[table] + portal, 4)
        session = large_spark if job_class is DataLossAlerts else spark
        build = (
            partial(data_loss_alerts, data_dir=hostile_dir)
            if job_class is DataLossAlerts
            else job_class
        )

        def arrive(*numbers: int):
            for number in numbers:
                write_rows(
                    folder / f"feed/{number}.parquet", table, batches[number], number
                )
            feed = read_directory_stream(
                session, str(folder / "feed"), table, files_per_batch=1
            )
            return build(session, str(folder / "out")), feed

        for numbers, committed in (((0, 1), False), ((2,), True)):
            job, feed = arrive(*numbers)
            if isinstance(job, AppendingJob):
                job.catch_up(feed)
                simulate_sink_crash(folder / "out", numbers[-1], committed=committed)
            else:
                inject_commit_failure(job.store, numbers[-1], committed=committed)
                with pytest.raises(StreamingQueryException, match="stopped"):
                    job.catch_up(feed)
                job.store.compact()
        job, feed = arrive(3)
        job.catch_up(feed)
        if not isinstance(job, AppendingJob):
            assert job.store.loads() == [f"batch-{number}" for number in range(4)]
        context = (
            read_tables(spark, hostile_dir, "customer_profiles")
            if job_class is LiveAccounts
            else []
        )
        assert_tables_equal(
            getattr(job, method)(*context), run_sql(hostile_dir, expected)
        )

    side_by_side(check, kind)


def test_a_replay_takes_several_batches_and_adds_nothing_the_second_time(
    spark, hostile_dir, tmp_path
):
    first = collect_rows(stream_ip_failure_counts(spark, hostile_dir, str(tmp_path)))
    assert_rows(stream_ip_failure_counts(spark, hostile_dir, str(tmp_path)), first)
    assert (
        len(FailureWatchlist(spark, str(tmp_path / "live_watchlist")).store.loads())
        == 3
    )


@pytest.mark.parametrize("files", [1, 5, 6])
def test_a_resumed_stream_takes_in_a_new_file_whatever_the_tables_size(
    spark, tmp_path, files
):
    def arrive(number: int, logins: int) -> None:
        rows = [(n, at(minutes=n), f"U{number}") for n in range(logins)]
        write_rows(tmp_path / f"auth_logs.parquet/{number}.parquet", "auth_logs", rows)

    for number in range(files):
        arrive(number, logins=1)
    assert (
        stream_login_dedup(spark, str(tmp_path), str(tmp_path / "out")).count() == files
    )
    arrive(files, logins=10)
    assert (
        stream_login_dedup(spark, str(tmp_path), str(tmp_path / "out")).count()
        == files + 10
    )


def test_a_stream_refuses_a_single_file_that_was_replaced(spark, tmp_path):
    write_rows(tmp_path / "auth_logs.parquet", "auth_logs", [(1,)])
    assert stream_login_dedup(spark, str(tmp_path), str(tmp_path / "out")).count() == 1
    write_rows(tmp_path / "auth_logs.parquet", "auth_logs", [(1,), (2, at(), "U")])
    for every in (None, "1 second"):
        with pytest.raises(ValueError, match="was replaced"):
            stream_login_dedup(spark, str(tmp_path), str(tmp_path / "out"), every)


def test_a_late_login_withdraws_an_alert_of_a_running_stream(spark, tmp_path):
    def arrive(row_id: int, minutes: int, longitude: float | None) -> list[tuple]:
        login = (
            row_id,
            at(minutes=minutes),
            "U",
            None,
            0.0,
            longitude,
            None,
            None,
            None,
            "Success",
        )
        write_rows(tmp_path / "feed/_arriving", "auth_logs", [login])
        (tmp_path / "feed/_arriving").rename(tmp_path / f"feed/{row_id}.parquet")
        while len(job.store.loads()) < row_id:
            query.processAllAvailable()
        return collect_rows(job.alerts().select("row_id", "prev_row_id"))

    (tmp_path / "feed").mkdir()
    job = TravelAlerts(spark, str(tmp_path / "out"))
    query = job.start(
        read_directory_stream(spark, str(tmp_path / "feed"), "auth_logs"),
        every="100 milliseconds",
    )
    try:
        assert arrive(1, minutes=0, longitude=0.0) == []
        assert arrive(2, minutes=20, longitude=90.0) == [(2, 1)]
        assert arrive(3, minutes=10, longitude=None) == []
    finally:
        query.stop()


# For each stored result: its event table, its other inputs, its rows, and what they must equal.
INCREMENTAL_CASES = {
    FlaggedLog: ("auth_logs", [], FlaggedLog.rows, steps_sql.FLAGGED_LOGINS),
    AlertBook: (
        "access_logs",
        ["hr_roster"],
        lambda book: book.alerts().drop("load_number", "serial"),
        f"""SELECT {shared_sql.ACCESS_FIELDS}, flagged_threat FROM ({steps_sql.FLAGGED_ACCESSES})
            WHERE flagged_threat <> 'None'""",
    ),
    CustomerMaster: (
        "transaction_history",
        ["customer_profiles"],
        CustomerMaster.accounts,
        f"SELECT {shared_sql.RFM_FIELDS}, customer_segment FROM ({steps_sql.CUSTOMER_MASTER})",
    ),
}


@pytest.mark.parametrize("kind", INCREMENTAL_CASES)
def test_shuffled_loads_with_a_stop_and_a_repeat_equal_a_full_run(
    spark, hostile, hostile_dir, tmp_path, side_by_side, kind
):
    def check(target_class) -> None:
        table, others, result, expected = INCREMENTAL_CASES[target_class]
        context = read_tables(spark, hostile_dir, *others)
        first, second, third = (
            create_df(spark, table, rows)
            for rows in shuffle_into_batches(hostile[table], 3)
        )
        target = target_class(spark, str(tmp_path / target_class.__name__))
        target.add("first", first, *context)
        former = collect_rows(result(target))
        inject_commit_failure(target.store, 1, committed=False)
        with pytest.raises(InterruptedError):
            target.add("second", second, *context)
        assert_rows(result(target), former)
        assert target.add("second", second, *context)
        assert target.store.compact()
        assert target.add("third", third, *context)
        assert not target.add("second", second, *context)
        assert_tables_equal(result(target), run_sql(hostile_dir, expected))

    side_by_side(check, kind)


def test_named_loads_report_their_own_changes_and_bar_a_later_backfill(spark, tmp_path):
    def add(load: str, row_ids: range) -> list[tuple]:
        failures = [
            {"row_id": n, "ip_address": "a", "login_status": "Failed"} for n in row_ids
        ]
        data_dir = write_tables(tmp_path / load, auth_logs=failures)
        return sorted(
            collect_rows(
                incremental_login_flags(spark, data_dir, str(tmp_path), load=load)
            )
        )

    assert add("monday", range(15)) == [
        (n, None, "None", "inserted") for n in range(15)
    ]
    relabelled = [(n, "None", "Brute Force", "updated") for n in range(15)]
    assert add("tuesday", range(15, 16)) == [
        *relabelled,
        (15, None, "Brute Force", "inserted"),
    ]
    with pytest.raises(ValueError, match="holds other loads"):
        incremental_login_flags(spark, str(tmp_path / "monday"), str(tmp_path))


@pytest.mark.parametrize("kind", [FlaggedLog, AlertBook])
def test_a_one_row_load_needs_a_small_share_of_a_large_store(
    spark, tmp_path, monkeypatch, kind
):
    table, others, *_ = INCREMENTAL_CASES[kind]
    events, *context = read_tables(spark, get_sample_data_dir("sf0.1"), table, *others)
    target = kind(spark, str(tmp_path))
    target.add("history", events, *context)
    key = F.lit("U00000017" if kind is FlaggedLog else "E00000017")
    (own,) = (
        spark.range(1).select(F.format_string("bucket=%d", hash_bucket(key))).first()
    )
    sizes = {file: file.stat().st_size for file in tmp_path.rglob("*.parquet")}
    others = [
        file for file in tmp_path.rglob("bucket=*/*.parquet") if file.parent.name != own
    ]
    assert sum(sizes[file] for file in others) > sum(sizes.values()) * 4 / 5
    # The load would fail if it opened any of these files.
    for file in others:
        file.write_bytes(b"damaged on purpose")
    late = {
        "row_id": -1,
        "timestamp": at(),
        "user_id": "U00000017",
        "login_status": "Success",
    }
    late |= {"employee_id": "E00000017", "action": "Export", "bytes_transferred": 5}
    assert target.add("one", create_df(spark, table, [late]), *context)


def test_a_changed_shift_rejudges_an_employee_who_has_no_new_transfer(spark, tmp_path):
    def alerted_after(
        load: str, accesses: list[tuple], shifts: dict[str, tuple]
    ) -> set[str]:
        roster = [
            (employee, None, None, None, *hours) for employee, hours in shifts.items()
        ]
        book.add(
            load,
            create_df(spark, "access_logs", accesses),
            create_df(spark, "hr_roster", roster),
        )
        return {
            employee
            for (employee,) in collect_rows(book.alerts().select("employee_id"))
        }

    book = AlertBook(spark, str(tmp_path))
    staff = ("moved", "left", "joined", "stayed")
    at_noon = [(at(), employee, "crm", "Export", 2 * 10**9) for employee in staff]
    before = dict.fromkeys(["moved", "left", "stayed"], (0, 8))
    assert alerted_after("first", at_noon, before) == before.keys()
    after = {"moved": (9, 17), "joined": (0, 8), "stayed": (0, 8)}
    assert alerted_after("second", [(at(), "moved", "crm", "View")], after) == {
        "joined",
        "stayed",
    }


def test_stores_and_streams_refuse_other_limits_than_their_own(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", auth_logs=[(1,)])
    other = Limits().changed(max_kmh=9)
    for job in (incremental_login_flags, stream_ip_failure_counts):
        job(spark, data_dir, str(tmp_path), limits=other)
        job(spark, data_dir, str(tmp_path), limits=other.changed(churn_days=1))
        with pytest.raises(OtherLimitsError, match="'max_kmh': 9"):
            job(spark, data_dir, str(tmp_path))


def make_delivery(spark, feed: str, first_id: int, *texts: str):
    """One delivered file. Its lines are made up for the tests, and some are damaged on purpose."""
    lines = enumerate(["header", *texts], start=1)
    return create_df(
        spark,
        "csv_lines",
        [(first_id + n, feed, f"{first_id}.csv", n, text) for n, text in lines],
    )


def test_loading_files_again_adds_only_their_new_lines(spark, tmp_path):
    lines = [
        "2026-01-02,U1,,1.5,2,,,,Success",
        "2026-01-02,U1,,nan,2,,,,Success",
        '"cut off',
    ]
    table = LoginTable(spark, str(tmp_path))
    for count in (2, 2, 3):
        table.load(make_delivery(spark, "logins", 100, *lines[:count]))
    assert_rows(
        table.lines().select("line_id", "accepted"),
        [(102, True), (103, False), (104, False)],
    )
    assert_rows(
        table.store.read(FILE_REPORT), [("100.csv", 1, 1, 3), ("100.csv", 0, 1, 4)]
    )
    assert_rows(
        table.store.read(QUARANTINE),
        [
            (103, "100.csv", 3, lines[1], "invalid latitude"),
            (104, "100.csv", 4, lines[2], "broken quoting"),
        ],
    )


def test_lines_out_of_order_or_under_a_reused_file_name_are_each_loaded_once(
    spark, tmp_path
):
    texts = [
        "2026-01-02,U1,,,,,,,Success",
        "bad",
        "2026-01-03,U1,,,,,,,Failed",
        "worse",
    ]
    whole = make_delivery(spark, "logins", 100, *texts)
    table = LoginTable(spark, str(tmp_path))
    same_name = whole.withColumn("line_id", F.col("line_id") + 100)
    for lines in (whole.filter("line_no IN (2, 5)"), whole, same_name, whole):
        table.load(lines)
    expected = [(first + n, n % 2 == 0) for first in (100, 200) for n in range(2, 6)]
    assert_rows(table.lines().select("line_id", "accepted"), expected)


def test_a_stopped_repeated_or_outdated_delivery_changes_no_transaction(
    spark, tmp_path
):
    ledger = Ledger(spark, str(tmp_path))
    ledger.open(
        create_df(
            spark,
            "transaction_history",
            [("T1", "A"), ("T1", "A"), (None, "A"), (None, "A")],
        )
    )
    older = make_delivery(spark, "ledger", 100, "T1,A,,,1", "T2,A,,,2", ",A,,,3")
    history = collect_rows(ledger.rows())
    inject_commit_failure(ledger.store, 1, committed=False)
    with pytest.raises(InterruptedError):
        ledger.merge(older)
    assert_rows(ledger.rows(), history)

    for lines in (
        older,
        make_delivery(spark, "ledger", 200, "T1,A,,,4", "T1,,,,5"),
        older,
    ):
        ledger.merge(lines)
    stored = ledger.rows().select("transaction_id", "account_id", "amount_myr")
    assert_rows(
        stored,
        [("T1", None, 5.0), ("T2", "A", 2.0), (None, "A", None), (None, "A", None)],
    )
    assert_rows(
        ledger.store.read(QUARANTINE).select("reason"), [("missing transaction_id",)]
    )


def test_a_roster_delivery_is_all_kept_the_second_time(spark, hostile_dir, tmp_path):
    roster = Roster(spark, str(tmp_path))
    lines = read_table(spark, hostile_dir, "csv_lines")
    roster.open(read_table(spark, hostile_dir, "hr_roster"))
    first = collect_rows(roster.upsert(lines))
    assert {row[-1] for row in first} == {"inserted", "updated", "kept"}
    assert_rows(roster.upsert(lines), [(*row[:-1], "kept") for row in first])


def test_a_roster_with_a_repeated_id_is_not_published(spark, tmp_path):
    roster = Roster(spark, str(tmp_path))
    with pytest.raises(DuplicateKeyError, match="2 rows have the employee_id 'E1'"):
        roster.open(create_df(spark, "hr_roster", [("E1", "One"), ("E1", "Other")]))
    assert_rows(roster.rows(), [])
