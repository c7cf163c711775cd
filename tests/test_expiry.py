"""Check that expiry bounds streaming state and loses the alerts a full-log backtest predicts."""

import random
from datetime import datetime, timedelta

import pytest

from tellsign.cli import main
from tellsign.logins.expiry import (
    BREACH_QUERY,
    TRAVEL_QUERY,
    WATCHLIST_QUERY,
    BRUTE_FORCE_QUERY,
    StateExpiryBacktest,
    with_lag,
)
from tellsign.rules import LoginRules
from tellsign.sources.limits import OtherLimitsError
from tellsign.sources.replay import read_directory_stream
from tellsign.sources.store import Commit
from tellsign.streaming.expiring import (
    ExpiringBreaches,
    ExpiringTravel,
    ExpiringWindows,
    FailureEpisodes,
)
from tellsign.streaming.logins import BruteForceWindows
from tests.support import (
    assert_rows,
    at,
    create_df,
    get_physical_plan,
    collect_rows,
    write_rows,
)

HOUR = timedelta(hours=1)


def failures(address: str, timestamp: datetime | None, count: int) -> list[dict]:
    return [
        {"timestamp": timestamp, "ip_address": address, "login_status": "Failed"}
    ] * count


def success(
    user: str, timestamp: datetime, longitude: float | None = 0.0, address=None
) -> dict:
    location = {"latitude": 0.0, "longitude": longitude, "ip_address": address}
    return {
        "timestamp": timestamp,
        "user_id": user,
        "login_status": "Success",
        **location,
    }


def tables(spark, batches: list[tuple[datetime | None, list[dict]]]) -> list:
    """Build the login and arrival DataFrames from (arrival time, logins) batches."""
    events = [(arrived_at, login) for arrived_at, logins in batches for login in logins]
    logins = [{"row_id": n, **login} for n, (_, login) in enumerate(events)]
    arrivals = [(n, arrived_at) for n, (arrived_at, _) in enumerate(events)]
    return [
        create_df(spark, "auth_logs", logins),
        create_df(spark, "login_arrivals", arrivals),
    ]


def test_lag_only_counts_strictly_earlier_arrivals_with_valid_timestamps(spark):
    batches = [
        (at(seconds=10), [success("U", at(seconds=9)), success("U", at(seconds=2))]),
        (at(seconds=11), [success("U", at(days=365)), success("U", None)]),
        (at(seconds=12), [success("U", at(seconds=5))]),
        (None, [success("U", at())]),
    ]
    lags = with_lag(*tables(spark, batches)).select("row_id", "lag")
    assert_rows(lags, list(enumerate([0, 0, 0, 0, 4_000_000, 0])))


def test_backtest_reports_lost_and_gained_alerts(spark):
    epsilon = timedelta(microseconds=1)
    on_time = [
        *[success("just in time", at(hours=n), 90.0 * n) for n in (0, 1)],
        *[success("forgotten", at(hours=n) + n * epsilon, 90.0 * n) for n in (0, 1)],
        *[success("bridged", at(minutes=20 * n), 90.0 * n) for n in (0, 1)],
        success("soon", at(hours=2), address="steady"),
        success("later", at(hours=2) + epsilon, address="steady"),
        *failures("steady", at(), 8) + failures("steady", at(hours=1), 8),
        *failures("patient", at(), 8) + failures("patient", at(hours=1) + epsilon, 8),
        *failures("untimed", at(), 15) + failures("untimed", None, 1),
    ]
    batches = [
        (at(hours=3), on_time),
        (at(hours=4), [success("bridged", at(minutes=9), None)]),
    ]
    backtest = StateExpiryBacktest(
        *tables(spark, batches), {900: HOUR, 1000: 24 * HOUR}
    )
    changes = backtest.changes()
    assert_rows(
        changes.drop("horizon_seconds", "window_start"),
        [
            (900, TRAVEL_QUERY, None, None, 3, "lost"),
            (900, TRAVEL_QUERY, None, None, 5, "gained"),
            (900, BREACH_QUERY, "steady", "later", None, "lost"),
            (900, WATCHLIST_QUERY, "patient", None, None, "lost"),
            (900, WATCHLIST_QUERY, "untimed", None, None, "lost"),
            (1000, WATCHLIST_QUERY, "untimed", None, None, "lost"),
        ],
    )
    counts_by_query = {
        BRUTE_FORCE_QUERY: (0, 0),
        TRAVEL_QUERY: (1, 1),
        BREACH_QUERY: (1, 0),
        WATCHLIST_QUERY: (2, 0),
    }
    assert_rows(
        backtest.report(changes),
        [(900, 3600.0, query, 2, *counts) for query, counts in counts_by_query.items()]
        + [
            (1000, 86400.0, query, 1, int(query == WATCHLIST_QUERY), 0)
            for query in counts_by_query
        ],
    )


def test_detects_hot_user_and_ip_keys_in_one_scan(any_spark, monkeypatch):
    late = [
        *failures("over", at(), 8)
        + failures(None, at(), 20)
        + failures("at limit", at(), 15),
        *[success(user, at(seconds=1), address="over") for user in ("U", None)],
        *[
            success("V", at(seconds=1), address=address)
            for address in ("at limit", "clean", None)
        ],
    ]
    batches = [(at(hours=2), [success("W", at(hours=2))]), (at(hours=3), late)]
    logins, arrivals = tables(any_spark, batches)
    # Duplicate arrivals duplicate their logins; only then does the IP exceed the threshold.
    arrivals = arrivals.union(arrivals.filter("row_id between 1 and 8"))
    backtest = StateExpiryBacktest(logins, arrivals, {900: HOUR})
    original_sample = type(logins).sample
    sampled_plans = []

    def spy_sample(df, *args, **kwargs):
        sampled_plans.append(get_physical_plan(df.select("*")))
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(type(logins), "sample", spy_sample)
    assert_rows(
        backtest.changes().drop("permille", "horizon_seconds"),
        [
            *[
                (BRUTE_FORCE_QUERY, "over", None, at(minutes=-n), None, "lost")
                for n in range(5)
            ],
            (WATCHLIST_QUERY, "over", None, None, None, "lost"),
            (BREACH_QUERY, "over", "U", None, None, "lost"),
        ],
    )
    assert sum("InMemoryTableScan" not in plan for plan in sampled_plans) == 1


def test_hot_user_and_ip_keys_add_no_log_scans_to_backtest(large_spark):
    hops = [success("U", at(seconds=n + 1), 90.0 * (n % 2)) for n in range(20)]
    late = [
        *hops,
        *failures("hot", at(), 16),
        *failures("hot", None, 2),
        *failures(None, at(), 16),
    ]
    batches = [(at(hours=2), [success("W", at(hours=2))]), (at(hours=3), late)]
    backtest = StateExpiryBacktest(*tables(large_spark, batches), {900: HOUR})
    changes = backtest.changes()
    log_dir = backtest._logins.inputFiles()[0].split("/")[-2]
    assert get_physical_plan(changes).count(log_dir) == 3
    lost = [WATCHLIST_QUERY] + [BRUTE_FORCE_QUERY] * 5 + [TRAVEL_QUERY] * 19
    assert_rows(
        changes.select("alert_query", "change"), [(query, "lost") for query in lost]
    )


def test_report_counts_dropped_logins_without_rescanning_log(spark):
    backtest = StateExpiryBacktest(
        *tables(spark, [(None, failures(None, None, 3))]), {900: HOUR}
    )
    schema = "permille int, horizon_seconds double, alert_query string, change string"
    report = backtest.report(create_df(spark, schema, []))
    assert dict(report.dtypes)["dropped_logins"] == "bigint"
    queries = (BRUTE_FORCE_QUERY, TRAVEL_QUERY, BREACH_QUERY, WATCHLIST_QUERY)
    assert_rows(report, [(900, 3600.0, query, 3, 0, 0) for query in queries])
    assert "FileScan" not in get_physical_plan(report)


@pytest.fixture(scope="module")
def daily_attacks(tmp_path_factory):
    """Write a daily failure burst from a new IP, plus a late burst and a far-future login."""
    # 02:30 on the second day falls in the daylight saving time gap.
    days = [datetime(2025, 3, 8 + n, 2, 30) for n in range(5)]
    batches = [
        (day + HOUR, failures(f"day {n}", day, 16)) for n, day in enumerate(days)
    ]
    batches[0][1].extend(failures("bad clock", datetime(2999, 1, 1), 1))
    batches[1][1].extend(failures("day 0", days[1], 15))
    batches[4][1].extend(failures("late", days[0], 16))
    feed_dir = tmp_path_factory.mktemp("feed")
    for batch_id, (_, logins) in enumerate(batches):
        write_rows(
            feed_dir / f"{batch_id}.parquet", "auth_logs", logins, modified=batch_id
        )
    return batches, str(feed_dir)


def test_expiring_windows_bound_state_and_lose_alerts_predicted_by_backtest(
    spark, tmp_path, daily_attacks
):
    def run_stream(job, files_per_batch: int) -> tuple[set, list[int]]:
        query = job.start(
            read_directory_stream(spark, feed_dir, "auth_logs", files_per_batch)
        )
        query.awaitTermination()
        state_sizes = [
            batch["stateOperators"][0]["numRowsTotal"] for batch in query.recentProgress
        ]
        return set(collect_rows(job.alerts())), state_sizes

    batches, feed_dir = daily_attacks
    all_alerts, unbounded_sizes = run_stream(
        BruteForceWindows(spark, str(tmp_path / "all")), 5
    )
    on_time_alerts, bounded_sizes = run_stream(
        ExpiringWindows(spark, str(tmp_path / "hour"), HOUR), 1
    )
    assert (unbounded_sizes[-1], bounded_sizes[-1]) == (40, 5) and max(
        bounded_sizes
    ) <= 15
    changes = StateExpiryBacktest(*tables(spark, batches), {990: HOUR}).changes()
    predicted = changes.filter(changes.alert_query == BRUTE_FORCE_QUERY)
    lost = [
        (address, start, "lost") for address, start, *_ in all_alerts - on_time_alerts
    ]
    assert on_time_alerts < all_alerts
    assert_rows(predicted.select("ip_address", "window_start", "change"), lost)
    with pytest.raises(OtherLimitsError, match="horizon_seconds"):
        run_stream(ExpiringWindows(spark, str(tmp_path / "hour"), 2 * HOUR), 1)


def test_failure_episode_is_emitted_after_expiry(spark, tmp_path, daily_attacks):
    batches, feed_dir = daily_attacks
    job = FailureEpisodes(spark, str(tmp_path), HOUR)
    query = job.start(
        read_directory_stream(spark, feed_dir, "auth_logs", files_per_batch=2)
    )
    query.awaitTermination()
    days = [arrived_at - HOUR for arrived_at, _ in batches[:-1]]
    assert_rows(
        job.addresses(), [(f"day {n}", 16, day, day) for n, day in enumerate(days)]
    )
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def stragglers(num_batches: int) -> tuple[list[list[dict]], list[dict]]:
    """Return synthetic batches with many late logins, and the logins that pass the watermark."""
    rng, batches, accepted = random.Random(8), [], []
    max_event_times = [
        at(minutes=200 * batch_id + 195) for batch_id in range(num_batches)
    ]
    # Spark drops late rows using the watermark from the start of the previous batch.
    watermarks = [
        datetime.min,
        datetime.min,
        *(ts - HOUR for ts in max_event_times[:-2]),
    ]
    for batch_id, watermark in enumerate(watermarks):
        logins = [
            success("clock", max_event_times[batch_id], address="clock")
            | {"row_id": -1 - batch_id}
        ]
        for i in range(250):
            timestamp = at(minutes=10 * rng.randrange(20 * batch_id + 20))
            user, address = rng.choices(["hot", "hot", *"abcde"], k=2)
            login = success(user, timestamp, rng.choice([0.0, 90.0, None]), address)
            status = rng.choice(["Success", "Failed"])
            logins.append(
                login | {"row_id": 1000 * batch_id + i, "login_status": status}
            )
        batches.append(logins)
        accepted += [login for login in logins if login["timestamp"] > watermark]
    return batches, sorted(
        accepted, key=lambda login: (login["timestamp"], login["row_id"])
    )


@pytest.fixture(scope="module")
def straggling_feed(tmp_path_factory):
    (batches, accepted), feed_dir = stragglers(3), tmp_path_factory.mktemp("stragglers")
    for batch_id, logins in enumerate(batches):
        write_rows(
            feed_dir / f"{batch_id}.parquet", "auth_logs", logins, modified=batch_id
        )
    assert len(accepted) < 720
    return accepted, str(feed_dir)


def plain_travel(logins: list[dict]) -> list[tuple]:
    last_login, alerts = {}, []
    for login in (row for row in logins if row["login_status"] == "Success"):
        prev = last_login.get(login["user_id"], login)
        is_far = {prev["longitude"], login["longitude"]} == {0.0, 90.0}
        if is_far and login["timestamp"] - prev["timestamp"] <= HOUR:
            alerts.append(
                (login["row_id"], login["user_id"], login["timestamp"], prev["row_id"])
            )
        last_login[login["user_id"]] = login
    return alerts


def plain_breaches(logins: list[dict]) -> list[tuple]:
    failure_counts = {}
    last_failure = {}
    breach_times = {}
    ordered = sorted(
        logins, key=lambda row: (row["timestamp"], row["login_status"] == "Failed")
    )
    for login in ordered:
        address = login["ip_address"]
        timestamp = login["timestamp"]
        if timestamp - last_failure.get(address, datetime.min) > HOUR:
            failure_counts[address] = 0
        if login["login_status"] == "Failed":
            failure_counts[address], last_failure[address] = (
                failure_counts[address] + 1,
                timestamp,
            )
        elif failure_counts[address] > 4:
            breach_times.setdefault((login["user_id"], address), []).append(timestamp)
    return [
        (*key, len(times), times[0], times[-1]) for key, times in breach_times.items()
    ]


EXPIRING_STORES = {
    "live_travel": (ExpiringTravel, plain_travel),
    "live_breaches": (ExpiringBreaches, plain_breaches),
}


@pytest.mark.parametrize("store", EXPIRING_STORES)
def test_expiring_alerts_match_reference_on_logins_within_watermark(
    large_spark, tmp_path_factory, straggling_feed, side_by_side, store
):
    def check(name: str) -> None:
        (accepted, feed_dir), output = straggling_feed, tmp_path_factory.mktemp(name)
        job_cls, reference_fn = EXPIRING_STORES[name]
        job = job_cls(large_spark, f"{output}/{name}", HOUR, LoginRules(max_failures=4))
        query = job.start(
            read_directory_stream(large_spark, feed_dir, "auth_logs", files_per_batch=1)
        )
        query.awaitTermination()
        assert (
            query.lastProgress["stateOperators"][0]["numRowsTotal"] < len(accepted) / 6
        )
        main(["compact", name, "--input", str(output)])
        assert all(
            (output / name / table.name / "compacted=1").is_dir()
            for table in job.tables
        )
        assert len(reference_fn(accepted)) > 20
        assert_rows(
            job.alerts().drop("distance_km", "travel_speed_kmh"), reference_fn(accepted)
        )

    side_by_side(check, store)


@pytest.mark.parametrize("store", EXPIRING_STORES)
def test_compaction_drops_expired_state_and_preserves_alerts_after_restart(
    spark, tmp_path_factory, side_by_side, store
):
    def check(name: str) -> None:
        (batches, accepted), base_dir = stragglers(4), tmp_path_factory.mktemp(name)
        job_cls, reference_fn = EXPIRING_STORES[name]
        job = job_cls(spark, f"{base_dir}/{name}", HOUR, LoginRules(max_failures=4))

        def ingest_batches(*batch_ids: int) -> None:
            for n in batch_ids:
                write_rows(
                    base_dir / f"feed/{n}.parquet", "auth_logs", batches[n], modified=n
                )
            job.catch_up(
                read_directory_stream(
                    spark, f"{base_dir}/feed", "auth_logs", files_per_batch=1
                )
            )

        def read_state_timestamps() -> list[tuple]:
            state_dfs = [
                job.store.read(table).select(table.timed_by) for table in job.expiring
            ]
            return sorted(row for df in state_dfs for row in collect_rows(df))

        ingest_batches(0, 1, 2)
        before = read_state_timestamps()
        main(["compact", name, "--input", str(base_dir)])
        # Each run ends with a no-data micro-batch, which brings the watermark up to date.
        watermark = at(minutes=595) - HOUR
        assert read_state_timestamps() == [
            row for row in before if row[0] >= watermark - HOUR
        ]
        assert len(read_state_timestamps()) < len(before) / 5
        ingest_batches(3)
        on_time = [
            row
            for row in accepted
            if row not in batches[3] or row["timestamp"] > watermark
        ]
        assert_rows(
            job.alerts().drop("distance_km", "travel_speed_kmh"), reference_fn(on_time)
        )

    side_by_side(check, store)


def load(job, batch_id: int, logins: list[dict]) -> None:
    rows = [{"row_id": 100 * batch_id + i, **login} for i, login in enumerate(logins)]
    job.store.apply(
        str(batch_id),
        lambda commit: job.update(commit, create_df(job.spark, "auth_logs", rows)),
    )


def test_late_failure_merges_two_episodes_and_triggers_breach_alert(spark, tmp_path):
    job = ExpiringBreaches(spark, str(tmp_path), HOUR)
    successes = [
        success("in", at(hours=3), address="A"),
        success("out", at(hours=3.1), address="A"),
    ]
    load(job, 0, [*failures("A", at(), 8), *failures("A", at(hours=2), 7), *successes])
    assert_rows(job.alerts(), [])
    load(job, 1, failures("A", at(hours=1), 1))
    assert_rows(job.alerts(), [("in", "A", 1, at(hours=3), at(hours=3))])


def test_expiring_travel_batch_skips_state_older_than_horizon(
    spark, tmp_path, monkeypatch
):
    job = ExpiringTravel(spark, str(tmp_path), HOUR)
    read_counts = []
    original_before = Commit.before

    def spy_before(commit, table, narrow=None, **filters):
        read_counts.append(original_before(commit, table, **filters).count())
        return original_before(commit, table, narrow, **filters)

    history = [success("U", at(days=-day)) for day in range(60)]
    load(job, 0, [*history, success("U", at(minutes=20), 90.0)])
    assert job.alerts().count() == 1
    monkeypatch.setattr(Commit, "before", spy_before)
    load(job, 1, [success("U", at(minutes=10), None)])
    assert read_counts == [2] and job.alerts().isEmpty()


def test_compaction_retains_two_horizons_before_second_to_last_batch(spark, tmp_path):
    job = ExpiringTravel(spark, str(tmp_path), HOUR)
    (state_table,) = job.expiring
    load(job, 0, [success("U", at(hours=-hours)) for hours in range(10)])
    job.compact()
    assert job.store.read(state_table).count() == 10
    load(job, 1, [success("U", at(days=30))])
    assert job.compact() and not job.compact()
    retained = [at(hours=-2), at(hours=-1), at(), at(days=30)]
    assert_rows(job.store.read(state_table).select("timestamp"), list(zip(retained)))
