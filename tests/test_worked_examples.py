"""Test job edge cases on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest

from tellsign.learning.revenue import RevenueForecaster
from tellsign.learning.threats import build_login_features
from tellsign.plans.catalog import JOBS
from tests.support import assert_rows, at, create_df, collect_rows, write_tables

MB, GB = 10**6, 10**9
LEAK = "Volume Anomaly (Slow Leak)"
MIDNIGHT = "Midnight Exfiltration"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables.

    Rows in auth_logs are assigned a zero-based row_id in input order.
    """

    def run_job(job_name: str, **tables):
        logins = [
            row | {"row_id": i} for i, row in enumerate(tables.get("auth_logs", []))
        ]
        return JOBS[job_name](
            spark, write_tables(tmp_path / job_name, **tables | {"auth_logs": logins})
        )

    return run_job


def login(
    user="U", ip="a", status="Success", east=0.0, country="Ava", agent="x", **offset
) -> dict:
    client = {
        "user_id": user,
        "ip_address": ip,
        "user_agent": agent,
        "login_status": status,
    }
    location = {"latitude": 0.0, "longitude": east, "country": country}
    return client | location | {"timestamp": at(**offset)}


def export(employee_id: str, size_bytes: int, system: str = "crm", **offset) -> tuple:
    return at(**offset), employee_id, system, "Export", size_bytes


def staff(employee_id: str, start_hour=9, end_hour=17, department="Depot") -> tuple:
    return employee_id, None, department, "Clerk", start_hour, end_hour, "Low"


def make_payment(
    account_id: str | None,
    amount: float = 1.0,
    transaction_id: str | None = "T",
    **offset,
) -> tuple:
    return transaction_id, account_id, at(**offset), "Card", amount


def make_payment_in_month(
    month: int, account_id: str | None, amount: float = 1.0, day: int = 25
) -> tuple:
    return "T", account_id, datetime(2025, month, day), "Card", amount


def test_travel_flags(run):
    # Nine degrees of longitude at the equator span 1,000.75 km.
    logins = [
        login(),
        login(status="Failed", east=90.0, minutes=30),
        login(east=9.0, hours=1),
        login(hours=2, seconds=3),
        login(user=None, east=90.0, hours=2),
    ]
    flags_df = (
        run("travel_flags", auth_logs=logins).orderBy("row_id").select("flagged_threat")
    )
    assert collect_rows(flags_df) == list(
        zip(["None", "None", "Impossible Travel", "None", "None"])
    )


def test_exfiltration_flags(run):
    flagged = [
        export("E", GB + 1, hours=5),
        export("E", GB + 1, hours=-3, microseconds=-1),
    ]
    unflagged = [
        export("E", GB, hours=5),
        export("E", GB + 1, hours=-3),
        export("?", 9 * GB, hours=9),
    ]
    result_df = run(
        "exfiltration_flags", access_logs=flagged + unflagged, hr_roster=[staff("E")]
    )
    expected = [(*row, MIDNIGHT) for row in flagged] + [
        (*row, "None") for row in unflagged
    ]
    assert_rows(result_df.select(*result_df.columns[:5], "flagged_threat"), expected)


def test_slow_leak_flags(run):
    # The median is 100 MB and the median absolute deviation (MAD) is 10 MB,
    # so a modified z-score of 3.5 corresponds to 151.89 MB.
    sizes = [90, 90, 100, 100, 100, 151, 152]
    access_logs = [export("E", size * MB) for size in sizes] + [
        export("tiny", size) for size in sizes
    ]
    flagged_df = run("slow_leak_flags", access_logs=access_logs).filter(
        "flagged_threat != 'None'"
    )
    assert_rows(flagged_df, [(*export("E", 152 * MB), LEAK)])


def test_unfamiliar_logins(run):
    logins = [
        login(),
        login(status="Failed", country="Bel"),
        login(country="Bel"),
        login(country="Bel", agent=None, hours=1),
        login(country=None, agent="X", hours=2),
    ]
    result_df = run("unfamiliar_logins", auth_logs=logins)
    columns = ["row_id", "earlier_logins", "new_country", "new_agent"]
    assert_rows(result_df.select(columns), [(2, 1, True, False), (4, 3, False, True)])


def test_travel_alert_context(run):
    logins = [
        login(ip="far", east=90.0),
        login(minutes=-1),
        login(ip="far", east=None, days=-9),
        *[
            login(status="Failed", days=-1, microseconds=offset_us)
            for offset_us in (-1, 0, 1)
        ],
        login(status="Failed"),
        *[
            login(ip="far", east=90.0, days=1, microseconds=offset_us)
            for offset_us in (0, 1)
        ],
    ]
    assert_rows(
        run("travel_alert_context", auth_logs=logins), [(0, "U", at(), "far", 2, 1, 1)]
    )


def test_login_risk_propagation(run):
    logins = [login("U", "seed", "Failed")] * 12 + [login("V", "seed", "Failed")] * 4
    logins += [login("W", "other", "Failed")] * 15
    # The seed IP's score starts at 1 and is updated as s -> 1 - 0.85 * s on each iteration.
    # Its users split the remaining score 3:1.
    seed_score = (1 + 0.85**11) / 1.85
    expected = [
        ("ip", "seed", seed_score),
        ("user", "U", 0.75 * (1 - seed_score)),
        ("ip", "other", 0.0),
    ]
    expected += [("user", "V", 0.25 * (1 - seed_score)), ("user", "W", 0.0)]
    assert_rows(run("login_risk_propagation", auth_logs=logins), expected)


def test_login_threat_dashboard(run):
    logins = [login(status="Failed")] * 15 + [
        login(status="Failed", country=None, days=1)
    ]
    logins += [login("V"), login("V", east=90.0)]
    first_day = at().date()
    second_day = at(days=1).date()
    expected = [
        ("day_country", first_day, "Ava", 17, 15, 15, 1, 2),
        ("day_country", second_day, None, 1, 1, 1, 0, 1),
        ("day", first_day, None, 17, 15, 15, 1, 2),
        ("day", second_day, None, 1, 1, 1, 0, 1),
        ("country", None, "Ava", 17, 15, 15, 1, 2),
        ("country", None, None, 1, 1, 1, 0, 1),
        ("total", None, None, 18, 16, 16, 1, 2),
    ]
    assert_rows(run("login_threat_dashboard", auth_logs=logins), expected)


def test_password_spray_waves(run):
    def make_failed_logins(agent: str, num_ips: int) -> list[dict]:
        return [
            login(
                f"U{i}-{attempt}",
                f"{agent}{i}",
                "Failed",
                agent=agent,
                minutes=30 * attempt,
            )
            for i in range(num_ips)
            for attempt in range(2)
        ]

    edge_case_logins = [
        login("entered", "wave0", agent="wave", minutes=60),
        login("too late", "wave0", agent="wave", minutes=60, microseconds=1),
        login("other agent", "wave0", minutes=5),
        login("alone", "lone", "Failed", agent="wave"),
        login("next wave", "wave1", "Failed", agent="wave", minutes=60, microseconds=1),
        login("U0-0", "known0", days=-30),
    ]
    portal_logins = [
        row | {"attempt_id": i} for i, row in enumerate(make_failed_logins("wave", 10))
    ]
    logins = (
        make_failed_logins("few", 9)
        + make_failed_logins("known", 10)
        + edge_case_logins
    )
    waves_df = run(
        "password_spray_waves", auth_logs=logins, portal_logins=portal_logins
    )
    assert_rows(waves_df, [("wave", at(), at(minutes=30), 10, 20, 20, 1)])


def test_cross_entrance_failures(run):
    failures_by_ip = {
        "split": (15, 1),
        "portal": (0, 16),
        "known": (16, 5),
        "quiet": (8, 7),
    }
    auth_logs, portal_logins = (
        [
            login(ip=ip, status="Failed")
            for ip, counts in failures_by_ip.items()
            for _ in range(counts[i])
        ]
        for i in range(2)
    )
    result_df = run(
        "cross_entrance_failures", auth_logs=auth_logs, portal_logins=portal_logins
    )
    assert_rows(result_df, [("split", 15, 1, 1, True), ("portal", 0, 16, 1, False)])


def test_dormant_account_logins(run):
    reactivation_login = login(ip="b", country=None, days=60, microseconds=1)
    logins = [
        login(),
        login(days=30),
        login(status="Failed", days=50),
        reactivation_login,
    ]
    result_df = run("dormant_account_logins", auth_logs=logins)
    assert_rows(
        result_df, [(3, "U", reactivation_login["timestamp"], "b", 30, True, False)]
    )


def test_login_features_are_consistent_for_skewed_and_unskewed_users(any_spark):
    logins = [
        login("hot", f"ip{i % 2}", "Failed" if i % 4 else "Success") for i in range(200)
    ]
    logins += [login("rare", "ip0"), login(None, None)]
    logins_df = create_df(
        any_spark, "auth_logs", [row | {"row_id": i} for i, row in enumerate(logins)]
    )
    features_df = (
        build_login_features(logins_df)
        .filter("row_id IN (0, 1, 200, 201)")
        .select(
            "row_id",
            "user_logins",
            "user_address_failure_share",
            "address_logins",
            "agent_logins",
        )
    )
    expected = [(0, 200.0, 0.5, 101.0), (1, 200.0, 1.0, 100.0), (200, 1.0, 0.0, 101.0)]
    assert_rows(
        features_df, [(*row, 202.0) for row in [*expected, (201, -1.0, -1.0, -1.0)]]
    )


def test_peer_baseline_outliers(run):
    # Across the peer group's nine transfers, the median is 30 MB and the MAD is 20 MB.
    baseline_exports = [export("peer", size * MB) for size in (10, 10, 20, 20, 30, 30)]
    access_logs = (
        baseline_exports
        + [export("leaker", 230 * MB)] * 3
        + [export("apart", 230 * MB)]
    )
    roster = [staff("peer"), staff("leaker"), staff("apart", department=None)]
    result_df = run("peer_baseline_outliers", access_logs=access_logs, hr_roster=roster)
    assert_rows(
        result_df,
        [(*export("leaker", 230 * MB), "Depot", "Clerk", 6.745, 0.0, True)] * 3,
    )


def test_cumulative_leak_windows(run):
    access_logs = [export("E", 100 * MB)] * 10 + [
        export("E", 100 * MB + 1),
        export("E", 0, days=2),
    ]
    access_logs += [export("E", 1, days=6), export("E", 100 * MB, days=7)]
    result_df = run("cumulative_leak_windows", access_logs=access_logs)
    assert_rows(result_df, [("E", at(days=6).date(), 1, GB + 1, 11, 2)])


def test_insider_cases(run):
    access_logs = [export("E", 2 * GB), export("E", 2 * GB, "books", days=1)]
    access_logs += [
        export("E", 2 * GB, None, days=2, microseconds=1),
        export("E", GB, days=2),
    ]
    last_alert_time = at(days=2, microseconds=1)
    assert_rows(
        run("insider_cases", access_logs=access_logs, hr_roster=[staff("E", 0, 8)]),
        [
            ("E", at(), at(days=1), "Depot", 2, 0, 4 * GB, 2),
            ("E", last_alert_time, last_alert_time, "Depot", 1, 0, 2 * GB, 0),
        ],
    )


def test_insider_threat_dashboard(run):
    access_logs = [
        export("E", 2 * GB),
        export("E", GB),
        *[export("?", MB)] * 2,
        export("?", 6 * GB),
    ]
    matched_metrics = (2, 1, 0, 2 * GB, 1)
    unmatched_metrics = (3, 0, 1, 6 * GB, 1)
    month = date(2025, 11, 1)
    expected = [(0, None, None, None, 5, 1, 1, 8 * GB, 2)]
    for department, metrics in (("Depot", matched_metrics), (None, unmatched_metrics)):
        groups = [(1, department, None, None), (2, department, "crm", None)]
        expected += [
            (*group, *metrics) for group in [*groups, (3, department, "crm", month)]
        ]
    result_df = run(
        "insider_threat_dashboard",
        access_logs=access_logs,
        hr_roster=[staff("E", 0, 8)],
    )
    assert_rows(result_df, expected)


def test_insider_drill_coverage(run):
    access_logs = [export("busy", size * MB) for size in (10, 20, 30) * 11]
    roster = [staff("busy", 2, 10), staff("idle", 3, None)]
    result_df = run("insider_drill_coverage", access_logs=access_logs, hr_roster=roster)
    expected = [
        ("busy", "midnight", 33, 20e6, 10e6, 0.6745 * 248, LEAK),
        ("busy", "slow_leak", 33, 30e6, 20e6, 0.6745 * 41, LEAK),
        ("idle", "midnight", 0, 2.5e9, 1e9, 0.0, MIDNIGHT),
        ("idle", "slow_leak", 0, 8.5e8, 1e9, 0.0, "None"),
    ]
    assert_rows(result_df.drop("department", "risk_tier"), expected)


def test_feed_lateness_profile(run):
    # The second record has the same arrival time as the first, so it has no event-time lag.
    # The third lags by 6 seconds.
    time_pairs = [(10, 10), (2, 10), (4, 11), (20, 21), (99, 5)]
    receipts = [
        (i, "a", None, *[at(seconds=s) for s in pair])
        for i, pair in enumerate(time_pairs)
    ]
    result_df = run(
        "feed_lateness_profile", feed_receipts=[*receipts, (9, "b", None, None, at())]
    )
    expected = [("a", 500, 4, 1, 1.0, 0.0, 1), ("a", 900, 4, 1, 8.0, 6.0, 0)]
    expected += [("b", permille, 0, 1, None, None, 0) for permille in (500, 900)]
    assert_rows(result_df.filter("permille <= 900"), expected)


def test_sender_outages(run):
    hours_by_sender = {
        "back": [(0, 0), (24, 24), (30, 50), (50, 50)],
        "gone": [(0, 0), (9, 2)],
    }
    receipts = [
        (0, "logins", sender, at(hours=event_hour), at(hours=arrival_hour))
        for sender, records in hours_by_sender.items()
        for event_hour, arrival_hour in records
    ]
    expected = [
        ("logins", "back", at(hours=24), at(hours=50), False, 26.0, 1),
        ("logins", "gone", at(hours=2), at(hours=50), True, 48.0, 0),
    ]
    assert_rows(run("sender_outages", feed_receipts=receipts), expected)


def test_sender_clock_faults(run):
    event_times = {
        "fast": [at(), at(seconds=90)],
        "reset": [at(days=-366)],
        "slow": [at(days=-365)],
    }
    receipts = [
        (0, "a", sender, time, at())
        for sender, times in event_times.items()
        for time in times
    ]
    arrival_date = at().date()
    expected = [
        ("a", "fast", arrival_date, 2, 1, 90.0, 0),
        ("a", "reset", arrival_date, 1, 0, None, 1),
    ]
    assert_rows(run("sender_clock_faults", feed_receipts=receipts), expected)


def test_cohort_retention_value(run):
    profiles = [(account_id, None, "Ads", date(2025, 2, 28)) for account_id in "AB"]
    profiles += [
        ("late", None, "Ads", date(2025, 5, 1)),
        ("undated", None, "Ads", None),
    ]
    transactions = [
        make_payment_in_month(1, "A", 99.0),
        make_payment_in_month(2, "A", 10.0),
        make_payment_in_month(4, "A", 4.0),
        make_payment_in_month(4, "B"),
    ]
    result_df = run(
        "cohort_retention_value",
        transaction_history=transactions,
        customer_profiles=profiles,
    )
    monthly_metrics = [
        (0, 2, 1, 0.5, 10.0, 5.0),
        (1, 2, 0, 0.0, 0.0, 5.0),
        (2, 2, 2, 1.0, 5.0, 7.5),
    ]
    assert_rows(
        result_df, [(date(2025, 2, 1), "Ads", *metrics) for metrics in monthly_metrics]
    )


def test_churn_survival_curve(run):
    # The as-of date is day 1, so an account that last paid on day -90 has churned,
    # while one that last paid on day -89 has not.
    payment_days = {
        "gone": (-95, -90),
        "silent": (-95, -89),
        "fresh": (-4, 0),
        "brief": (-99, -99),
    }
    transactions = [
        make_payment(account_id, days=day)
        for account_id, days in payment_days.items()
        for day in days
    ]
    expected = [
        (None, 0, 4, 1, 0, 0.75),
        (None, 5, 3, 1, 1, 0.5),
        (None, 96, 1, 0, 1, 0.5),
    ]
    assert_rows(run("churn_survival_curve", transaction_history=transactions), expected)


def test_overdue_accounts(run):
    activity_by_account = {
        "due": (5, 7),
        "on time": (5, 6),
        "few": (4, 7),
        "gone": (5, 90),
        "nearly": (5, 89),
    }
    transactions = [make_payment(None)] + [
        make_payment(account_id, days=-days_inactive - 2 * i)
        for account_id, (num_payments, days_inactive) in activity_by_account.items()
        for i in range(num_payments)
    ]
    expected = [
        ("due", 5, 2.0, at(days=-7).date(), 7),
        ("nearly", 5, 2.0, at(days=-89).date(), 89),
    ]
    assert_rows(run("overdue_accounts", transaction_history=transactions), expected)


def test_rfm_quintile_scores(run):
    transactions = [
        make_payment("A", 1.0),
        make_payment("B", 2.0),
        make_payment("C", 2.0, days=-1),
    ]
    transactions += [make_payment("D", 2.0, days=-2)] * 2
    result_df = run("rfm_quintile_scores", transaction_history=transactions)
    expected = [("A", 3, 1, 1), ("B", 3, 1, 2), ("C", 2, 1, 2), ("D", 1, 4, 4)]
    assert_rows(
        result_df.select("account_id", "r_score", "f_score", "m_score"), expected
    )


def test_transaction_amount_outliers(run):
    amounts_by_account = {
        "A": (-90, 9, 10, 10, 11, 15.18, 15.19, 9, 10),
        "few": (1, 2, 3, 99),
    }
    amounts_by_account["flat"] = (1, 1, 1, 1, 99)
    transactions = [
        make_payment(account_id, float(amount))
        for account_id, amounts in amounts_by_account.items()
        for amount in amounts
    ]
    result_df = run("transaction_amount_outliers", transaction_history=transactions)
    assert_rows(result_df, [(*make_payment("A", 15.19), 10.0, 1.0, 0.6745 * 5.19)])


def test_segment_transitions(run):
    transactions = [
        make_payment_in_month(1, "top", 9.0),
        make_payment_in_month(1, "small"),
        make_payment_in_month(2, "small"),
    ]
    expected = [
        (date(2025, 2, 1), "Absent", "Champion", 1, 0.5),
        (date(2025, 2, 1), "Absent", "Standard", 1, 0.5),
        (date(2025, 3, 1), "Champion", "At-Risk VIP", 1, 1.0),
        (date(2025, 3, 1), "Standard", "Standard", 1, 1.0),
    ]
    assert_rows(run("segment_transitions", transaction_history=transactions), expected)


def test_segment_revenue_dashboard(run):
    transactions = [
        make_payment("vip", 50.0, days=-30),
        make_payment("gone", 2.0, days=-90),
        make_payment("unknown", 1.0),
    ]
    profiles = [("vip", "Hill", "Ads"), ("gone", "Hill", None)]
    result_df = run(
        "segment_revenue_dashboard",
        transaction_history=transactions,
        customer_profiles=profiles,
    )
    expected = [
        (5, None, "Hill", None, 2, 52.0, 50.0, 0.5),
        (5, None, None, None, 1, 1.0, 0.0, 0.0),
        (6, None, None, "Ads", 1, 50.0, 50.0, 0.0),
        (6, None, None, None, 2, 3.0, 0.0, 0.5),
        (7, None, None, None, 3, 53.0, 50.0, 1 / 3),
    ]
    assert_rows(result_df.filter("level >= 5"), expected)
    assert result_df.count() == 5 * 3 + len(expected)


def test_duplicate_transaction_impact(run):
    transactions = [
        make_payment("A", 4.0),
        make_payment("A", 6.0),
        *[make_payment("A", 0.5, None)] * 2,
        make_payment("B", 8.0),
    ]
    expected = [
        ("A", 2, 1, 1, 11.0, 7.0, 4.0, "Champion", "Standard", True),
        ("B", 1, 1, 0, 8.0, 8.0, 0.0, "Standard", "Champion", True),
    ]
    assert_rows(
        run("duplicate_transaction_impact", transaction_history=transactions), expected
    )


def test_monthly_revenue_bridge(run):
    revenue_by_month = {1: 5.0, 2: 5.0, 3: 7.0, 4: -1.0, 7: 2.0}
    transactions = [
        make_payment_in_month(month, "A", amount)
        for month, amount in revenue_by_month.items()
    ] + [make_payment_in_month(9, None)]
    movements = [
        (1, "new", 0, 5),
        (2, "level", 5, 5),
        (3, "grown", 5, 7),
        (4, "shrunk", 7, -1),
    ]
    movements += [(5, "lapsed", -1, 0), (7, "returned", 0, 2)]
    expected = [
        (
            date(2025, month, 1),
            movement,
            1,
            *map(float, (previous, current, current - previous)),
        )
        for month, movement, previous, current in movements
    ]
    assert_rows(
        run("monthly_revenue_bridge", transaction_history=transactions), expected
    )


def test_revenue_forecast_trains_on_full_history(spark):
    def forecast_next_day(oldest_amount: float) -> float:
        transactions = [
            make_payment("A", 10.0, days=-day) for day in range(420) for _ in range(3)
        ]
        transactions += [make_payment("A", oldest_amount, days=-420)] * 3
        forecast_df = RevenueForecaster(
            create_df(spark, "transaction_history", transactions)
        ).outlook()
        forecast_date, _, predicted_revenue = min(collect_rows(forecast_df))
        assert forecast_date == at().date() + timedelta(days=1)
        return predicted_revenue

    assert forecast_next_day(10.0) == pytest.approx(30)
    assert 30.1 < forecast_next_day(1000.0) < 31
