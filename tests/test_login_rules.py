"""Test the login detection rules on simulated attacks and boundary cases. All data is synthetic."""

import pytest

from tellsign.logins.detection import flag_auth_threats
from tellsign.rules import BRUTE_FORCE, IMPOSSIBLE_TRAVEL, NO_THREAT, LoginRules
from tests.support import NAN, at, create_df, collect_rows

HOME = (3.139, 101.6869)
ABROAD = (52.3676, 4.9041)
NEXT_DOOR = (3.13945, 101.6869)
DOWN_THE_ROAD = (3.1408, 101.6869)


def success(user, timestamp, location=HOME, address=None, status="Success") -> dict:
    fields = {
        "user_id": user,
        "timestamp": timestamp,
        "ip_address": address,
        "login_status": status,
    }
    return fields | {"latitude": location[0], "longitude": location[1]}


def make_failed_login(address, timestamp=at(), user="victim") -> dict:
    return success(user, timestamp, address=address, status="Failed")


def create_auth_logs_df(spark, logins: list[dict]):
    return create_df(
        spark, "auth_logs", [login | {"row_id": i} for i, login in enumerate(logins)]
    )


# Each scenario uses its own IP addresses and users, and lists the expected label for each login.
SCENARIOS = {
    "a burst of guesses is flagged from its first failure": (
        [make_failed_login("burst", at(seconds=3 * n)) for n in range(35)],
        [BRUTE_FORCE] * 35,
    ),
    "fifteen failures are tolerated": (
        [make_failed_login("fifteen")] * 15,
        [NO_THREAT] * 15,
    ),
    "sixteen count however far apart and whoever the target": (
        [make_failed_login("slow", at(days=9 * n), f"target{n}") for n in range(15)]
        + [make_failed_login("slow", None, None)],
        [BRUTE_FORCE] * 16,
    ),
    "a success from a suspicious address is no brute force": (
        [make_failed_login("lucky")] * 16 + [success("lucky", at(), address="lucky")],
        [BRUTE_FORCE] * 16 + [NO_THREAT],
    ),
    "failures without an address are no group": (
        [make_failed_login(None)] * 16,
        [NO_THREAT] * 16,
    ),
    "other statuses are kept but never count": (
        [
            success("odd", at(), address="odd", status=s)
            for s in ("failed", "Locked", None)
        ]
        * 16,
        [NO_THREAT] * 48,
    ),
    "the hijack and the owner's return are both flagged": (
        [
            success("owner", at()),
            success("owner", at(minutes=10), ABROAD),
            success("owner", at(minutes=20)),
        ],
        [NO_THREAT, IMPOSSIBLE_TRAVEL, IMPOSSIBLE_TRAVEL],
    ),
    "time decides the order, not the log": (
        [success("late", at(minutes=10), ABROAD), success("late", at())],
        [IMPOSSIBLE_TRAVEL, NO_THREAT],
    ),
    "a flight is believable": (
        [success("flyer", at()), success("flyer", at(hours=11), ABROAD)],
        [NO_THREAT] * 2,
    ),
    "a distant failure is no trip": (
        [
            success("stay", at()),
            success("stay", at(minutes=1), ABROAD, status="Failed"),
            success("stay", at(minutes=2)),
        ],
        [NO_THREAT] * 3,
    ),
    "fifty metres at the same instant are tolerated": (
        [success("near", at()), success("near", at(), NEXT_DOOR)],
        [NO_THREAT] * 2,
    ),
    "two hundred metres flag the later row of the log": (
        [success("far", at()), success("far", at(), DOWN_THE_ROAD)],
        [NO_THREAT, IMPOSSIBLE_TRAVEL],
    ),
    "a login without a place breaks the trail": (
        [
            success("lost", at(minutes=n), location)
            for n, location in enumerate([HOME, (NAN, NAN), ABROAD, (None, 4.9), HOME])
        ],
        [NO_THREAT] * 5,
    ),
    "logins without a user or time never travel": (
        [
            success(None, at()),
            success(None, at(), ABROAD),
            success("undated", at()),
            success("undated", None, ABROAD),
        ],
        [NO_THREAT] * 4,
    ),
}


@pytest.fixture(scope="module")
def verdicts(any_spark) -> dict[str, list[str]]:
    logins = [
        login | {"city": name}
        for name, (rows, _) in SCENARIOS.items()
        for login in rows
    ]
    flagged_df = flag_auth_threats(create_auth_logs_df(any_spark, logins)).select(
        "row_id", "city", "flagged_threat"
    )
    results = sorted(collect_rows(flagged_df))
    return {
        name: [label for _, scenario, label in results if scenario == name]
        for name in SCENARIOS
    }


@pytest.mark.parametrize("scenario", SCENARIOS)
def test_assigns_expected_threat_labels(verdicts, scenario):
    assert verdicts[scenario] == SCENARIOS[scenario][1]


def test_supports_custom_thresholds_and_evidence_columns(spark):
    logins_df = create_auth_logs_df(
        spark,
        [
            success("u", at()),
            success("u", at(minutes=10), ABROAD),
            make_failed_login("a"),
            make_failed_login("a"),
        ],
    )
    flagged_df = flag_auth_threats(
        logins_df, LoginRules(max_failures=1, max_kmh=70_000), evidence=True
    )
    rows = sorted(
        collect_rows(flagged_df.select("row_id", "flagged_threat", "travel_speed_kmh"))
    )
    assert [label for _, label, _ in rows] == [
        NO_THREAT,
        NO_THREAT,
        BRUTE_FORCE,
        BRUTE_FORCE,
    ]
    assert rows[1][2] == pytest.approx(61_103.57, abs=0.01)
