"""Test insider threat rules on simulated data theft and boundary values, using synthetic staff."""

from datetime import datetime

import pytest

from tellsign.insiders.detection import flag_insider_threats, insider_alerts
from tellsign.rules import MIDNIGHT_EXFILTRATION as EXFILTRATION
from tellsign.rules import NO_THREAT, SLOW_LEAK, InsiderRules
from tests.support import assert_rows, create_df, collect_rows

MB, GB = 10**6, 10**9
DAY_SHIFT, UNKNOWN = (9, 17), None


def make_transfer(
    num_bytes: int | None, time: str = "12:00", action: str = "Export"
) -> dict:
    timestamp = datetime.fromisoformat(f"2025-03-09 {time}")
    return {"timestamp": timestamp, "action": action, "bytes_transferred": num_bytes}


def usual(count: int) -> list[dict]:
    return [make_transfer(10 * MB + n * MB // 4) for n in range(count)]


# Each scenario describes one employee: (shift, access events, expected label per event).
SCENARIOS = {
    "exports in the night": (
        (6, 18),
        [make_transfer(2500 * MB, f"02:{3 * n:02}") for n in range(5)],
        [EXFILTRATION] * 5,
    ),
    "a shift includes its first hour but not its last": (
        DAY_SHIFT,
        [make_transfer(2 * GB, time) for time in ("08:59", "09:00", "16:59", "17:00")],
        [EXFILTRATION, NO_THREAT, NO_THREAT, EXFILTRATION],
    ),
    "one gigabyte and mere viewing are tolerated": (
        DAY_SHIFT,
        [
            make_transfer(GB, "02:00"),
            make_transfer(2 * GB, "02:00", "View"),
            make_transfer(None, "02:00"),
        ],
        [NO_THREAT] * 3,
    ),
    "an unknown employee has no shift": (
        UNKNOWN,
        [make_transfer(2 * GB, "02:00")],
        [NO_THREAT],
    ),
    "an overnight shift is always out of hours": (
        (22, 6),
        [make_transfer(2 * GB, "23:00")],
        [EXFILTRATION],
    ),
    "a leak among usual transfers": (
        DAY_SHIFT,
        usual(40) + [make_transfer(850 * MB)] * 20,
        [NO_THREAT] * 40 + [SLOW_LEAK] * 20,
    ),
    "a leak that is the majority becomes the baseline": (
        DAY_SHIFT,
        usual(16) + [make_transfer(850 * MB)] * 20,
        [NO_THREAT] * 36,
    ),
    "the outlier itself is flagged, with or without a roster entry": (
        UNKNOWN,
        [make_transfer(GB, action="View")] * 3
        + [make_transfer(n * MB) for n in (10, 12, 14, 16, 850)],
        [NO_THREAT] * 7 + [SLOW_LEAK],
    ),
    "the size floor is strict": (
        DAY_SHIFT,
        usual(4) + [make_transfer(100 * MB)],
        [NO_THREAT] * 5,
    ),
    "a constant size tolerates five gigabytes but not six": (
        DAY_SHIFT,
        [make_transfer(15 * MB)] * 4 + [make_transfer(5 * GB), make_transfer(6 * GB)],
        [NO_THREAT] * 5 + [SLOW_LEAK],
    ),
    "exfiltration outranks a leak": (
        DAY_SHIFT,
        usual(4) + [make_transfer(2 * GB, "02:00")],
        [NO_THREAT] * 4 + [EXFILTRATION],
    ),
}


def tables(spark, scenarios: dict) -> tuple:
    accesses = [
        access | {"employee_id": name, "system_accessed": f"{i:03}"}
        for name, (_, rows, _) in scenarios.items()
        for i, access in enumerate(rows)
    ]
    roster = [
        {"employee_id": name, "shift_start_hour": shift[0], "shift_end_hour": shift[1]}
        for name, (shift, _, _) in scenarios.items()
        if shift is not UNKNOWN
    ]
    return create_df(spark, "access_logs", accesses), create_df(
        spark, "hr_roster", roster
    )


@pytest.fixture(scope="module")
def verdicts(any_spark) -> dict[str, list[str]]:
    flagged = flag_insider_threats(*tables(any_spark, SCENARIOS))
    rows = sorted(
        collect_rows(flagged.select("system_accessed", "employee_id", "flagged_threat"))
    )
    return {
        name: [label for _, employee, label in rows if employee == name]
        for name in SCENARIOS
    }


@pytest.mark.parametrize("scenario", SCENARIOS)
def test_assigns_expected_threat_labels(verdicts, scenario):
    assert verdicts[scenario] == SCENARIOS[scenario][2]


def test_alerts_respect_massive_bytes_threshold_below_size_floor(spark):
    accesses, roster = tables(
        spark,
        {"E": (DAY_SHIFT, [make_transfer(2 * MB, "02:00"), make_transfer(2 * MB)], [])},
    )
    alerts = insider_alerts(accesses, roster, InsiderRules(massive_bytes=MB))
    assert_rows(alerts.select("hour_of_day", "flagged_threat"), [(2, EXFILTRATION)])
