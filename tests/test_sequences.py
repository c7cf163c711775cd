"""Support counts from sequential pattern mining match a brute-force search of every session."""

import random
from collections import Counter
from itertools import product

from tellsign.insiders.sequences import mine_exfiltration_patterns
from tellsign.operators.sequences import mine_frequent_patterns
from tests.support import assert_rows, at, create_df

EVENTS_SCHEMA = "session int, marked boolean, step string, time long"


def contains(events: list[tuple[int, str]], pattern: tuple[str, ...]) -> bool:
    matched_at = -1
    for step in pattern:
        matched_at = min(
            (t for t, event_step in events if event_step == step and t > matched_at),
            default=None,
        )
        if matched_at is None:
            return False
    return True


def test_support_counts_match_brute_force_with_ties_and_long_session(large_spark):
    rng = random.Random(8)
    sessions = [
        [(rng.randrange(6), rng.choice("aabcd")) for _ in range(rng.randint(1, 9))]
        for _ in range(90)
    ]
    sessions[0] = [(time, "dbac"[time // 200]) for time in range(800)]
    support_counts = Counter(
        (pattern, session_id % 3 == 0)
        for length in range(1, 5)
        for pattern in product("abcd", repeat=length)
        for session_id, events in enumerate(sessions)
        if contains(events, pattern)
    )
    expected = [
        (*pattern, *[None] * (4 - len(pattern)), count, support_counts[pattern, False])
        for (pattern, marked), count in support_counts.items()
        if marked and count >= 2
    ]
    assert any(row[3] for row in expected)
    rows = [
        (n, n % 3 == 0, step, time)
        for n, events in enumerate(sessions)
        for time, step in events
    ]
    assert_rows(
        mine_frequent_patterns(
            create_df(large_spark, EVENTS_SCHEMA, rows), ["session"], 2, 4
        ),
        expected,
    )


def test_distinguishes_split_exfiltration_from_benign_sessions_with_same_steps(spark):
    def make_session(
        employee: str, export_bytes: int, minutes: tuple = (0, 30, 60)
    ) -> list[tuple]:
        steps = [
            ("crm", "Query", 10**10),
            ("crm", "Export", export_bytes),
            (None, "Download", 5 * 10**8),
        ]
        return [
            (at(minutes=minute), employee, *step)
            for minute, step in zip(minutes, steps)
        ]

    accesses = [
        *make_session("thief", 5 * 10**8 + 1) + make_session("partner", 6 * 10**8),
        *make_session("at the limit", 5 * 10**8),
        *make_session("all at once", 6 * 10**8, (0, 0, 0)),
        *make_session("long pause", 6 * 10**8, (0, 31, 60)),
    ]
    patterns_df = mine_exfiltration_patterns(
        create_df(spark, "access_logs", accesses), max_steps=2
    )
    assert_rows(patterns_df, [("crm:Query", "crm:Export", 2, 1, 2 / 3)])
