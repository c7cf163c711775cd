"""Five data exfiltration signals feed one triage queue that ranks multi-signal cases first."""

from tellsign.insiders.triage import SIGNALS, TheftQueue
from tests.support import assert_rows, at, create_df, collect_rows

MB = 10**6


def export(
    employee: str, num_bytes: int | None, system: str = "crm", **offset: float
) -> tuple:
    return at(**offset), employee, system, "Export", num_bytes


def test_detects_each_signal_and_ranks_cases(spark, tmp_path):
    baseline_exports = [
        export("thief", 10 * MB + day, days=-day) for day in range(1, 30)
    ]
    accesses = [
        *baseline_exports,
        *[export("thief", 2000 * MB, "payroll", hours=14)] * 2,
        *[export("splitter", 600 * MB, minutes=minutes) for minutes in (0, 60)],
        (at(minutes=30), "splitter", "crm", "View", 1),
        *[export("paused", 600 * MB, minutes=minutes) for minutes in (0, 60)],
        export("night worker", 2000 * MB, hours=14),
        *[export("wanderer", MB, "payroll", hours=hours) for hours in (0, 24, 49)],
        *[
            export("wanderer", num_bytes, "payroll", hours=36)
            for num_bytes in (0, None)
        ],
        export("unknown", 2000 * MB, "payroll", hours=14),
    ]
    shifts = dict.fromkeys(["thief", "splitter", "paused", "wanderer"], (9, 17))
    roster = [
        (employee, None, "Sales", None, *hours, "Low")
        for employee, hours in (shifts | {"night worker": (22, 6)}).items()
    ]
    tables = {
        "access_logs": accesses,
        "hr_roster": roster,
        "department_scope": [("Sales", "crm")],
    }
    queue = TheftQueue(spark, str(tmp_path))
    assert queue.publish(*(create_df(spark, *table) for table in tables.items())) == 1
    case_columns = [
        "queue_rank",
        "employee_id",
        "started",
        "transfer_count",
        "signal_kinds",
    ]
    assert_rows(
        queue.cases().select(*case_columns),
        [
            (1, "thief", at(hours=14), 2, 4),
            (2, "splitter", at(), 2, 1),
            (3, "wanderer", at(), 2, 1),
            (4, "wanderer", at(hours=49), 1, 1),
        ],
    )
    assert set(collect_rows(queue.evidence().select("employee_id", *SIGNALS))) == {
        ("thief", True, True, True, False, True),
        ("splitter", False, False, False, True, False),
        ("wanderer", False, False, True, False, False),
    }
