"""Check on synthetic data that stores feed the analyses and all jobs share one set of limits."""

import csv
import inspect
import json
from datetime import datetime
from pathlib import Path

import pytest

from tellsign.cli import main
from tellsign.plans.catalog import JOBS
from tellsign.rules import Limits
from tellsign.sources.limits import OtherLimitsError
from tests.support import assert_rows, at, collect_rows, write_tables

TABLES = {
    "auth_logs": [
        *[(n, at(), "U1", "a", *[None] * 5, "Failed") for n in range(18)],
        (99, at(), "U2", "b", 0.0, 0.0, None, None, None, "Success"),
    ],
    "access_logs": [(at(), "E1", "crm", "Export", 2 * 10**9)],
    "hr_roster": [("E1", "Sam", "Depot", "Clerk", 9, 17, "Low")],
    "transaction_history": [
        ("T1", "A", at(), "Card", 10.0),
        ("T2", "B", at(), "Card", 20.0),
    ],
    "csv_lines": [
        (1, "roster", "r.csv", 2, "E1,Sam,Depot,Clerk,0,8,Low"),
        (2, "ledger", "l.csv", 2, "T1,A,2025-11-03 12:00:00,Card,30"),
        (3, "logins", "g.csv", 2, "2025-11-03 12:00:00,U2,c,50,50,,,,Success"),
        (4, "access", "a.csv", 2, "45726,E1,crm,View,1"),
    ],
}


@pytest.fixture
def folders(spark, tmp_path) -> list[str]:
    return [
        "--input",
        write_tables(tmp_path / "in", **TABLES),
        "--output",
        str(tmp_path / "out"),
    ]


def column(csv_dir: Path, col_name: str) -> list[str]:
    lines_per_file = (
        path.read_text().splitlines() for path in sorted(csv_dir.glob("*.csv"))
    )
    return [row[col_name] for lines in lines_per_file for row in csv.DictReader(lines)]


@pytest.mark.parametrize(
    ("job", "store", "analysis", "option", "result", "before", "after"),
    [
        (
            *("roster_csv_upsert", "roster", "insider", "--hr-roster"),
            *(
                ("flagged_accesses", "flagged_threat"),
                ["None"],
                ["Midnight Exfiltration"],
            ),
        ),
        (
            *("ledger_csv_merge", "ledger", "customers", "--transaction-history"),
            ("customer_master", "customer_segment"),
            *(["Standard", "Champion"], ["Champion", "Standard"]),
        ),
    ],
)
def test_analysis_reads_ingested_data_from_exported_store(
    folders, tmp_path, job, store, analysis, option, result, before, after
):
    result_dir = tmp_path / "out" / result[0]
    export_dir = str(tmp_path / "exported")
    main([analysis, *folders])
    assert column(result_dir, result[1]) == before
    main(["run", job, *folders])
    main(["compact", store, "--input", folders[3]])
    assert list((tmp_path / "out" / store).glob("*/compacted=1"))
    main(["export", store, "--input", folders[3], "--output", export_dir])
    main([analysis, *folders, option, export_dir])
    assert column(result_dir, result[1]) == after


def test_delivery_refresh_reports_label_changes_and_is_idempotent(
    spark, folders, tmp_path
):
    def get_data_file_mtimes() -> dict:
        return {
            file: file.stat().st_mtime_ns for file in (tmp_path / "out").rglob("part-*")
        }

    expected = [
        ("takeover", "U1", "Brute Force", 18, 18),
        ("takeover", "U2", "None", 1, 1),
        ("takeover", "U2", "Impossible Travel", 0, 1),
        ("insider", "E1", "None", 1, 0),
        ("insider", "E1", "Midnight Exfiltration", 0, 1),
        ("customers", "A", "Standard", 1, 0),
        ("customers", "A", "Champion", 0, 1),
        ("customers", "B", "Champion", 1, 0),
        ("customers", "B", "Standard", 0, 1),
    ]
    job = JOBS["delivery_refresh_run"]
    assert_rows(job(spark, folders[1], folders[3]), expected)
    flagged_dir = (
        tmp_path / "out/deliveries/editions/1/analyses/takeover/flagged_logins"
    )
    labels_by_ip = dict(
        zip(column(flagged_dir, "ip_address"), column(flagged_dir, "flagged_threat"))
    )
    assert labels_by_ip["c"] == "Impossible Travel"
    mtimes_before = get_data_file_mtimes()
    assert_rows(job(spark, folders[1], folders[3]), expected)
    assert get_data_file_mtimes() == mtimes_before
    with pytest.raises(OtherLimitsError):
        job(spark, folders[1], folders[3], Limits().changed(max_z=9))


@pytest.mark.parametrize(("limit", "flagged"), [("17", 18), ("18", 0)])
def test_dashboard_matches_analysis_with_custom_limit(
    folders, tmp_path, limit, flagged
):
    main(["takeover", *folders, "--max-failures", limit])
    csv_args = ["--csv", str(tmp_path / "feed")]
    main(
        ["run", "login_threat_dashboard", *folders, "--max-failures", limit, *csv_args]
    )
    assert (
        column(tmp_path / "out/flagged_logins", "flagged_threat").count("Brute Force")
        == flagged
    )
    assert set(column(tmp_path / "feed", "brute_force")) == {str(flagged)}


def test_rollout_overrides_only_specified_limits_and_records_all(
    spark, folders, tmp_path
):
    main(["run", "rule_change_rollout", *folders, "--max-failures", "18"])
    rollout_dir = tmp_path / "out/rollout"
    recorded = json.loads((rollout_dir / "_limits.json").read_text())
    assert recorded == Limits().by_name() | {"max_failures": 18}
    changed = spark.read.parquet(str(rollout_dir / "label_changes")).filter(
        "old_label != new_label"
    )
    assert_rows(changed, [("takeover", "Brute Force", "None", 18, 1)])
    assert set(column(rollout_dir / "flagged_logins", "flagged_threat")) == {"None"}
    assert spark.read.parquet(str(rollout_dir / "watchlist")).isEmpty()
    dashboard = spark.read.parquet(str(rollout_dir / "login_threat_dashboard"))
    assert dashboard.filter("brute_force > 0").isEmpty()


def test_streaming_job_reads_horizon_from_cli(folders, tmp_path):
    command = ["run", "stream_brute_force_windows", *folders]
    main([*command, "--horizon", "90.5", "--csv", str(tmp_path / "alerts")])
    assert column(tmp_path / "alerts", "failure_count") == ["18"] * 5
    with pytest.raises(OtherLimitsError, match="'horizon_seconds': 90.5"):
        main(command)


def test_no_job_has_unused_limits_parameter():
    for job in JOBS.values():
        if "limits" in inspect.signature(job).parameters:
            assert "limits" in inspect.getsource(job).split('"""')[-1], job.__name__
    with pytest.raises(TypeError, match="no limit named max_speed"):
        Limits().changed(max_speed=1)


def test_cli_rebuilds_single_snapshot(spark, tmp_path):
    def compute_january_value(ledger: list[tuple], *options: str) -> list[tuple]:
        data_dir = write_tables(tmp_path / "in", transaction_history=ledger)
        io_args = ["--input", data_dir, "--output", str(tmp_path)]
        main(["run", "monthly_segment_history", *io_args, *options])
        snapshot = spark.read.parquet(
            f"{tmp_path}/segment_history/snapshot_date=2025-02-01"
        )
        return collect_rows(snapshot.select("lifetime_value_myr"))

    ledger = [(None, "A", datetime(2025, month, 5), "Card", 1.0) for month in (1, 2)]
    with_late_row = [*ledger, (None, "A", datetime(2025, 1, 6), "Card", 100.0)]
    assert (
        compute_january_value(ledger)
        == compute_january_value(with_late_row)
        == [(1.0,)]
    )
    assert compute_january_value(with_late_row, "--rebuild", "2025-02-01") == [(101.0,)]
