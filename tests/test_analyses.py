"""End-to-end tests that run the analyses through their entry points. All input files are synthetic."""

import csv
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tellsign.analyses import (
    CUSTOMERS,
    INSIDER,
    TAKEOVER,
    Analysis,
    run_analyses,
    run_analysis,
)
from tellsign.cli import main
from tellsign.plans.catalog import JOBS
from tellsign.sources.inputs import InputCatalog
from tellsign.sources.limits import OtherLimitsError
from tellsign.sources.schemas import SchemaError
from tests.support import (
    assert_rows,
    at,
    collect_rows,
    get_sample_data_dir,
    write_rows,
    write_tables,
)

# Unlike its schema, auth_logs.csv has no row_id, a different column order and an extra column.
INPUT_FILES = {
    "auth_logs.csv": """\
user_id,timestamp,ip_address,latitude,longitude,country,city,user_agent,login_status,ticket
U1,2025-03-09 02:30:00,240.0.0.1,52.3,4.9,Bel,Port,"Surf/1 (a, b)",Success,first
U1,2025-03-09 02:30:00,240.0.0.2,3.1,101.6,Ava,Hill,None,Success,second
U2,2025-03-10,240.0.0.3,,,,,,Failed,third
U2,2025-03-10T08:00:00.25,240.0.0.3,,,,,,Failed,fourth
""",
    "access_logs.csv": """\
timestamp,employee_id,system_accessed,action,bytes_transferred
2025-03-09 02:30:00,E1,books,Export,2500000000.0
2025-03-09 10:00:00,E1,books,View,
""",
    "hr_roster.csv": """\
employee_id,name,department,role,shift_start_hour,shift_end_hour,risk_tier
E1,"Doe, Sam",Finance,Clerk,9,17,High
""",
    "transaction_history.csv": """\
transaction_id,account_id,timestamp,transaction_type,amount_myr
T1,B,2025-01-01 10:00:00,Card,10.5
T2,A,2025-06-01 10:00:00,Card,99
""",
    "customer_profiles.csv": """\
account_id,city,acquisition_channel,onboarding_date
A,Hill,Ads,2025-01-01
""",
}
SPLIT_BYTES = 4 << 20
LONG_LOG_ROWS = 60_000
EXPECTED_SUMMARY = [
    ("customers", "Champion", 1, 1),
    ("customers", "Churned", 1, 2),
    ("insider", "Midnight Exfiltration", 1, 1),
    ("insider", "None", 1, 2),
    ("takeover", "None", 3, 1),
    ("takeover", "Impossible Travel", 1, 2),
]


@pytest.fixture
def inputs(tmp_path) -> Path:
    (tmp_path / "in").mkdir()
    for name, text in INPUT_FILES.items():
        (tmp_path / "in" / name).write_text(text)
    return tmp_path / "in"


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


def read_csv(directory: Path) -> list[dict]:
    rows = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_cli_accepts_thresholds_and_breaks_ties_by_file_order(
    spark, inputs, out, capsys
):
    main(
        [
            "takeover",
            "--input",
            str(inputs),
            "--output",
            str(out),
            "--max-failures",
            "1",
        ]
    )
    rows = read_csv(out / "flagged_logins")
    assert list(rows[0]) == [
        *INPUT_FILES["auth_logs.csv"].split("\n")[0].split(","),
        "flagged_threat",
    ]
    assert {row["ticket"]: row["flagged_threat"] for row in rows} == {
        "first": "None",
        "second": "Impossible Travel",
        "third": "Brute Force",
        "fourth": "Brute Force",
    }
    counts = [
        (row["label"], row["row_count"]) for row in read_csv(out / "label_summary")
    ]
    assert counts == [("Brute Force", "2"), ("Impossible Travel", "1"), ("None", "1")]
    assert "Brute Force" in capsys.readouterr().out


def test_rerun_overwrites_master_table_sorted_by_account(spark, inputs, out):
    for _ in range(2):
        run_analysis(spark, CUSTOMERS, InputCatalog(str(inputs)), str(out))
    assert [row["account_id"] for row in read_csv(out / "customer_master")] == [
        "A",
        "B",
    ]


@pytest.mark.parametrize(
    ("name", "damage", "complaint"),
    [
        (
            "customer_profiles.csv",
            ("onboarding_date", "joined"),
            "lacks the columns onboarding_date",
        ),
        (
            "access_logs.csv",
            ("2025-03-09 10", "09/03/2025 10"),
            "unreadable timestamp_ntz in column timestamp",
        ),
        (
            "access_logs.csv",
            ("2500000000.0", "2.5 GB"),
            "unreadable bigint in column bytes_transferred",
        ),
        ("access_logs.csv", ("View,", "View,1,2"), "MALFORMED"),
    ],
)
def test_invalid_input_fails_before_writing_output(
    spark, inputs, out, name, damage, complaint
):
    (inputs / name).write_text(INPUT_FILES[name].replace(*damage))
    with pytest.raises(Exception, match=complaint):
        run_analyses(spark, InputCatalog(str(inputs)), str(out))
    assert not out.exists()


@pytest.mark.parametrize("job", ["all_analyses_run", "input_quality_report"])
def test_schema_mismatch_fails_before_writing_output(spark, tmp_path, out, job):
    data_dir = write_tables(tmp_path / "tables")
    write_rows(
        tmp_path / "tables/customer_profiles.parquet", "account_id int, city string", []
    )
    with pytest.raises(
        SchemaError,
        match="account_id is int, expected string; acquisition_channel is missing",
    ):
        JOBS[job](spark, data_dir, str(out))
    assert not out.exists()


@pytest.mark.parametrize(
    "text", ["2025", "2025-03-1", "45726", "2025-03-09 10:00:00+08:00"]
)
@pytest.mark.parametrize(
    ("analysis", "name", "column", "good"),
    [
        (TAKEOVER, "auth_logs.csv", "timestamp", "2025-03-10T08:00:00.25,"),
        (INSIDER, "access_logs.csv", "timestamp", "2025-03-09 10:00:00,"),
        (CUSTOMERS, "transaction_history.csv", "timestamp", "2025-06-01 10:00:00,"),
        (CUSTOMERS, "customer_profiles.csv", "onboarding_date", "2025-01-01\n"),
    ],
)
def test_reports_truncated_numeric_or_zoned_timestamp_before_writing_output(
    spark, inputs, out, analysis, name, column, good, text
):
    (inputs / name).write_text(INPUT_FILES[name].replace(good, text + good[-1]))
    with pytest.raises(Exception, match=re.escape(f"in column {column}: {text}")):
        run_analysis(spark, analysis, InputCatalog(str(inputs)), str(out))
    assert not out.exists()


def test_login_times_job_rejects_invalid_timestamp(spark, tmp_path):
    write_rows(
        tmp_path / "auth_logs.parquet", "row_id long, timestamp string", [(1, "45726")]
    )
    with pytest.raises(Exception, match="in column timestamp: 45726"):
        JOBS["login_times"](spark, str(tmp_path)).collect()


def test_interrupted_run_publishes_no_partial_output_and_rerun_skips_completed_analyses(
    spark, inputs, out
):
    class InterruptedAnalysis(Analysis):
        def write(self, tables, output_dir):
            super().write(tables, output_dir)
            raise InterruptedError

    analyses = [TAKEOVER, InterruptedAnalysis(**vars(INSIDER)), CUSTOMERS]
    with pytest.raises(InterruptedError):
        run_analyses(spark, InputCatalog(str(inputs)), str(out), analyses)
    assert {path.name for path in out.iterdir()} == {"_drafts", "takeover", "customers"}
    published_paths = set((out / "takeover").rglob("*"))

    (inputs / "auth_logs.csv").write_text("would fail if it were read again")
    assert (
        collect_rows(run_analyses(spark, InputCatalog(str(inputs)), str(out)))
        == EXPECTED_SUMMARY
    )
    assert set((out / "takeover").rglob("*")) == published_paths
    assert len(read_csv(out / "insider/flagged_accesses")) == 2
    with pytest.raises(OtherLimitsError, match="max_kmh"):
        main(["all", "--input", str(inputs), "--output", str(out), "--max-kmh", "900"])


def test_cli_runs_selected_analyses_with_custom_input_paths(
    spark, inputs, tmp_path, out
):
    write_rows(
        tmp_path / "staff.parquet", "hr_roster", [("E1", None, None, None, 0, 24)]
    )
    path_args = ["--input", str(inputs), "--output", str(out)]
    main(
        [
            "all",
            "--only",
            "insider",
            *path_args,
            "--hr-roster",
            str(tmp_path / "staff.parquet"),
        ]
    )
    assert [row["label"] for row in read_csv(out / "label_summary")] == ["None"]
    assert not (out / "takeover").exists()


def test_cli_lists_and_runs_jobs(spark, out, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
    args = [
        "run",
        "failure_bursts",
        "--input",
        get_sample_data_dir("sf0.001"),
        "--output",
        str(out),
    ]
    main(args)
    assert spark.read.parquet(str(out / "failure_bursts")).count() > 0
    with pytest.raises(SystemExit):
        main([*args, "--every", "1 minute"])


@pytest.mark.parametrize(
    ("job", "folder", "position"),
    [
        ("user_timeline_export", "user_timeline", "log_position"),
        ("chronological_ledger_export", "chronological_ledger", "ledger_position"),
    ],
)
def test_export_is_globally_sorted_when_read_in_filename_order(
    large_spark, hostile_dir, out, job, folder, position
):
    row_count = JOBS[job](large_spark, hostile_dir, str(out)).count()
    assert len(list((out / folder).glob("*.csv"))) > 10
    assert [int(row[position]) for row in read_csv(out / folder)] == list(
        range(1, row_count + 1)
    )


@pytest.fixture
def long_log(spark, tmp_path) -> str:
    """Write input tables whose auth_logs fit in one split as Parquet but span several as CSV."""
    login = (
        at(),
        "U1",
        "240.0.0.1",
        1.0,
        2.0,
        "Bel",
        "Port",
        "two\nlines " * 8,
        "Failed",
    )
    return write_tables(
        tmp_path / "long", auth_logs=[(n, *login) for n in range(LONG_LOG_ROWS)]
    )


@pytest.fixture
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(SPLIT_BYTES))
    return session


def test_output_files_do_not_exceed_split_size(small_splits, long_log, out):
    summary_df = JOBS["all_analyses_run"](small_splits, long_log, str(out))
    assert_rows(summary_df, [("takeover", "Brute Force", LONG_LOG_ROWS, 1)])
    file_sizes = [file.stat().st_size for file in out.rglob("*.csv")]
    assert sum(file_sizes) > 2 * SPLIT_BYTES and max(file_sizes) <= SPLIT_BYTES


def test_single_task_output_is_read_back_in_multiple_partitions(
    small_splits, long_log, out
):
    flagged_df = JOBS["account_takeover_job"](small_splits, long_log, str(out))
    counts_df = flagged_df.groupBy(F.spark_partition_id()).agg(
        F.count_distinct("row_id")
    )
    partition_sizes = [size for _, size in collect_rows(counts_df)]
    assert (
        sum(partition_sizes) == LONG_LOG_ROWS
        and max(partition_sizes) < LONG_LOG_ROWS / 2
    )


@pytest.mark.parametrize("words", ["one line ", "two\nlines "])
@pytest.mark.parametrize(
    ("job", "column", "copies"),
    [
        ("account_takeover_job", "user_agent", 1),
        ("label_holdout_export", "user_agent", 2),
        ("exported_ledger", "transaction_type", 1),
    ],
)
def test_output_with_few_large_rows_is_read_back_in_multiple_partitions(
    spark, tmp_path, out, job, column, copies, words
):
    session = spark.newSession()
    texts = [f"{words * 300}{n}" for n in range(400)]
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    login = (at(), "U1", "240.0.0.1", 1.0, 2.0, "Bel", "Port")
    data_dir = write_tables(
        tmp_path / "in",
        auth_logs=[(n, *login, text, "Success") for n, text in enumerate(texts)],
        transaction_history=[("T1", "A", at(), text, 1.0) for text in texts],
    )
    rows = collect_rows(
        JOBS[job](session, data_dir, str(out)).select(F.spark_partition_id(), column)
    )
    assert sorted(text for _, text in rows) == sorted(texts * copies)
    assert (
        max(Counter(partition_id for partition_id, _ in rows).values()) < len(texts) / 2
    )


def test_raw_export_omits_label_and_round_trips_through_python_csv_reader(
    spark, hostile, hostile_dir, out
):
    JOBS["label_holdout_export"](spark, hostile_dir, str(out))
    raw_rows = read_csv(out / "label_holdout/raw")
    assert "threat_type" not in raw_rows[0]
    assert "threat_type" in read_csv(out / "label_holdout/labelled")[0]
    user_agents = {login[0]: login[8] or "" for login in hostile["auth_logs"]}
    assert {int(row["row_id"]): row["user_agent"] for row in raw_rows} == user_agents


def test_unlabelled_logins_are_exported_but_bypass_label_join(
    large_spark, tmp_path, out, monkeypatch
):
    labels = {n: "Brute Force" for n in range(0, 5000, 10)}
    logins = [{"row_id": n} for n in range(5000)]
    data_dir = write_tables(
        tmp_path / "in", auth_logs=logins, login_labels=list(labels.items())
    )
    dataframe_cls = type(large_spark.range(0))
    join_input_counts = []
    original_join = dataframe_cls.join

    def spy_join(left_df, right_df, *args):
        if "threat_type" in right_df.columns:
            join_input_counts.append(left_df.count())
        return original_join(left_df, right_df, *args)

    monkeypatch.setattr(dataframe_cls, "join", spy_join)
    exported_df = JOBS["label_holdout_export"](large_spark, data_dir, str(out))
    labelled_df = exported_df.filter("copy_name = 'labelled'").select(
        "row_id", "threat_type"
    )
    assert_rows(labelled_df, [(n, labels.get(n)) for n in range(5000)])
    assert len(labels) <= sum(join_input_counts) < 2 * len(labels)


def test_watchlist_contains_only_suspicious_ips(spark, hostile_dir, out):
    ip_stats = collect_rows(JOBS["ip_failure_watchlist"](spark, hostile_dir, str(out)))
    suspicious = [row for row in ip_stats if row[-1]]
    assert 0 < len(suspicious) < len(ip_stats)
    assert_rows(spark.read.parquet(str(out / "ip_failures/watchlist")), suspicious)


def test_geoip_enrichment_preserves_log_and_reports_unmatched_rows(
    spark, hostile_dir, out
):
    enriched = JOBS["geoip_enrichment"](spark, hostile_dir, str(out)).toArrow()
    unmatched_counts = (
        enriched["block_id"].null_count,
        enriched["ip_number"].null_count,
    )
    assert_rows(
        spark.read.parquet(str(out / "geoip/match_report")),
        [(len(enriched), *unmatched_counts)],
    )
    assert "user_agent" in spark.read.parquet(str(out / "geoip/logins")).columns
