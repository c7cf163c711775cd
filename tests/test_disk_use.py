"""Tests for shuffle volume and output compression in deliveries and analyses, on synthetic data."""

import csv
import gzip
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tellsign.analyses import TAKEOVER, run_analysis
from tellsign.ingest.deliveries import Ledger
from tellsign.logins.detection import flag_auth_threats
from tellsign.plans.catalog import JOBS
from tellsign.sources.inputs import stage_as_csv
from tellsign.sources.parquet import read_table
from tests.support import (
    assert_rows,
    assert_tables_equal,
    at,
    create_df,
    get_physical_plan,
    write_tables,
)

TABLES = {
    "auth_logs": [
        (n, at(), "U1", "a", 0.0, 0.0, None, None, 'two\nlines, "quoted"', "Success")
        for n in range(2)
    ],
    "access_logs": [(at(), "E1", "crm", "View", 1)] * 2,
    "transaction_history": [(f"T{n}", "A", at(), "Card", 1.0) for n in range(500)],
    "csv_lines": [
        (1, "logins", "g.csv", 2, "2025-11-03 12:00:00,U1,b,50,50,,,Surf,Success"),
        (2, "ledger", "l.csv", 2, "T1,A,2025-11-03 12:00:00,Card,30"),
    ],
}


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    return write_tables(tmp_path / "in", **TABLES)


def session_with_compression_threshold(spark, max_uncompressed_rows: int):
    session = spark.newSession()
    session.conf.set("spark.tellsign.maxPlainRows", str(max_uncompressed_rows))
    return session


def find_gzipped_directories(root: Path) -> set[str]:
    return {path.parent.name for path in root.rglob("part-*.csv.gz")}


def read_gzipped(directory: Path) -> list[dict]:
    rows = []
    for path in directory.glob("part-*"):
        with gzip.open(path, "rt", newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_delivery_gzips_only_flagged_logs_above_threshold_and_preserves_rows(
    spark, data_dir, tmp_path
):
    changes_df = JOBS["delivery_refresh_run"](
        session_with_compression_threshold(spark, 2), data_dir, str(tmp_path)
    )
    expected = [
        ("takeover", "U1", "None", 2, 2),
        ("takeover", "U1", "Impossible Travel", 0, 1),
        ("insider", "E1", "None", 2, 2),
        ("customers", "A", "Standard", 1, 1),
    ]
    assert_rows(changes_df, expected)
    assert find_gzipped_directories(tmp_path) == {"flagged_logins"}
    flagged_rows = read_gzipped(
        tmp_path / "deliveries/editions/1/analyses/takeover/flagged_logins"
    )
    assert Counter(
        (row["user_agent"], row["flagged_threat"]) for row in flagged_rows
    ) == {
        ('two\nlines, "quoted"', "None"): 2,
        ("Surf", "Impossible Travel"): 1,
    }


def test_scheduled_run_gzips_only_the_two_flagged_logs(spark, data_dir, tmp_path):
    JOBS["all_analyses_run"](
        session_with_compression_threshold(spark, 0), data_dir, str(tmp_path)
    )
    assert find_gzipped_directories(tmp_path) == {"flagged_logins", "flagged_accesses"}
    assert len(read_gzipped(tmp_path / "analyses/insider/flagged_accesses")) == 2


def test_wide_columns_are_pruned_before_sorting_csv_logins(
    any_spark, tmp_path, monkeypatch
):
    # Every row is duplicated, and only the first copy can be flagged as impossible travel.
    logins = 2 * [
        (
            n,
            at(seconds=n),
            "U1",
            "a",
            50.0 * (n % 2),
            0.0,
            "Bel",
            "Port",
            f"Surf/{n}",
            "Success",
        )
        for n in range(20)
    ]
    input_dir = write_tables(tmp_path / "in", auth_logs=logins)
    expected = flag_auth_threats(
        read_table(any_spark, input_dir, "auth_logs")
    ).toArrow()
    assert Counter(expected["flagged_threat"].to_pylist()) == {
        "Impossible Travel": 19,
        "None": 21,
    }
    inputs = stage_as_csv(any_spark, input_dir, TAKEOVER.tables)
    plans = []

    def capture_plan(original_write):
        def wrapper(writer, path):
            plans.append(get_physical_plan(writer._df))
            original_write(writer, path)

        return wrapper

    for file_format in ("csv", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter,
            file_format,
            capture_plan(getattr(DataFrameWriter, file_format)),
        )
    assert_tables_equal(
        run_analysis(any_spark, TAKEOVER, inputs, str(tmp_path / "out")), expected
    )
    (window_plan,) = [plan for plan in plans if "lag(" in plan]
    assert "user_agent" not in window_plan and "city" not in window_plan


def test_large_ledger_joins_only_history_rows_that_may_have_corrections(
    large_spark, data_dir, tmp_path, monkeypatch
):
    history = [
        *TABLES["transaction_history"],
        ("T1", "B", *[None] * 3),
        (None, "B", *[None] * 3),
    ]
    ledger = Ledger(large_spark, str(tmp_path / "ledger"))
    ledger.open(create_df(large_spark, "transaction_history", history))
    unchanged_rows = [row for row in history if row[0] != "T1"]
    corrected_row = ("T1", "A", at(), "Card", 30.0)
    merged_df = ledger.merge(read_table(large_spark, data_dir, "csv_lines"))
    assert_rows(
        merged_df,
        [*[(*row, "kept") for row in unchanged_rows], (*corrected_row, "replaced")],
    )
    df_class, join_input_counts = type(merged_df), []
    original_join = df_class.join

    def spy_join(left_df, right_df, *args):
        if "transaction_id" in right_df.columns:
            join_input_counts.append(left_df.count())
        return original_join(left_df, right_df, *args)

    monkeypatch.setattr(df_class, "join", spy_join)
    assert_rows(ledger.rows(), [*unchanged_rows, corrected_row])
    assert 2 <= sum(join_input_counts) < len(history) / 10


def test_stored_and_parsed_table_copies_use_zstd_compression(spark, data_dir, tmp_path):
    table = "transaction_history"
    parsed_df = stage_as_csv(spark, data_dir, [table]).load(spark, table)
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    ledger.open(parsed_df)
    for df in (parsed_df, ledger.rows()):
        footers = [pq.read_metadata(path) for path in df.inputFiles()]
        codecs = {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        }
        assert codecs == {"ZSTD"}
