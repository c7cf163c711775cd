"""Test that end-to-end jobs avoid redundant scans of large tables. All data is synthetic."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from tellsign.analyses import INSIDER, TAKEOVER, run_analyses
from tellsign.ingest.deliveries import AccessTable, Ledger
from tellsign.logins.detection import flag_auth_threats
from tellsign.operators.slices import Sample, compute_group_boundaries, shared_sample
from tellsign.sources.inputs import ROW_KEY, stage_as_csv
from tellsign.sources.scratch import materialize, row_count
from tests.support import (
    assert_rows,
    assert_tables_equal,
    at,
    create_df,
    get_physical_plan,
    write_tables,
)


def login(row_id, timestamp, user, ip_address, status, latitude=0.0) -> tuple:
    return (
        row_id,
        timestamp,
        user,
        ip_address,
        latitude,
        0.0,
        None,
        None,
        None,
        status,
    )


# Every row is duplicated, so the 8 failures per IP address count as 16.
EDGE_CASE_LOGINS = 2 * [
    *[
        login(n, at(seconds=n), "U1", "bad", "Success", 50.0 * (n % 2))
        for n in range(2001)
    ],
    *[
        login(None, None, None, ip_address, "Failed")
        for ip_address in ["bad", None] * 8
    ],
    login(3000, at(), "U1", "good", "Failed", 80.0),
    login(3001, at(), None, "bad", "Success", 80.0),
    login(3002, at(), "U1", "bad", None, 80.0),
    login(3003, None, "U1", None, "Success", None),
]


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write made during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return plans


def count_column_scans(column: str, plan: str) -> int:
    return sum(
        "FileScan" in line and f"{column}:" in line for line in plan.splitlines()
    )


@pytest.mark.parametrize(
    ("broadcast_limit", "scans"),
    [("10m", 1), ("2k", 2), ("-1", 3)],
    ids=["all broadcast", "only addresses broadcast", "nothing broadcast"],
)
def test_login_rules_share_one_scan_when_lookups_fit_broadcast_threshold(
    spark, tmp_path, stored_plans, broadcast_limit, scans
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    data_dir = write_tables(tmp_path, auth_logs=EDGE_CASE_LOGINS)
    logins_df = stage_as_csv(session, data_dir, TAKEOVER.tables).load(
        session, "auth_logs"
    )
    flagged_df = TAKEOVER.analyse(logins_df, TAKEOVER.rules)
    assert count_column_scans("user_agent", get_physical_plan(flagged_df)) == scans
    redundant_writes = [
        plan for plan in stored_plans if "ReadSchema: struct<ip_address:string>" in plan
    ]
    assert not redundant_writes, "the addresses are stored only once"
    expected = flag_auth_threats(logins_df.drop(ROW_KEY)).toArrow()
    label_counts = Counter(expected["flagged_threat"].to_pylist())
    assert label_counts == {"Impossible Travel": 2000, "Brute Force": 16, "None": 2026}
    assert_tables_equal(flagged_df, expected)


def test_parsed_log_is_not_rescanned_for_row_count(spark, tmp_path, monkeypatch):
    data_dir = write_tables(tmp_path / "in", access_logs=[{}] * 3)
    inputs = stage_as_csv(spark, data_dir, [*TAKEOVER.tables, *INSIDER.tables])
    df_class = type(spark.range(0))
    counted_columns = []
    original_count = df_class.count

    def spy_count(df):
        counted_columns.extend(df.columns)
        return original_count(df)

    monkeypatch.setattr(df_class, "count", spy_count)
    summary = run_analyses(spark, inputs, str(tmp_path / "out"), [TAKEOVER, INSIDER])
    assert_rows(summary, [("insider", "None", 3, 1)])
    assert "timestamp" not in counted_columns


@pytest.mark.parametrize("rows", [[], [(None,), (1,), (1,)]])
def test_row_count_is_correct_for_materialized_and_derived_dataframes(spark, rows):
    materialized_df = materialize(create_df(spark, "n int", rows), packed=True)
    assert row_count(materialized_df) == len(rows)
    assert row_count(materialized_df.filter("n = 1")) == rows.count((1,))


def test_shared_sample_finds_same_hot_keys_and_resamples_when_too_sparse(large_spark):
    rows = [
        (None if n % 2 else str(n), "hot" if n % 3 else str(n), n) for n in range(200)
    ]
    df = create_df(large_spark, "user string, address string, n int", rows)
    with shared_sample(df) as sample:
        for key in ("user", "address"):
            expected = compute_group_boundaries(df, [key], ["n"]).points
            assert expected
            for input_sample in (sample, Sample(df.limit(0), 1e-6)):
                assert (
                    compute_group_boundaries(
                        df, [key], ["n"], drawn=input_sample
                    ).points
                    == expected
                )
    assert not sample.rows.is_cached


def test_load_skips_deduplication_against_stored_lines_when_table_is_empty(
    spark, tmp_path, monkeypatch
):
    valid_line = "2025-11-03 12:00:00,E1,crm,View,1"
    first_batch = [(1, "access", "a.csv", 2, "broken")] * 2
    second_batch = [
        *first_batch,
        (2, "access", "a.csv", 3, valid_line),
        (None, "access", "a.csv", 4, valid_line),
    ]
    table = AccessTable(spark, str(tmp_path))
    df_class = type(spark.range(0))
    agg_calls = []
    original_agg = df_class.agg

    def spy_agg(df, *exprs):
        agg_calls.append(exprs)
        return original_agg(df, *exprs)

    monkeypatch.setattr(df_class, "agg", spy_agg)
    table.load(create_df(spark, "csv_lines", first_batch))
    assert not agg_calls
    for _ in range(2):
        table.load(create_df(spark, "csv_lines", second_batch))
    expected = [(1, False), (1, False), (2, True), (None, True), (None, True)]
    assert_rows(table.lines().select("line_id", "accepted"), expected)


def test_large_ledger_computes_corrected_ids_once_and_scans_history_twice(
    large_spark, tmp_path, stored_plans, monkeypatch
):
    unchanged_rows = 2 * [(key, "A", at(), "Card", 1.0) for key in (None, "", "T2")]
    ledger = Ledger(large_spark, str(tmp_path))
    ledger.open(
        create_df(
            large_spark, "transaction_history", unchanged_rows + [("T1", None)] * 2
        )
    )
    correction_line = (1, "ledger", "l.csv", 2, "T1,A,2025-11-03 12:00:00,Card,30")
    ledger.load(create_df(large_spark, "csv_lines", [correction_line, correction_line]))
    df_class = type(large_spark.range(0))
    plans = stored_plans
    original_count = df_class.count

    def spy_count(df):
        plans.append(get_physical_plan(df))
        return original_count(df)

    monkeypatch.setattr(df_class, "count", spy_count)
    plans.clear()
    ledger_df = ledger.rows()
    all_plans = "".join([*plans, get_physical_plan(ledger_df)])
    assert_rows(ledger_df, [*unchanged_rows, ("T1", "A", at(), "Card", 30.0)])
    assert (
        all_plans.count("Window [row_number") == 2
    ), "once for the ids and once for the records"
    assert all_plans.count("/history/compacted=0/commit=0") == 2
