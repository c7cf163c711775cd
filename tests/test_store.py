"""Tests for the table store and scratch directories."""

import re
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tellsign.functions.times import timestamp_ntz_literal
from tellsign.sources import files
from tellsign.sources.scratch import (
    materialize,
    release,
    scratch_scope,
    get_shared_directory,
)
from tellsign.sources.store import Commit, TableStore, Table
from tests.support import assert_rows, at, create_df, get_physical_plan, collect_rows

TEST_SCHEMA = "key string, value int"
KEYED_TABLE = Table("keyed", TEST_SCHEMA, ("key",), found_by="key")
APPEND_ONLY_TABLE = Table("appended", TEST_SCHEMA)


def make_write_step(spark, rows: list[tuple], deletes: list[tuple] = ()):
    def step(commit) -> None:
        commit.write(
            KEYED_TABLE,
            create_df(spark, TEST_SCHEMA, rows),
            create_df(spark, TEST_SCHEMA, deletes),
        )
        commit.write(APPEND_ONLY_TABLE, create_df(spark, TEST_SCHEMA, rows))

    return step


def test_upserts_and_deletes_survive_compaction(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), [KEYED_TABLE, APPEND_ONLY_TABLE])
    assert_rows(store.read(KEYED_TABLE), [])
    loads = [
        ([("a", 1), ("b", 1), (None, 1)], []),
        ([("a", 2), (None, 2)], [("b", 1)]),
        ([("c", 3)], [("never stored", 0)]),
        ([("b", 4)], [("a", 2)]),
        ([(None, 5)], []),
    ]
    expected = {}
    for load_number, (rows, deletes) in enumerate(loads):
        store.apply(f"2025/day-{load_number}", make_write_step(spark, rows, deletes))
        expected = {
            key: value for key, value in expected.items() if key not in dict(deletes)
        } | dict(rows)
        if load_number == 2:
            superseded_dirs = [
                store.folder(table, n) for table in store.tables for n in range(3)
            ]
            assert store.compact() == superseded_dirs and store.compact() == []
        assert_rows(store.read(KEYED_TABLE), list(expected.items()))
    assert_rows(
        store.read(APPEND_ONLY_TABLE), [row for rows, _ in loads for row in rows]
    )
    assert_rows(store.read(KEYED_TABLE, before="2025/day-2"), [("a", 2), (None, 2)])
    assert_rows(store.written_by("2025/day-3", KEYED_TABLE), [("b", 4)])
    for table in (KEYED_TABLE, APPEND_ONLY_TABLE):
        partitions_read = set(
            re.findall(r"compacted=\d/commit=\d", str(store.read(table).inputFiles()))
        )
        assert partitions_read == {
            "compacted=1/commit=2",
            "compacted=0/commit=3",
            "compacted=0/commit=4",
        }


def test_load_does_not_rewrite_existing_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), [KEYED_TABLE])
    for load_number in range(6):
        store.apply(
            str(load_number),
            lambda commit: commit.write(
                KEYED_TABLE, create_df(spark, TEST_SCHEMA, [()])
            ),
        )
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 6
    )


def test_finds_latest_commit_without_listing_all_commits(spark, tmp_path, monkeypatch):
    for commit_number in range(3000):
        (tmp_path / f"_commits/{commit_number}/load-{commit_number}").mkdir(
            parents=True
        )
    list_names_spy = Mock(wraps=files.list_names)
    monkeypatch.setattr(files, "list_names", list_names_spy)
    assert TableStore(spark, str(tmp_path), [KEYED_TABLE]).commits() == 3000
    assert list_names_spy.call_count < 30


def test_key_lookup_prunes_bucket_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), [KEYED_TABLE, APPEND_ONLY_TABLE])
    for value, num_keys in enumerate([60_000, 1000, 10]):
        rows = [(key, value) for key in (None, *map(str, range(num_keys)))]
        store.apply(str(value), make_write_step(spark, rows))
    for key, value in ((None, 2), ("500", 1), ("50000", 0)):
        pruned_df = Commit(store, 3).before(
            KEYED_TABLE, near=create_df(spark, "key string", [(key,)])
        )
        assert (key, value) in collect_rows(pruned_df) and pruned_df.count() < 6000
        assert re.search(
            r"PartitionFilters: [^]]*bucket#\d+ = \d", get_physical_plan(pruned_df)
        )


def test_time_filter_prunes_week_partitions(spark, tmp_path):
    events_table = Table("events", "timestamp timestamp_ntz", timed_by="timestamp")
    rows = [(None,), *[(at(days=day),) for day in range(30)]]
    store = TableStore(spark, str(tmp_path), [events_table])
    store.apply(
        "month",
        lambda commit: commit.write(
            events_table, create_df(spark, events_table.columns, rows)
        ),
    )
    recent_df = Commit(store, 1).before(
        events_table, since=timestamp_ntz_literal(at(days=23))
    )
    assert_rows(recent_df, rows[-7:])
    assert re.search(
        r"PartitionFilters: [^]]*week#\d+ >= 2025-11-24", get_physical_plan(recent_df)
    )
    assert_rows(store.read(events_table), rows)


def test_loads_are_atomic_and_idempotent(spark, tmp_path):
    def failing_step(commit) -> None:
        make_write_step(spark, [("a", 99)])(commit)
        raise InterruptedError

    store = TableStore(spark, str(tmp_path), [KEYED_TABLE, APPEND_ONLY_TABLE])
    assert store.apply("first", make_write_step(spark, [("a", 1)]))
    with pytest.raises(InterruptedError):
        store.apply("second", failing_step)
    assert_rows(store.read(KEYED_TABLE), [("a", 1)])

    assert store.apply("one that writes nothing", lambda commit: None)
    assert not store.apply("first", make_write_step(spark, [("a", 2)]))
    assert_rows(
        store.read(KEYED_TABLE).union(store.read(APPEND_ONLY_TABLE)),
        [("a", 1), ("a", 1)],
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_table_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped_dir = get_table_dir(materialize(spark.range(3)))
    with scratch_scope():
        scoped_dir = get_table_dir(materialize(spark.range(3)))
    assert unscoped_dir.is_relative_to(urlparse(get_shared_directory(spark)).path)
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_release_deletes_only_scratch_tables(spark):
    materialized_df = materialize(spark.range(3))
    scratch_dir = Path(urlparse(materialized_df.inputFiles()[0]).path).parent
    release(spark.read.parquet(str(scratch_dir)))
    assert scratch_dir.exists()
    release(materialized_df)
    assert not scratch_dir.exists()


def test_cluster_never_falls_back_to_local_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_directory(SimpleNamespace(sparkContext=spark_context, conf={}))
