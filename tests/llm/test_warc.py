"""Tests for WARC I/O, URL canonicalization and revisit resolution. All pages and headers are synthetic."""

import gzip
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tellsign.llm.revisits import resolve_revisits
from tellsign.llm.urls import canonical_url
from tellsign.llm.warc import TRUNCATED_ARCHIVE, read_warc, write_warc
from tests.llm.corpora import VERY_LONG_TEXT, with_conflicting_columns
from tests.support import assert_rows, create_df, collect_rows

RECORDS_SCHEMA = (
    "warc_type string, record_id string, target_uri string, warc_date timestamp, profile string, "
    "refers_to_uri string, status int, headers array<struct<name: string, value: string>>, "
    "payload binary, truncated boolean"
)
URL = "http://example.org/"


def headers(*lines: str) -> list[dict]:
    return [dict(zip(("name", "value"), line.split(": ", 1))) for line in lines]


def revisit(
    record_id: str | None, day: int | None, *header_lines: str, **overrides
) -> dict:
    start = datetime(2026, 3, 1, 0, 0, 0, 17, timezone.utc)
    warc_date = None if day is None else start + timedelta(days=day)
    warc_fields = {
        "warc_type": "revisit",
        "record_id": record_id,
        "target_uri": URL,
        "warc_date": warc_date,
    }
    return warc_fields | {"status": 304, "headers": headers(*header_lines)} | overrides


def response(record_id: str, day: int | None, *header_lines: str, **overrides) -> dict:
    response_fields = {
        "warc_type": "response",
        "status": 200,
        "payload": record_id.encode(),
    }
    return revisit(record_id, day, *header_lines) | response_fields | overrides


def resolve_outcomes(spark, records: list[dict]):
    resolved_df = resolve_revisits(
        with_conflicting_columns(create_df(spark, RECORDS_SCHEMA, records))
    )
    return resolved_df.select("record_id", "outcome", "original_id", "payload")


def test_canonicalizes_urls(spark):
    cases = {
        " HTTP://User:pw@Example.ORG.:80#top": "http://example.org/",
        "https://example.org:443/A/./b/../c/..": "https://example.org/A/",
        "https://example.org:80/../x//y": "https://example.org:80/x//y",
        "http://[::1]:8080/%7euser%2f%c3%a9%zz%": "http://[::1]:8080/~user%2F%C3%A9%zz%",
        "http://example.org/p?b=2&UTM_source=x&&a=1&gclid": "http://example.org/p?a=1&b=2",
        "http://example.org?utm_medium=feed": "http://example.org/",
        **dict.fromkeys(["not a url", "http:///path", "", None]),
    }
    urls_df = create_df(spark, "url string", [(url,) for url in cases])
    assert_rows(urls_df.select("url", canonical_url(F.col("url"))), list(cases.items()))


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_records_round_trip_with_arbitrary_payloads(spark, tmp_path, compression):
    nested_record = (
        b"\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
    )
    payloads = [
        b"",
        bytes(range(256)),
        nested_record * 2,
        b"ends\r\n",
        VERY_LONG_TEXT.encode(),
        b"WARC/1.1",
    ]
    header_lines = ("Set-Cookie: a=1", "Set-Cookie: b=é: 2")
    records = [
        response(str(day), day, *header_lines, payload=payload, truncated=day == 1)
        for day, payload in enumerate(payloads)
    ]
    records.append(revisit(None, None, payload=b"", truncated=False, refers_to_uri=URL))
    records_df = create_df(spark, RECORDS_SCHEMA, records).coalesce(1)
    write_warc(records_df, str(tmp_path / "archive"), compression=compression)
    assert_rows(read_warc(spark, str(tmp_path / "archive")), collect_rows(records_df))


@pytest.mark.parametrize("split_bytes", [97, 700])
def test_nested_archives_are_read_intact_across_splits(spark, tmp_path, split_bytes):
    nested_record = (
        b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\nx\r\n\r\n"
    )
    payloads = [
        nested_record % 1 * 40,
        b"plain\r\n",
        nested_record % 1 * 15 + nested_record % 9999,
        b"",
        b"a\nWARC/1.",
    ]
    records = [
        response(str(day), day, payload=payload, truncated=False)
        for day, payload in enumerate(payloads)
    ]
    records.append(
        response("no http", 9, status=None, payload=payloads[0], truncated=False)
    )
    records += [revisit("r" * n, 9, payload=b"", truncated=False) for n in range(1, 30)]
    records_df = create_df(spark, RECORDS_SCHEMA, records).repartition(2)
    write_warc(records_df, str(tmp_path / "plain"), compression="none")
    write_warc(records_df, str(tmp_path / "gzipped"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.maxPartitionNum", 8)
    assert_rows(read_warc(session, f"{tmp_path}/*"), collect_rows(records_df) * 2)


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_warc(create_df(spark, RECORDS_SCHEMA, []), str(tmp_path / "archive"))
    assert_rows(read_warc(spark, str(tmp_path / "archive")), [])


def test_reads_multi_member_gzip_with_truncated_last_record(spark, tmp_path):
    block = b"HTTP/1.0 200 OK\nVary: Accept,\n\tCookie\n\nhello"
    warc_header = (
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: <%s>\r\n" % URL.encode()
    )
    record = warc_header + b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)
    (tmp_path / "crawl.warc.gz").write_bytes(
        gzip.compress(record) + gzip.compress(record[:-7])
    )
    actual_df = read_warc(spark, str(tmp_path)).select(
        "target_uri", "headers", "payload", "truncated"
    )
    expected_headers = headers("Vary: Accept, Cookie")
    assert_rows(
        actual_df,
        [
            (URL, expected_headers, b"hello", False),
            (URL, expected_headers, b"he", True),
        ],
    )


def make_numbered_records(count: int, length_overrides: dict[int, int]) -> list[bytes]:
    """Build records with 20-byte blocks, using ``length_overrides`` to inject wrong Content-Lengths."""
    template = (
        b"WARC/1.1\r\nWARC-Record-ID: %d\r\nContent-Length: %d\r\n\r\n%020d\r\n\r\n"
    )
    return [template % (n, length_overrides.get(n, 20), n) for n in range(count)]


def test_wrong_content_length_flags_only_the_affected_record(spark, tmp_path):
    wrong_lengths = {
        3: 0,
        5: 19,
        10: 10**7,
        11: 500,
        12: 25,
        300: 10**30,
        400: 10**12,
        999: 99,
    }
    archive = b"".join(make_numbered_records(1000, wrong_lengths))
    (tmp_path / "plain.warc").write_bytes(archive)
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(archive))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    actual_df = read_warc(session, str(tmp_path)).select(
        "record_id", "payload", "truncated"
    )
    assert_rows(
        actual_df, [(str(n), b"%020d" % n, n in wrong_lengths) for n in range(1000)] * 2
    )


def test_truncated_gzip_returns_complete_records_and_truncation_marker(spark, tmp_path):
    members = [
        gzip.compress(record, compresslevel=0)
        for record in make_numbered_records(1000, {})
    ]
    (tmp_path / "cut.warc.gz").write_bytes(b"".join(members)[:-60])
    *records, marker = read_warc(spark, str(tmp_path)).collect()
    assert [int(record.payload) for record in records if not record.truncated] == list(
        range(999)
    )
    assert (marker.warc_type, marker.truncated) == (TRUNCATED_ARCHIVE, True)
    assert marker.target_uri.endswith("cut.warc.gz")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_warc(spark, str(tmp_path), salvage=False).collect()


def test_checks_cache_validators_against_latest_response(spark):
    records = [
        response("old", 1, 'ETag: "1"'),
        response("new", 2, 'etag: "2"', "Last-Modified: Monday"),
        revisit("strong", 3, 'ETag: "2"', "Last-Modified: Tuesday"),
        revisit("weak", 3, 'ETag: W/"2"'),
        revisit("outdated", 3, 'ETag: "1"', "Last-Modified: Monday"),
        revisit("dated", 3, "Last-Modified: Monday"),
        revisit("redated", 3, "Last-Modified: Tuesday"),
        revisit(
            "bare", 3, headers=None, status=None, profile="revisit/server-not-modified"
        ),
        response("vague", 4, 'ETag: W/"3"'),
        revisit("too sure", 5, 'ETag: "3"'),
    ]
    expected = [
        *[
            (record_id, "validated", "new", b"new")
            for record_id in ("strong", "weak", "dated")
        ],
        *[
            (record_id, "mismatch", "new", None)
            for record_id in ("outdated", "redated")
        ],
        ("bare", "unverified", "new", b"new"),
        ("too sure", "mismatch", "vague", None),
    ]
    assert_rows(resolve_outcomes(spark, records), expected)


def test_updates_only_allowed_headers(spark):
    stored = (
        "Content-Length: 4",
        "Vary: A",
        "Vary: B",
        "Set-Cookie: a=1",
        "Expires: soon",
    )
    updates = ("Content-Length: 0", "VARY: C", "Set-Cookie: a=2", "Date: today")
    records_df = create_df(
        spark,
        RECORDS_SCHEMA,
        [response("page", 1, *stored), revisit("again", 2, *updates)],
    )
    merged = (
        "Content-Length: 4",
        "Set-Cookie: a=1",
        "Expires: soon",
        "VARY: C",
        "Date: today",
    )
    assert_rows(
        resolve_revisits(records_df).select("status", "headers"),
        [(200, headers(*merged))],
    )


def test_handles_ties_duplicates_nulls_and_incomplete_responses(spark):
    records = [
        *[response(record_id, 1) for record_id in ("a", "b", "b")],
        response("undated", None),
        response("nowhere", 0, target_uri=None),
        response("missing", 2, status=404),
        response("cut", 2, truncated=True),
        response("lost", 2, payload=None),
        {},
        revisit("same instant", 1),
        revisit("no date", None),
        revisit("no url", 3, target_uri=None),
        *[revisit(None, 3, target_uri="HTTP://EXAMPLE.org:80#x")] * 2,
        revisit("moved", 3, target_uri="http://example.net/", refers_to_uri=URL),
    ]
    expected = [
        *[
            (record_id, "orphan", None, None)
            for record_id in ("same instant", "no date", "no url")
        ],
        *[(record_id, "unverified", "b", b"b") for record_id in (None, None, "moved")],
    ]
    assert_rows(resolve_outcomes(spark, records), expected)
    assert_rows(resolve_outcomes(spark, []), [])


def test_sliced_skewed_url_matches_brute_force_as_of_lookup(large_spark):
    rng = random.Random(2)
    urls = [URL] * 5 + [f"{URL}{n}" for n in range(3)]
    captures = [(f"{n:03}", rng.randrange(90), rng.choice(urls)) for n in range(500)]
    responses, expected = captures[:15], []
    for record_id, day, url in captures[15:]:
        earlier = [
            (resp_day, resp_id)
            for resp_id, resp_day, resp_url in responses
            if resp_url == url and resp_day < day
        ]
        original_id = max(earlier)[1] if earlier else None
        outcome = "unverified" if original_id else "orphan"
        expected.append(
            (record_id, outcome, original_id, original_id and original_id.encode())
        )
    records = [
        response(record_id, day, target_uri=url) for record_id, day, url in responses
    ]
    records += [
        revisit(record_id, day, target_uri=url) for record_id, day, url in captures[15:]
    ]
    assert_rows(resolve_outcomes(large_spark, records), expected)
