"""Tests that a large CSV file split across tasks yields the same rows as a single-task read."""

import csv
import gzip
import io
import random
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellsign.sources.csv import (
    MAX_VALUE_CHARS,
    read_csv_source,
    csv_sink,
    repartition_large_files,
)
from tellsign.sources.csv_splits import (
    UnclosedQuoteError,
    classify_files,
    ends_inside_quotes,
)
from tests.support import create_df, collect_rows

# Synthetic values that could be mistaken for records, headers or the end of a quoted field.
SINGLE_LINE_VALUES = ["plain", "a,b", 'say "hi"', '"', " pad ", "閲覧", "back\\", None]
MULTILINE_VALUES = [
    "two\nlines",
    "cr\r\nlf",
    "\n",
    '"\n"',
    "a\n\n7,b\nid,note\n",
    "long\n" * 900,
]
# Synthetic unquoted fields containing quotes, as a non-compliant CSV writer would produce.
STRAY_QUOTE_VALUES = ['7" tablet', 'ends"', ' "spaced"', 'two""in a row', 'a"b"c"d']


@pytest.fixture(scope="module")
def splitting(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def write_csv(path, rows, header=("id", "note"), ending="\n") -> None:
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=ending).writerows([header, *rows])


def scan(spark, path, **options):
    schema = StructType.fromDDL("id int, note string")
    return read_csv_source(spark, str(path), schema, order_column="at", **options)


def read_rows_in_order(spark, path) -> list[tuple]:
    rows = sorted(
        collect_rows(scan(spark, path)), key=lambda row: tuple(row[-1].values())
    )
    return [row[:-1] for row in rows]


def quoted(text: str | None) -> str:
    return '"' + text.replace('"', '""') + '"' if text else ""


def test_end_of_line_quote_state_matches_stdlib_csv_reader(spark):
    def continues_on_next_line(line: str) -> bool:
        return len(list(csv.reader([line + "\n", "next\n"]))) == 1

    lines = [
        "".join(chars) for size in range(8) for chars in product('a",', repeat=size)
    ]
    lines += ['x,"' + '""a,' * 40_000, '"a",' * 40_000]
    states = [
        ends_inside_quotes(F.col("line"), starts_in_one=in_quotes)
        for in_quotes in (False, True)
    ]
    result_df = create_df(spark, "line string", list(zip(lines))).select(*states)
    assert collect_rows(result_df) == [
        (continues_on_next_line(line), continues_on_next_line('"' + line))
        for line in lines
    ]


@pytest.mark.parametrize("line_breaks", [False, True])
@pytest.mark.parametrize("strays", [0, 1, 2, 3])
def test_split_read_matches_unsplit_with_stray_quotes(
    spark, splitting, tmp_path, strays, line_breaks
):
    rng = random.Random(strays)
    notes = rng.choices(
        SINGLE_LINE_VALUES * 10 + MULTILINE_VALUES[:-1] * line_breaks, k=1000
    )
    fields = list(map(quoted, notes))
    for index in rng.sample(range(len(notes)), strays):
        notes[index] = fields[index] = STRAY_QUOTE_VALUES[0]
    lines = ["id,note", *[f"{n},{field}" for n, field in enumerate(fields)]]
    (tmp_path / "log.csv").write_text("\n".join(lines), newline="")
    classification = classify_files(splitting, str(tmp_path))
    assert classification.by_quotes if line_breaks else classification.by_line
    assert (
        read_rows_in_order(splitting, tmp_path)
        == read_rows_in_order(spark, tmp_path)
        == list(enumerate(notes))
    )


@pytest.mark.parametrize(("split_bytes", "ending"), [(200, "\n"), (1000, "\r\n")])
def test_random_quotes_and_line_breaks_match_stdlib_csv_reader(
    spark, tmp_path, split_bytes, ending
):
    rng = random.Random(split_bytes)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))

    def generate_field() -> str:
        random_text = "".join(rng.choices('a ,"\n', k=rng.choice([1, 2, 3, 6, 200])))
        return rng.choice(
            [quoted(random_text), rng.choice(STRAY_QUOTE_VALUES), "plain"]
        )

    lines = [
        f"{n},{generate_field()},{generate_field()}" + ending * rng.choice([1, 1, 1, 2])
        for n in range(150)
    ]
    text = "".join([ending, "id,note,more", ending, *lines])
    (tmp_path / "log.csv").write_text(text, newline="")
    _, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
    expected = [(int(row_id), *rest) for row_id, *rest in records]
    assert classify_files(session, str(tmp_path)).by_quotes and len(expected) == 150
    assert (
        read_rows_in_order(session, tmp_path)
        == read_rows_in_order(spark, tmp_path)
        == expected
    )


@pytest.mark.parametrize(
    ("ending", "odd_field"),
    [
        ("\n", "bare\rreturn"),
        ("\n", '"quoted\rreturn"'),
        ("\n", "another ending\r"),
        ("\n", '"closed" early "twice'),
        ("\r\n", "bare\rreturn"),
        ("\r\n", "another\n7,ending"),
        ("\r", '"two\nlines"'),
    ],
)
def test_split_read_matches_unsplit_with_mixed_line_endings_or_text_after_quote(
    spark, splitting, tmp_path, ending, odd_field
):
    lines = [f"{n},{odd_field if n % 400 == 7 else 'x'}" for n in range(2000)]
    (tmp_path / "log.csv").write_text(ending.join(["id,note", *lines]), newline="")
    assert read_rows_in_order(splitting, tmp_path) == read_rows_in_order(
        spark, tmp_path
    )


def test_unclosed_quote_fails_at_any_split_size_without_buffering_value(
    spark, splitting, tmp_path
):
    (tmp_path / "log.csv").write_text('id,note\n0,"open\n' + "1,x\n" * 3000)
    with pytest.raises(UnclosedQuoteError, match="left open"):
        scan(splitting, tmp_path, max_value_chars=100)
    with pytest.raises(Exception, match="exceeds the maximum number of characters"):
        scan(spark, tmp_path, max_value_chars=100).collect()


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("kind", ["by_line", "by_quotes"])
def test_large_file_is_partitioned_and_matches_unsplit_read(
    spark, splitting, tmp_path, kind, ending
):
    notes = (
        SINGLE_LINE_VALUES
        if kind == "by_line"
        else SINGLE_LINE_VALUES * 20 + MULTILINE_VALUES
    )
    rows = [(n, notes[n % len(notes)]) for n in range(1000)]
    write_csv(tmp_path / "my log.csv", rows, ending=ending)
    assert getattr(classify_files(splitting, str(tmp_path)), kind)
    split_df = scan(splitting, tmp_path)
    assert len(set(collect_rows(split_df.select(F.spark_partition_id())))) > 2
    expected = [(n, note and note.replace(ending, "\n")) for n, note in rows]
    for result_df in (split_df, scan(spark, tmp_path)):
        assert collect_rows(result_df.orderBy("at").drop("at")) == expected


@pytest.mark.parametrize("kind", ["by_line", "by_quotes"])
def test_written_file_round_trips_edge_case_values_when_repartitioned(
    spark, tmp_path, kind
):
    notes = [
        *SINGLE_LINE_VALUES,
        *STRAY_QUOTE_VALUES,
        "",
        *(MULTILINE_VALUES if kind == "by_quotes" else []),
    ] * 3
    rows = list(enumerate(["x" * (MAX_VALUE_CHARS + 1), *notes]))
    session = spark.newSession()
    path = str(tmp_path / "log")
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    written_df = csv_sink(
        create_df(session, "id int, note string", rows).coalesce(1), path
    )
    assert getattr(classify_files(session, path), kind)
    repartitioned_df = repartition_large_files(written_df, path)
    assert repartitioned_df.schema == written_df.schema
    assert (
        sorted(collect_rows(repartitioned_df))
        == collect_rows(written_df)
        == [(n, note or None) for n, note in rows]
    )


def test_reads_directory_with_mixed_file_types(splitting, tmp_path):
    notes_by_file = {
        "a": SINGLE_LINE_VALUES * 200,
        "b": MULTILINE_VALUES * 3,
        "c": MULTILINE_VALUES[:2],
    }
    for name, notes in notes_by_file.items():
        write_csv(tmp_path / f"{name}.csv", enumerate(notes))
    (tmp_path / "d.csv").write_text('id,note\n0,5" disk\n' + "1,x\n" * 3000)
    numbers = [str(n * n) for n in range(4000)]
    (tmp_path / "e.csv.gz").write_bytes(
        gzip.compress("\n0,".join(["id,note", *numbers]).encode())
    )
    expected = [
        *notes_by_file["a"],
        *notes_by_file["b"],
        *notes_by_file["c"],
        '5" disk',
        *"x" * 3000,
        *numbers,
    ]
    assert collect_rows(scan(splitting, tmp_path).orderBy("at").select("note")) == list(
        zip(expected)
    )


def test_partitioned_directory_preserves_partition_column(splitting, tmp_path):
    (tmp_path / "site=north").mkdir()
    write_csv(tmp_path / "site=north/log.csv", enumerate(MULTILINE_VALUES * 3))
    assert collect_rows(scan(splitting, tmp_path).select("site")) == [("north",)] * len(
        MULTILINE_VALUES * 3
    )


@pytest.mark.parametrize(
    ("header", "last", "complaint"),
    [
        (("note", "id"), (1, "2"), "another header"),
        (("id", "note"), (1, "2", "3"), "MALFORMED"),
    ],
)
def test_split_read_rejects_header_mismatch_and_malformed_rows(
    splitting, tmp_path, header, last, complaint
):
    write_csv(tmp_path / "a.csv", [(1, "x")])
    write_csv(tmp_path / "b.csv", [*enumerate(MULTILINE_VALUES * 3), last], header)
    with pytest.raises(Exception, match=f"{complaint}|does not conform"):
        scan(splitting, tmp_path).collect()
