"""Read and write web archives in the WARC format (ISO 28500) as DataFrames of records.

The columns are ``warc_type``, ``record_id``, ``target_uri``, ``warc_date``, ``profile`` and
``refers_to_uri`` from the WARC record header; the HTTP ``status``, ``headers`` (an array of
``name`` and ``value``) and ``payload``; and ``truncated``.
"""

import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tellsign.llm.workers import CHUNK_BYTES, map_bytes, prepare_workers
from tellsign.operators.joins import SkewAwareJoiner
from tellsign.sources.scratch import materialize

# The ``warc_type`` of the sentinel row that marks the unreadable remainder of a file.
TRUNCATED_ARCHIVE = "cut-archive"

# Maps each column to its WARC header field.
_FIELDS = {
    "warc_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "warc_date": "WARC-Date",
    "profile": "WARC-Profile",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
}
_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
# Hadoop can miss a delimiter with a repeating prefix when it spans two buffers, so the delimiter
# includes only the last byte of the blank line before a record.
_TRAILER, _BORDER = b"\r\n\r", b"\nWARC/1."
_RECORD_BATCH_SIZE = 1000
_MAX_LENGTH_DIGITS = 18
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/\S+ +(\d{3})")
_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")
_HEADER_PATTERN = re.compile(r"\n([^:\n]*):[ \t]*([^\n]*[^ \t\r\n])?")
_LINE_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_RECORD_START_SCHEMA = pa.schema({"place": pa.int64(), "owner": pa.int64()})
_FRAGMENT_METADATA_TYPE = pa.struct(
    dict.fromkeys(("size", "text", "end"), pa.int64()) | {"closed": pa.bool_()}
)
_PARSED_SCHEMA = pa.schema(
    dict.fromkeys(_FIELDS, pa.string())
    | {
        "status": pa.int32(),
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload": pa.binary(),
        "truncated": pa.bool_(),
    }
)


class _FragmentMetadata(NamedTuple):
    """Metadata needed to group adjacent fragments into records.

    Attributes:
        text: Fragment size in bytes, excluding trailing line endings.
        end: End offset of the record according to its declared length, if any.
        closed: Whether the fragment ends in a blank line.
    """

    size: int
    text: int
    end: int | None
    closed: bool


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    max_nested_bytes: int = 256 << 20,
    salvage: bool = True,
) -> DataFrame:
    """Read records from uncompressed or gzipped archives. Files are streamed, never fully loaded.

    Spark splits the files at every apparent record start, and fragments that fall within a record's
    declared length are reassembled. A length is valid only if the record actually ends there.
    Otherwise the record is marked ``truncated`` and keeps all its available data, and the next
    record starts after the next blank line. Missing or malformed fields are null. Unlike gzipped
    files, uncompressed files may be split across tasks, so their fragments are materialized in the
    scratch directory for reassembly.

    Args:
        max_nested_bytes: Maximum lookahead when validating a length. Only records that contain
            nested records need lookahead, and those over the limit are treated as having an
            invalid length.
        salvage: If true, keep the complete records read so far from a truncated or corrupt gzipped
            file, followed by a ``TRUNCATED_ARCHIVE`` row with the file's URI. If false, the job
            fails.
    """
    prepare_workers()

    def read_fragments(*, gzipped: bool) -> DataFrame:
        reader = spark.read.option("ignoreCorruptFiles", gzipped and salvage)
        text_df = reader.text(path, lineSep=_BORDER.decode())
        return text_df.where(F.col("_metadata.file_name").endswith(".gz") == gzipped)

    file_path = F.col("_metadata.file_path")
    value = F.col("value").cast("binary")
    gzipped_df = read_fragments(gzipped=True).select(file_path, value)
    records = _parse_fragments(gzipped_df, max_nested_bytes, whole_files=True)
    if not all(name.endswith(".gz") for name in gzipped_df.inputFiles()):
        split_offset = F.col("_metadata.file_block_start").alias("split")
        fragment_id = F.monotonically_increasing_id().alias("place")
        uncompressed_df = read_fragments(gzipped=False)
        uncompressed_df = uncompressed_df.select(
            F.xxhash64(file_path).alias("file"), split_offset, fragment_id, value
        )
        records = records.union(
            _parse_across_splits(materialize(uncompressed_df), max_nested_bytes)
        )
    # WARC 1.0 wraps URIs in angle brackets.
    uri_columns = {
        name: F.btrim(name, F.lit("<>")) for name in ("target_uri", "refers_to_uri")
    }
    return records.withColumns(
        uri_columns | {"warc_date": F.col("warc_date").try_cast("timestamp")}
    )


def write_warc(
    records: DataFrame, output_dir: str, *, compression: str = "gzip"
) -> None:
    """Write records to a new directory, one archive per partition, with file-level compression."""

    def format_header(name: Column, value: Column) -> Column:
        line = F.concat(name, F.lit(": "), value)
        return F.concat(
            F.replace(F.replace(line, F.lit("\r")), F.lit("\n"), F.lit(" ")), crlf
        )

    crlf = F.lit(_LINE_END)
    status = F.col("status").cast("string")
    http_lines = F.concat_ws(
        "", F.transform("headers", lambda h: format_header(h["name"], h["value"]))
    )
    http_header = F.concat(
        F.lit("HTTP/1.1 "), status, F.lit(" "), crlf, http_lines, crlf
    ).cast("binary")
    block = F.concat(
        *[F.coalesce(part, F.lit(b"")) for part in (http_header, "payload")]
    )
    utc_date_json = F.to_json(
        F.array("warc_date"), {"timeZone": "UTC", "timestampFormat": _DATE_FORMAT}
    )
    warc_fields = {field: F.col(name) for name, field in _FIELDS.items()} | {
        "WARC-Date": F.split_part(utc_date_json, F.lit('"'), F.lit(2)),
        "WARC-Truncated": F.when(F.col("truncated"), "unspecified"),
        "Content-Type": F.when(
            status.isNotNull(), "application/http; msgtype=response"
        ),
        "Content-Length": F.octet_length("block").cast("string"),
    }
    warc_lines = [
        format_header(F.lit(field), value) for field, value in warc_fields.items()
    ]
    warc_header = F.concat_ws("", F.lit("WARC/1.1"), crlf, *warc_lines, crlf).cast(
        "binary"
    )
    serialized_df = records.withColumn("block", block).select(
        F.concat(warc_header, "block").cast("string")
    )
    writer = serialized_df.write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(output_dir, compression=compression, lineSep=_BLANK_LINE.decode())


def header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching ``name`` (case-insensitive), or null."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name.lower()), 0)[
        "value"
    ]


def _parse_headers(block: bytes) -> list[tuple[str, str]]:
    """Parse the lines after the first into ``(name, value)`` pairs, unfolding continuation lines."""
    text = block.decode(errors="replace")
    return _HEADER_PATTERN.findall(
        _LINE_FOLD_PATTERN.sub(" ", text) if "\n " in text or "\n\t" in text else text
    )


def _parse_http_response(
    block: bytes,
) -> tuple[int | None, list[tuple[str, str]], bytes]:
    """Return the status, headers and payload. A block that is not an HTTP response is all payload."""
    if not (status_match := _STATUS_LINE_PATTERN.match(block)):
        return None, [], block
    payload_start = (
        end_match.end()
        if (end_match := _HEADER_END_PATTERN.search(block))
        else len(block)
    )
    return (
        int(status_match[1]),
        _parse_headers(block[:payload_start]),
        block[payload_start:],
    )


def _parse_across_splits(fragments: DataFrame, reach: int) -> DataFrame:
    """Parse records that may span input splits, using declared lengths to find their boundaries.

    Only multi-fragment records are repartitioned for reassembly.
    """
    metadata = map_bytes(
        _fragment_metadata_array,
        F.col("value"),
        "size long, text long, end long, closed boolean",
    )
    metadata_df = fragments.select("file", "split", "place", metadata.alias("outline"))
    sorted_df = metadata_df.repartition("file").sortWithinPartitions(
        "file", "split", "place"
    )
    record_starts = materialize(
        sorted_df.select("file", "place", "outline.*").mapInArrow(
            partial(_find_record_starts, reach), from_arrow_schema(_RECORD_START_SCHEMA)
        )
    )
    joiner = SkewAwareJoiner(fragments, ["place"])
    single_fragment_df = joiner.join(record_starts, "left_anti").select(
        "place", "value"
    )
    multi_fragment_df = joiner.join(record_starts, "inner").repartition("owner")
    grouped_df = multi_fragment_df.sortWithinPartitions(
        "owner", "split", "place"
    ).select("owner", "value")
    return _parse_fragments(single_fragment_df, reach).union(
        _parse_fragments(grouped_df, reach)
    )


def _fragment_metadata_array(fragments: pa.Array) -> pa.Array:
    return pa.array(
        [
            _fragment_metadata(data, _parse_record_header(data)[2])
            for data in fragments.to_pylist()
        ],
        _FRAGMENT_METADATA_TYPE,
    )


def _find_record_starts(
    reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each fragment id in a multi-fragment record to the id of the record's first fragment."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    id_pairs = (
        (fragment_id, fragment_ids[0])
        for _, file_rows in groupby(rows, itemgetter(0))
        for fragment_ids, _ in _group_fragments(
            ((row[1], _FragmentMetadata(*row[2:])) for row in file_rows), reach
        )
        if len(fragment_ids) > 1
        for fragment_id in fragment_ids
    )
    while chunk := list(islice(id_pairs, _RECORD_BATCH_SIZE)):
        yield pa.record_batch(list(zip(*chunk)), _RECORD_START_SCHEMA)


def _group_fragments(
    fragments: Iterator[tuple[object, _FragmentMetadata]], reach: int
) -> Iterator[tuple[list, bool]]:
    """Yield the fragments of each record in one file and whether its declared length is valid."""
    pushback = deque()

    def next_fragment() -> tuple[object, _FragmentMetadata] | None:
        return pushback.popleft() if pushback else next(fragments, None)

    while last := next_fragment():
        parts, size, end = [last], last[1].size, last[1].end
        while end is not None and size < end <= reach and (fragment := next_fragment()):
            parts.append(last := fragment)
            size += len(_BORDER) + last[1].size
        if not (
            has_valid_length := end is not None
            and size - last[1].size + last[1].text <= end <= size
        ):
            pushback.extendleft(reversed(parts[1:]))
            parts, size = parts[:1], parts[0][1].size
            while (
                not parts[-1][1].closed
                and size < reach
                and (fragment := next_fragment())
            ):
                parts.append(fragment)
                size += len(_BORDER) + fragment[1].size
        yield [part for part, _ in parts], has_valid_length


def _parse_fragments(
    fragments: DataFrame, reach: int, *, whole_files: bool = False
) -> DataFrame:
    """Parse ``(key, fragment)`` rows into records. Only adjacent rows with equal keys are merged."""
    return fragments.mapInArrow(
        partial(_parse_batches, reach, whole_files), from_arrow_schema(_PARSED_SCHEMA)
    )


def _parse_batches(
    reach: int, whole_files: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    columns = (
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        for batch in batches
    )
    fragments = (
        pair for keys, values in columns for pair in zip(keys.tolist(), values)
    )
    field_names = [field.lower() for field in _FIELDS.values()]
    rows, buffered_bytes = [], 0
    for fields, block, has_valid_length in _iter_records(fragments, reach, whole_files):
        truncated = not has_valid_length or "warc-truncated" in fields
        rows.append(
            (*map(fields.get, field_names), *_parse_http_response(block), truncated)
        )
        buffered_bytes += len(block)
        if buffered_bytes >= CHUNK_BYTES or len(rows) >= _RECORD_BATCH_SIZE:
            yield pa.record_batch(list(zip(*rows)), _PARSED_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), _PARSED_SCHEMA)


def _iter_records(
    fragments: Iterable[tuple[object, bytes]], reach: int, whole_files: bool
) -> Iterator[tuple[dict, bytes, bool]]:
    """Yield each record's header fields, content block and whether its declared length is valid."""
    for key, group in groupby(fragments, itemgetter(0)):
        parsed = ((data, *_parse_record_header(data)) for _, data in group)
        for parts, has_valid_length in _group_fragments(
            ((item, _fragment_metadata(item[0], item[-1])) for item in parsed), reach
        ):
            data, fields, start, end = parts[0]
            if len(parts) > 1:
                fields, start, end = _parse_record_header(
                    data := _BORDER.join(part[0] for part in parts)
                )
            if not has_valid_length:
                end = len(
                    data.removesuffix(
                        _TRAILER if data.endswith(_TRAILER) else _BLANK_LINE
                    )
                )
            yield fields, data[start:end], has_valid_length
        # A delimiter consumed the blank line's last byte, so another record should have followed.
        if whole_files and data.endswith(_TRAILER):
            yield {"warc-type": TRUNCATED_ARCHIVE, "warc-target-uri": key}, b"", False


def _parse_record_header(data: bytes) -> tuple[dict, int, int | None]:
    """Return a record's header fields, block start offset and, if a length is declared, end offset."""
    header_end = data.find(_BLANK_LINE)
    header_bytes = data[:header_end] if header_end >= 0 else data.removesuffix(_TRAILER)
    fields = {name.lower(): value for name, value in _parse_headers(header_bytes)}
    start = len(header_bytes) + len(_BLANK_LINE)
    content_length = fields.get("content-length", "")
    if not content_length.isdecimal() or len(content_length) > _MAX_LENGTH_DIGITS:
        return fields, start, None
    return (
        fields,
        start,
        start + length if (length := int(content_length)) else len(header_bytes),
    )


def _fragment_metadata(data: bytes, end: int | None) -> _FragmentMetadata:
    return _FragmentMetadata(
        len(data), len(data.rstrip(b"\r\n")), end, data.endswith(_TRAILER)
    )
