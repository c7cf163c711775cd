"""Read a large CSV file in parallel, producing the same records as a single-task read.

A quote opens a quoted value only at the start of a field; elsewhere it is a literal, as in
``7" tablet``. A task cannot know whether its split starts inside a quoted value, so each line's end
state is computed for both possible start states. These transitions are composed across the lines of
a split, and then across the splits of a file, to resolve each split's actual start state.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tellsign.functions.logic import ColumnOrName, as_column
from tellsign.operators.joins import lookup_join
from tellsign.session import get_conf_bytes
from tellsign.sources import files
from tellsign.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Struct of a row's file, split and line. Sorting by it gives source file order.
POSITION_COL = "_place"

# Up to this many splits or bytes, reading a file in one task is faster than inspecting it first.
_MAX_WHOLE_FILE_SPLITS = 4
_WHOLE_FILE_BYTES = 8 << 20
_HEADER_BYTES = 1 << 16

# Matches complete fields followed by a quoted value still open at the end of the line. Text after a
# closing quote is literal up to the next comma. Nothing backtracks, so matching takes linear time.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)

# Column name -> start state. Each column holds whether a line or split ends inside a quoted value.
_STATE_TRANSITION = {"if_outside": False, "if_inside": True}


class UnclosedQuoteError(ValueError):
    """Raised when a quoted value is not closed within the maximum record length."""


class FilesByReadStrategy(NamedTuple):
    """CSV file paths grouped by read strategy. The strategy does not affect the resulting rows.

    Attributes:
        whole: Small or compressed files, each read by a single task.
        by_line: Files with one record per line.
        by_quotes: Files with multiline values or other lines that a line-based reader misparses.
    """

    whole: list[str]
    by_line: list[str]
    by_quotes: list[str]


def source_position() -> Column:
    """Build the ``POSITION_COL`` struct for the rows of a file scan."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
    ).alias(POSITION_COL)


def ends_inside_quotes(line: Column, *, starts_in_one: bool) -> Column:
    """Return whether the line ends inside a quoted value, given whether it starts inside one."""
    text = F.concat(F.lit('"'), line) if starts_in_one else line
    return F.when(line.contains('"'), text.rlike(_ENDS_IN_QUOTES_PATTERN)).otherwise(
        starts_in_one
    )


def classify_files(spark: SparkSession, path: str) -> FilesByReadStrategy:
    """Group files by read strategy, inspecting only those large enough to cause straggler tasks.

    Spark's multiline reader misses a bare LF after a header that ends in CRLF, so if the first file
    has such a header, small files are inspected too. A directory with partition subdirectories is
    always read entirely by the multiline reader.
    """
    listing_df = spark.read.format("binaryFile").load(path)
    file_sizes = dict(listing_df.select("path", "length").collect())
    bytes_per_core = sum(file_sizes.values()) / spark.sparkContext.defaultParallelism
    split_bytes = get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    size_threshold = min(
        max(2 * bytes_per_core, _WHOLE_FILE_BYTES), _MAX_WHOLE_FILE_SPLITS * split_bytes
    )
    if file_sizes and files.read_head(spark, min(file_sizes), _HEADER_BYTES).split(
        b"\n"
    )[0].endswith(b"\r"):
        size_threshold = 0
    large_files = [file for file, size in file_sizes.items() if size > size_threshold]
    if not large_files or listing_df.columns[-1] != "content":
        return FilesByReadStrategy([path], [], [])
    file_groups = FilesByReadStrategy(
        [file for file, size in file_sizes.items() if size <= size_threshold], [], []
    )
    for uri, is_splittable, needs_reassembly in _inspect_files(
        _read_lines(spark, large_files)
    ).collect():
        if is_splittable:
            (file_groups.by_quotes if needs_reassembly else file_groups.by_line).append(
                unquote(uri)
            )
        else:
            logger.warning(
                "one task reads all of %s: it is compressed or ends lines in CR", uri
            )
            file_groups.whole.append(unquote(uri))
    return file_groups


def reassemble_records(
    spark: SparkSession, paths: Sequence[str], max_chars: int
) -> DataFrame:
    """Return ``POSITION_COL``, the raw ``record`` and ``is_header`` for each non-empty record.

    As in Spark's reader, if a file's first line ends in CRLF, every CRLF is normalized to LF.

    Args:
        max_chars: Maximum length of a multiline record, enforced before any task assembles it.
    """
    lines_df = materialize(
        _add_candidate_states(
            _read_lines(spark, paths).select("value", f"{POSITION_COL}.*")
        )
    )
    line = F.col("value")
    begins_inside = F.col("begins_inside")
    resolved_df = lookup_join(
        lines_df, materialize(_resolve_split_start_states(lines_df)), ["file", "split"]
    ).select(
        "file",
        _line_position("line").alias("position"),
        F.coalesce(
            _line_position(_select_by_start_state("record_", begins_inside)),
            "continued",
        ).alias("start"),
        "header",
        F.when(F.col("crlf"), F.regexp_replace(line, r"\r\z", ""))
        .otherwise(line)
        .alias("value"),
        _select_by_start_state("", begins_inside).alias("goes_on"),
    )
    is_single_line = (F.col("position") == F.col("start")) & ~F.col("goes_on")
    multiline_groups = resolved_df.filter(~is_single_line).groupBy(
        "file", "start", "header"
    )
    record_sizes_df = multiline_groups.agg(F.sum(F.length(line) + 1).alias("chars"))
    if oversized_record := record_sizes_df.filter(F.col("chars") > max_chars).first():
        raise UnclosedQuoteError(
            f"{oversized_record.file} has a record of {oversized_record.chars} characters after byte "
            f"{oversized_record.start['split']}; a quote is probably left open"
        )
    sorted_lines = F.sort_array(F.collect_list(F.struct("position", "value")))
    reassembled_df = multiline_groups.agg(
        F.array_join(sorted_lines["value"], "\n").alias("value")
    )
    records_df = resolved_df.filter(is_single_line).unionByName(
        reassembled_df, allowMissingColumns=True
    )
    return records_df.filter(line != "").select(
        F.struct("file", "start.split", "start.line").alias(POSITION_COL),
        line.alias("record"),
        (F.col("start") == F.col("header")).alias("is_header"),
    )


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.text(list(paths), lineSep="\n").select(source_position(), "value")


def _inspect_files(lines_df: DataFrame) -> DataFrame:
    """Return, per file, whether it can be split by line and whether its records need reassembly.

    Unlike the multiline reader, Spark's line-based reader also treats any CR as a line terminator
    and skips whitespace-only lines.
    """
    line = F.col("value")
    position = F.col(POSITION_COL)
    first_cr_index = F.instr(line, "\r")
    has_embedded_cr = (first_cr_index > 0) & (first_cr_index < F.length(line))
    is_whitespace_only = (line != "\r") & line.rlike(r"\A[\x00-\x20]++\z")
    is_misparsed = (
        ends_inside_quotes(line, starts_in_one=False)
        | has_embedded_cr
        | is_whitespace_only
    )
    split_stats_df = lines_df.groupBy(
        f"{POSITION_COL}.file", f"{POSITION_COL}.split"
    ).agg(
        F.min_by(has_embedded_cr, position["line"]).alias("cr"),
        F.min_by(line.endswith("\r"), position["line"]).alias("crlf"),
        F.bool_or(line.endswith("\r")).alias("any_crlf"),
        F.bool_or(is_misparsed).alias("misread"),
    )
    uses_crlf = F.min_by("crlf", "split")
    return split_stats_df.groupBy("file").agg(
        ((F.max("split") > 0) | uses_crlf) & ~F.min_by("cr", "split"),
        F.bool_or("misread") | (F.bool_or("any_crlf") & ~uses_crlf),
    )


def _compose_transitions(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's state transition with the cumulative transition up to and including it.

    A transition preserves the state, flips it, or resets it to a constant. The cumulative state is
    therefore that of the most recent reset, inverted once for each flip since.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if_outside, if_inside = map(F.col, _STATE_TRANSITION)
    flip_parity = F.col("_flipped")
    last_reset = F.last(
        F.when(if_outside == if_inside, if_outside != flip_parity), True
    ).over(running_window)
    end_states = {
        name: F.coalesce(last_reset, F.lit(state)) != flip_parity
        for name, state in _STATE_TRANSITION.items()
    }
    flip_count = F.count_if(if_outside & ~if_inside).over(running_window)
    return (
        transitions_df.withColumn("_flipped", flip_count % 2 == 1)
        .withColumns(end_states)
        .drop("_flipped")
    )


def _add_candidate_states(lines_df: DataFrame) -> DataFrame:
    """Add each line's end state and its record's first line, for both possible split start states.

    The first line is null if the record started in an earlier split.
    """
    split_window = Window.partitionBy("file", "split").orderBy("line")
    running_window = split_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    transitions, record_starts = {}, {}
    for name, state in _STATE_TRANSITION.items():
        transitions[name] = ends_inside_quotes(F.col("value"), starts_in_one=state)
        is_record_start = ~F.lag(name, default=state).over(split_window)
        record_starts[f"record_{name}"] = F.when(is_record_start, F.col("line"))
    states_df = _compose_transitions(
        lines_df.withColumns(transitions), split_window
    ).withColumns(record_starts)
    return states_df.withColumns(
        {name: F.max(name).over(running_window) for name in record_starts}
    )


def _resolve_split_start_states(lines_df: DataFrame) -> DataFrame:
    """Return each split's start state, the record it may continue, and its file's header and CRLF flag."""
    line = F.col("value")
    splits_df = lines_df.groupBy("file", "split").agg(
        *[F.max_by(name, "line").alias(name) for name in _STATE_TRANSITION],
        *[
            F.max(f"record_{name}").alias(f"record_{name}")
            for name in _STATE_TRANSITION
        ],
        F.min(F.when(~line.isin("", "\r"), F.col("line"))).alias("first_text"),
        F.min_by(line.endswith("\r"), "line").alias("crlf"),
    )
    file_window = Window.partitionBy("file").orderBy("split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    last_record_start = _line_position(
        _select_by_start_state("record_", F.col("begins_inside"))
    )
    return (
        _compose_transitions(splits_df, file_window)
        .withColumn(
            "begins_inside", F.lag("if_outside", default=False).over(file_window)
        )
        .select(
            "file",
            "split",
            "begins_inside",
            F.max(last_record_start).over(preceding_window).alias("continued"),
            F.min(_line_position("first_text")).over(file_window).alias("header"),
            F.first("crlf").over(file_window).alias("crlf"),
        )
    )


def _select_by_start_state(prefix: str, begins_inside: Column) -> Column:
    """Select whichever of the two candidate columns matches the split's actual start state."""
    if_outside, if_inside = (F.col(prefix + name) for name in _STATE_TRANSITION)
    return F.when(begins_inside, if_inside).otherwise(if_outside)


def _line_position(line: ColumnOrName) -> Column:
    """Return the (split, line) position of a line in the row's split, or null if it is null."""
    line_number = as_column(line)
    return F.when(line_number.isNotNull(), F.struct("split", line_number.alias("line")))
