"""Find and replace text spans using only built-in Spark functions.

A span is a struct with ``start`` and ``end``: zero-based code point offsets, with ``end``
exclusive. Runtime is close to linear in the text length, regardless of the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellsign.operators.tables import record

SubstringFn = Callable[[Column, Column], Column]

_FIXED_WIDTH_ENCODING = "UTF-32"
_BYTES_PER_CHAR = 4
# Prepended so the decoder does not mistake a substring's leading U+FEFF for a byte order mark.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding re-evaluation per use or element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as spans with a ``value`` field.

    The pattern must not produce empty matches.
    """

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(
            matches,
            _prefix_scan(lengths, lambda current, previous: current + previous),
            lambda value, end: record(
                start=end - F.length(value), end=end, value=value
            ),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans)


def with_fast_substring(text: Column, body: Callable[[SubstringFn], Column]) -> Column:
    """Call ``body`` with a function that slices ``text`` by start and end offset.

    Spark's ``substring`` scans UTF-8 from the start on every call, so this slices a fixed-width
    copy instead.
    """

    def apply_body(encoded: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            chunk = F.substring(
                encoded, start * _BYTES_PER_CHAR + 1, (end - start) * _BYTES_PER_CHAR
            )
            return F.decode(
                F.concat(F.lit(_BYTE_ORDER_MARK), chunk), _FIXED_WIDTH_ENCODING
            )

        return body(substring)

    return let(F.encode(text, _FIXED_WIDTH_ENCODING), apply_body)


def rewrite(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace spans in the text. Spans may overlap; those covered by earlier spans are skipped.

    Args:
        spans: Array of spans whose first fields are ``start`` and ``end``.
        replacement: Builds the replacement text from a span and the number of its characters not
            covered by earlier spans.
    """

    def replace_spans(substring: SubstringFn, sorted_spans: Column) -> Column:
        def build_segment(span: Column, covered_end: Column) -> Column:
            start = F.greatest(span["start"], covered_end)
            replaced = F.when(
                span["end"] > covered_end, replacement(span, span["end"] - start)
            )
            suffix = substring(covered_end, F.length(text))
            return F.when(span.isNull(), suffix).otherwise(
                F.concat(substring(covered_end, start), replaced)
            )

        # One element longer than the spans, so the final segment is the text after all of them.
        covered_ends = _prefix_scan(F.array_prepend(sorted_spans["end"], 0), F.greatest)
        return F.array_join(F.zip_with(sorted_spans, covered_ends, build_segment), "")

    new_text = with_fast_substring(
        text,
        lambda substring: let(
            F.sort_array(spans), lambda s: replace_spans(substring, s)
        ),
    )
    return F.when(F.size(spans) > 0, new_text).otherwise(text)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative numbers with a Hillis-Steele scan."""

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_with_previous(value: Column, index: Column) -> Column:
            return combine(value, F.coalesce(F.get(acc, index - stride), F.lit(0)))

        return F.when(
            stride < F.size(acc), F.transform(acc, combine_with_previous)
        ).otherwise(acc)

    return F.aggregate(F.lit([2**power for power in range(31)]), values, scan_step)
