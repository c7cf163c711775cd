"""Resolve "304 Not Modified" captures to the content of their original responses.

A revisit record has no payload. It refers to the latest earlier full response in the archive for
the same canonical URL. The as-of join runs without payloads, as a running maximum over each URL's
timeline, which is split into slices for hot URLs. Payloads are joined once, at the end. Validators
and headers are handled according to RFC 9111, section 4.3.4.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellsign.functions.logic import all_not_null, first_matching_label, holds
from tellsign.llm.rows import one_per
from tellsign.llm.spans import let
from tellsign.llm.urls import canonical_url
from tellsign.llm.warc import header
from tellsign.operators.joins import lookup_join
from tellsign.operators.ordered import with_running_max
from tellsign.operators.tables import apply_to_subset, record
from tellsign.sources.scratch import materialize

VALIDATED = "validated"
UNVERIFIED = "unverified"
MISMATCH = "mismatch"
ORPHAN = "orphan"

# The headers that a 304 response may update. None of them describes the stored payload's bytes.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

_NOT_MODIFIED = 304
_FULL_RESPONSE_STATUSES = (200, 203)


def resolve_revisits(
    records: DataFrame, *, permitted_headers: Sequence[str] = PERMITTED_HEADERS
) -> DataFrame:
    """Return one row per not-modified record in the output of :func:`~tellsign.llm.warc.read_warc`.

    Each row has ``record_id``, ``target_uri``, ``canonical_url`` and ``warc_date``, the
    ``original_id`` and ``original_date`` of the latest earlier full response, and an ``outcome``:

    - ``validated``: its ETag, or its Last-Modified if it has no ETag, matches the original.
    - ``unverified``: it has no validator, so the original is assumed to apply.
    - ``mismatch``: its validator differs, so the version it confirms is missing from the archive.
    - ``orphan``: there is no earlier response, or its URL or date is null or unparseable.

    The first two outcomes get the original's ``status``, ``payload`` and ``headers``, with the
    permitted headers updated; the others get nulls. A response with the same timestamp does not
    count as earlier, and one that is truncated or has a null payload does not count as full.
    Timestamp ties between responses go to the highest record id. Duplicate revisits are preserved,
    and duplicate responses do not fan out the join. Payloads of any size pass through unchanged,
    other columns are ignored, and empty input produces empty output. ``records`` is scanned twice,
    so persist it if it is expensive to compute.
    """
    status = F.col("status")
    is_full_response = holds(
        (F.col("warc_type") == "response")
        & status.isin(*_FULL_RESPONSE_STATUSES)
        & F.col("payload").isNotNull()
        & ~holds(F.col("truncated"))
    )
    is_revisit = F.col("warc_type").isin("revisit", "response") & (
        (status == _NOT_MODIFIED) | F.col("profile").endswith("/server-not-modified")
    )
    # Make it nullable to match the materialized copy. A cast would reshuffle the payloads.
    digest = F.nullif(F.xxhash64("target_uri", "payload"), F.lit(0))
    capture_key = record(
        date=F.col("warc_date"), id=F.col("record_id"), digest=digest
    ).alias("capture")
    url = F.coalesce(F.when(~is_full_response, F.col("refers_to_uri")), "target_uri")
    captures_df = records.filter(is_full_response | is_revisit).select(
        *["record_id", "target_uri", "warc_date", "headers"],
        canonical_url(url).alias("canonical_url"),
        F.when(is_full_response, F.struct(capture_key, "status", "headers")).alias(
            "response"
        ),
    )
    revisits_df = materialize(
        _classify_revisits(
            _with_original_responses(materialize(captures_df)), permitted_headers
        )
    )
    payloads_df = one_per(
        records.filter(is_full_response).select(capture_key, "payload"), "capture"
    )
    resolved_df = apply_to_subset(
        revisits_df,
        status.isNotNull(),
        lambda df: lookup_join(df, payloads_df, ["capture"]),
    )
    return resolved_df.drop("capture")


def _with_original_responses(captures_df: DataFrame) -> DataFrame:
    """Return the revisits, each with its latest earlier full response as ``original``."""
    response = F.col("response")
    revisits_first_order = ["warc_date", response.isNotNull(), "record_id"]

    def add_latest_response(df: DataFrame) -> DataFrame:
        return with_running_max(
            df, ["canonical_url"], revisits_first_order, "original", response
        )

    has_url_and_date = all_not_null("canonical_url", "warc_date")
    return apply_to_subset(captures_df, has_url_and_date, add_latest_response).filter(
        response.isNull()
    )


def _classify_revisits(
    revisits_df: DataFrame, permitted_headers: Sequence[str]
) -> DataFrame:
    revisit_headers = F.col("headers")
    stored_headers = F.col("original.headers")
    etag = header(revisit_headers, "ETag")
    stored_etag = header(stored_headers, "ETag")
    # A weak ETag also validates a strong ETag with the same value, but not vice versa.
    etag_matches = holds(
        (etag == stored_etag) | (etag == F.concat(F.lit("W/"), stored_etag))
    )
    last_modified = header(revisit_headers, "Last-Modified")
    last_modified_matches = holds(
        last_modified == header(stored_headers, "Last-Modified")
    )
    validator_matches = F.when(etag.isNotNull(), etag_matches).when(
        last_modified.isNotNull(), last_modified_matches
    )
    outcome = first_matching_label(
        [
            (ORPHAN, F.col("original").isNull()),
            (VALIDATED, validator_matches),
            (MISMATCH, ~validator_matches),
        ],
        UNVERIFIED,
    )
    is_resolved = F.col("outcome").isin(VALIDATED, UNVERIFIED)
    return revisits_df.withColumn("outcome", outcome).select(
        *[
            "record_id",
            "target_uri",
            "canonical_url",
            "warc_date",
            "outcome",
            "original.capture",
        ],
        F.col("original.capture.id").alias("original_id"),
        F.col("original.capture.date").alias("original_date"),
        F.when(is_resolved, F.col("original.status")).alias("status"),
        F.when(
            is_resolved, _merge(stored_headers, revisit_headers, permitted_headers)
        ).alias("headers"),
    )


def _merge(
    stored_headers: Column, revisit_headers: Column, permitted_headers: Sequence[str]
) -> Column:
    """Return the stored headers that are not overridden, followed by the permitted updates."""

    def apply_updates(updates: Column) -> Column:
        def is_retained(old: Column) -> Column:
            return ~F.exists(
                updates, lambda new: F.lower(new["name"]) == F.lower(old["name"])
            )

        return F.concat(
            F.filter(F.coalesce(stored_headers, F.array()), is_retained), updates
        )

    permitted_names = [name.lower() for name in permitted_headers]
    candidate_headers = F.coalesce(revisit_headers, F.array())
    return let(
        F.filter(
            candidate_headers,
            lambda entry: F.lower(entry["name"]).isin(permitted_names),
        ),
        apply_updates,
    )
