"""Canonicalize URLs so that equivalent URLs compare equal."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellsign.llm.spans import let

# Query parameters that track the visitor and do not affect the content.
TRACKING_PARAMETER = r"(?i)^(utm_[a-z_]*|gclid|fbclid|msclkid)(=|$)"

_URL_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
_UNRESERVED = r"\A[A-Za-z0-9._~-]\z"
_DEFAULT_PORT = r"^(http://.*?)\.?(?::(?:80)?)?$|^(https://.*?)\.?(?::(?:443)?)?$"


def canonical_url(url: Column) -> Column:
    """Normalize a URL per RFC 3986, section 6, and clean its query. Return null for non-URLs.

    Lowercases the scheme and host. Removes credentials, default ports, dot segments, unnecessary
    percent-encoding, tracking parameters and the fragment, and sorts the remaining parameters.
    """

    def normalize(full_url: Column) -> Column:
        scheme, host, path, query = (
            F.regexp_extract(full_url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
        )
        origin = F.regexp_replace(
            F.lower(F.concat(scheme, host)), _DEFAULT_PORT, "$1$2"
        )
        return F.when(
            host != "",
            F.concat(origin, let(path, _normalize_path), _normalize_query(query)),
        )

    return let(_normalize_escapes(F.trim(url)), normalize)


def _normalize_escapes(url: Column) -> Column:
    def normalize_part(part: Column) -> Column:
        escape = F.substring(part, 1, 3)
        rest = F.substring(part, 4, F.length(part))
        decoded = F.unhex(F.substring(part, 2, 2)).cast("string")
        normalized_escape = F.when(decoded.rlike(_UNRESERVED), decoded).otherwise(
            F.upper(escape)
        )
        return F.when(
            part.rlike(r"^%\p{XDigit}{2}"), F.concat(normalized_escape, rest)
        ).otherwise(part)

    normalized_url = F.array_join(
        F.transform(F.split(url, "(?=%)"), normalize_part), ""
    )
    return F.when(url.contains("%"), normalized_url).otherwise(url)


def _normalize_path(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, "/[^/]*$", "")
        child = F.concat(acc, F.lit("/"), segment)
        return (
            F.when(segment == "..", parent).when(segment == ".", acc).otherwise(child)
        )

    padded_path = F.regexp_replace(path, r"(/\.\.?)$", "$1/")
    segments = F.split(F.substring(padded_path, 2, F.length(padded_path)), "/")
    needs_normalization = (path == "") | path.contains("/.")
    return F.when(
        needs_normalization, F.aggregate(segments, F.lit(""), resolve_segment)
    ).otherwise(path)


def _normalize_query(query: Column) -> Column:
    params = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER),
    )
    sorted_query = F.array_join(F.sort_array(params), "&")
    return let(
        sorted_query, lambda q: F.when(q == "", q).otherwise(F.concat(F.lit("?"), q))
    )
