"""Regex-based PII detection for email addresses, IPv4 addresses, card numbers and phone numbers.

Each identifier type is matched independently, leftmost match first. A match that fails validation
is dropped without retrying shorter matches inside it.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellsign.functions.logic import holds
from tellsign.llm.spans import find_matches
from tellsign.operators.tables import record


class IdentifierType(NamedTuple):
    """Detection rules for one type of identifier.

    Attributes:
        clue: A cheap prefilter regex. Text that does not match it cannot match ``pattern``.
        identity: Normalizes different formats of the same identifier to a canonical value.
    """

    pattern: str
    clue: str
    check: Callable[[Column], Column]
    identity: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."), lambda octet: holds(octet.try_cast("int") <= 255)
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return F.length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not affect the matches. They keep matching linear
# and prevent regex stack overflows on very long runs of letters or digits.
IDENTIFIER_TYPES = {
    "email": IdentifierType(
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        F.isnotnull,
        F.lower,
    ),
    "ip": IdentifierType(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"\.[0-9]", _is_ipv4_address, F.lower
    ),
    "card": IdentifierType(
        r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_card, _extract_digits
    ),
    "phone": IdentifierType(
        r"\+[0-9][\x20().0-9-]+[0-9]", r"\+", _is_phone, _extract_digits
    ),
}


def find_identifiers(text: Column) -> Column:
    """Return the identifier spans in non-null text, each with its ``kind`` and ``entity``.

    Spans are ordered by type, as listed in ``IDENTIFIER_TYPES``, then by start offset.
    """
    return F.concat(
        *[
            _find_identifiers_of_type(text, name, spec)
            for name, spec in IDENTIFIER_TYPES.items()
        ]
    )


def _find_identifiers_of_type(text: Column, name: str, spec: IdentifierType) -> Column:
    def to_span(match: Column) -> Column:
        entity = F.concat(F.lit(f"{name}:"), spec.identity(match["value"]))
        return record(start=match["start"], end=match["end"], kind=name, entity=entity)

    valid_matches = F.filter(
        find_matches(text, spec.pattern), lambda match: spec.check(match["value"])
    )
    return F.when(text.rlike(spec.clue), F.transform(valid_matches, to_span)).otherwise(
        F.array()
    )
