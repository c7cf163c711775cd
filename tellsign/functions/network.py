"""IP address parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellsign.functions.logic import ColumnOrName, as_column

MAX_IPV4 = 2**32 - 1

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4_PATTERN = rf"\A{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z"


def ipv4_to_long(address: ColumnOrName) -> Column:
    """Convert a dotted IPv4 address to a long; null for anything else, such as padded or IPv6 text."""
    ip_long = F.lit(0)
    for position in range(1, 5):
        octet = F.substring_index(F.substring_index(address, ".", position), ".", -1)
        ip_long = ip_long * 256 + octet.try_cast("bigint")
    return F.when(as_column(address).rlike(_IPV4_PATTERN), ip_long)
