"""GeoIP enrichment for logs whose own coordinates are missing or untrusted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellsign.functions.network import MAX_IPV4, ipv4_to_long
from tellsign.functions.numbers import is_finite
from tellsign.logins.detection import (
    is_successful_login,
    with_travel_metrics,
    with_previous_login,
)
from tellsign.operators.ranges import with_narrowest_range
from tellsign.operators.tables import filter_not_null
from tellsign.rules import LoginRules
from tellsign.sources.scratch import materialize

_LOCATION_COLUMNS = ("latitude", "longitude", "country", "city")
GEO_COLUMNS = ("ip_number", "block_id", *(f"geo_{name}" for name in _LOCATION_COLUMNS))


def geolocate_logins(logins: DataFrame, ip_blocks: DataFrame) -> DataFrame:
    """Add ``GEO_COLUMNS`` from the narrowest IP block that contains each login's address."""
    matched = with_narrowest_range(
        logins.withColumn("ip_number", ipv4_to_long("ip_address")),
        "ip_number",
        ip_blocks,
        bounds=("ip_from", "ip_to"),
        tiebreak="block_id",
        highest=MAX_IPV4,
        name="_block",
    )
    location_cols = [
        F.col("_block")[name].alias(f"geo_{name}") for name in _LOCATION_COLUMNS
    ]
    return matched.select(
        *logins.columns, "ip_number", "_block.block_id", *location_cols
    )


def match_report(geolocated: DataFrame) -> DataFrame:
    """Return one row counting all logins, unmatched logins, and those without a usable IP."""
    return geolocated.agg(
        F.count("*").alias("logins"),
        F.count_if(F.col("block_id").isNull()).alias("unmatched"),
        F.count_if(F.col("ip_number").isNull()).alias("unusable_addresses"),
    )


def impossible_travel_by_address(
    logins: DataFrame, ip_blocks: DataFrame, rules: LoginRules = LoginRules()
) -> DataFrame:
    """Detect impossible travel from GeoIP locations, skipping logins that cannot be geolocated."""
    login_cols = ["row_id", "user_id", "timestamp"]
    successes = filter_not_null(
        logins.filter(is_successful_login()), "timestamp", "ip_address"
    )
    enriched = geolocate_logins(successes, ip_blocks).select(
        *login_cols,
        F.col("geo_latitude").alias("latitude"),
        F.col("geo_longitude").alias("longitude"),
        F.col("geo_country").alias("to_country"),
    )
    geolocated = materialize(enriched).filter(
        is_finite("latitude") & is_finite("longitude")
    )
    travel_df = with_travel_metrics(
        with_previous_login(geolocated, from_country="to_country"), rules
    )
    return travel_df.filter("impossible").select(
        *login_cols,
        "prev_row_id",
        "from_country",
        "to_country",
        "distance_km",
        "travel_speed_kmh",
    )
