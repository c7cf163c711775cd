"""Record and validate the rule limits used to produce an output, stored alongside it."""

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession

from tellsign.sources import files

LIMITS_FILE = "_limits.json"


class OtherLimitsError(ValueError):
    """Raised when appending to an output would mix labels computed with different limits."""


def record_or_validate_limits(
    spark: SparkSession, output_dir: str, limits: Mapping[str, float], *, in_use: bool
) -> None:
    """Record the limits in a directory or, if it is in use, check they match the stored limits."""
    if not in_use:
        files.write_marker(
            spark, f"{output_dir}/{LIMITS_FILE}", json.dumps(limits, indent=2)
        )
    elif (stored_limits := read_limits(spark, output_dir)) != limits:
        mismatches = {
            name: value
            for name, value in stored_limits.items()
            if limits.get(name) != value
        }
        raise OtherLimitsError(
            f"{output_dir} was made under other limits: {mismatches}"
        )


def read_limits(spark: SparkSession, output_dir: str) -> dict[str, float]:
    """Return the limits recorded in an output directory."""
    if (limits_json := files.read_marker(spark, f"{output_dir}/{LIMITS_FILE}")) is None:
        raise OtherLimitsError(
            f"{output_dir} does not say under which limits it was made"
        )
    return json.loads(limits_json)
