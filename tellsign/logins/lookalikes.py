"""Detect failed logins under unknown user IDs that closely resemble real accounts.

The detection rules match IDs exactly, so attempts that vary the case, add a space or enumerate
adjacent numbers are never counted against the targeted account.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellsign.functions.logic import first_matching_label
from tellsign.functions.numbers import sum_where
from tellsign.functions.predicates import is_failure, is_success
from tellsign.operators.joins import lookup_join, with_membership_flag, with_size_stats
from tellsign.operators.similarity import edit_distance_join
from tellsign.operators.tables import filter_not_null
from tellsign.sources.scratch import materialize


def find_lookalike_targets(logins: DataFrame, max_edits: int = 1) -> DataFrame:
    """Match each ``tried_id`` that only ever failed to every real ``user_id`` within ``max_edits``.

    An account is real if it has a successful login. ``difference`` is ``case``, ``spacing`` or
    ``spelling``. ``foreign_failures`` counts the tried ID's failures that did not come from an IP
    with a successful login to that account. If it is zero, the owner probably made a typo.
    """
    user_ip_stats = materialize(
        filter_not_null(logins.filter(is_failure() | is_success()), "user_id")
        .groupBy("user_id", "ip_address")
        .agg(
            F.count_if(is_failure()).alias("failures"),
            F.bool_or(is_success()).alias("entered"),
        )
    )
    user_ids = materialize(
        user_ip_stats.groupBy("user_id").agg(F.bool_or("entered").alias("real"))
    )
    unknown_ids = user_ids.filter(~F.col("real")).select(
        F.col("user_id").alias("tried_id")
    )
    matches = materialize(
        edit_distance_join(
            unknown_ids, user_ids.filter("real").select("user_id"), max_edits
        )
    )

    attempts = lookup_join(
        user_ip_stats.withColumnRenamed("user_id", "tried_id"),
        matches,
        ["tried_id"],
        "inner",
    )
    targets = with_size_stats(matches.select("user_id").distinct())
    known_ips = with_size_stats(
        lookup_join(user_ip_stats.filter("entered"), targets, ["user_id"], "left_semi")
    )
    tried_id = F.col("tried_id")
    real_id = F.col("user_id")
    difference = first_matching_label(
        [
            ("case", F.lower(tried_id) == F.lower(real_id)),
            ("spacing", F.trim(tried_id) == F.trim(real_id)),
        ],
        "spelling",
    )
    return (
        with_membership_flag(
            attempts, known_ips, ["user_id", "ip_address"], "from_home"
        )
        .groupBy(tried_id, real_id, "edits", difference.alias("difference"))
        .agg(
            F.sum("failures").alias("failure_count"),
            F.count("ip_address").alias("ip_count"),
            sum_where(~F.col("from_home"), "failures").alias("foreign_failures"),
        )
    )
