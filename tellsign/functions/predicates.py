"""Business rules as predicates. Rule checks return false, never null, when data is missing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellsign.functions.logic import ColumnOrName, as_column, holds
from tellsign.rules import (
    FAILED,
    SUCCESS,
    TRANSFER_ACTIONS,
    InsiderRules,
    LoginRules,
    SegmentRules,
)


def is_failure() -> Column:
    """Return a row filter for failed logins that supports predicate pushdown."""
    return F.col("login_status") == FAILED


def is_success() -> Column:
    """Return a row filter for successful logins that supports predicate pushdown."""
    return F.col("login_status") == SUCCESS


def is_transfer(
    action: ColumnOrName = "action", transfer_actions: Sequence[str] = TRANSFER_ACTIONS
) -> Column:
    """Return a row filter for outbound data transfers that supports predicate pushdown."""
    return as_column(action).isin(*transfer_actions)


def is_impossible_speed(
    speed: ColumnOrName, rules: LoginRules = LoginRules()
) -> Column:
    """Check whether a speed exceeds the impossible-travel threshold. Null and NaN give false."""
    return holds(F.nanvl(speed, F.lit(None)) > rules.max_kmh)


def is_out_of_hours(
    hour: ColumnOrName, start: ColumnOrName, end: ColumnOrName
) -> Column:
    """Check whether an hour is before the shift start, or at or after the shift end.

    Every hour of an overnight shift counts as out of hours; see :func:`is_off_shift`.
    """
    return holds(
        (as_column(hour) < as_column(start)) | (as_column(hour) >= as_column(end))
    )


def is_off_shift(hour: ColumnOrName, start: ColumnOrName, end: ColumnOrName) -> Column:
    """Check whether an hour is outside a shift, which may span midnight. Null bounds give false."""
    hour, start, end = map(as_column, (hour, start, end))
    is_early, is_late = hour < start, hour >= end
    return holds(
        F.when(start > end, is_early & is_late).when(start <= end, is_early | is_late)
    )


def is_massive_transfer(
    action: ColumnOrName, size_bytes: ColumnOrName, rules: InsiderRules = InsiderRules()
) -> Column:
    """Check whether an action is a transfer that exceeds the out-of-hours size limit."""
    return holds(is_transfer(action) & (as_column(size_bytes) > rules.massive_bytes))


def is_volume_outlier(
    z_score: ColumnOrName,
    size_bytes: ColumnOrName,
    rules: InsiderRules = InsiderRules(),
) -> Column:
    """Check whether a transfer exceeds both the z-score threshold and the minimum size."""
    return holds(
        (as_column(z_score) > rules.max_z) & (as_column(size_bytes) > rules.min_bytes)
    )


def is_champion(
    value: ColumnOrName,
    cutoff: ColumnOrName,
    recency: ColumnOrName,
    rules: SegmentRules = SegmentRules(),
) -> Column:
    """Check whether an account is a top spender with recent activity."""
    return holds(
        (as_column(value) > as_column(cutoff))
        & (as_column(recency) <= rules.recent_days)
    )


def is_at_risk_vip(
    value: ColumnOrName,
    cutoff: ColumnOrName,
    recency: ColumnOrName,
    rules: SegmentRules = SegmentRules(),
) -> Column:
    """Check whether an account is a top spender that is inactive but has not yet churned."""
    is_at_risk = (as_column(recency) > rules.risk_days) & (
        as_column(recency) <= rules.churn_days
    )
    return holds((as_column(value) > as_column(cutoff)) & is_at_risk)


def is_churned(recency: ColumnOrName, rules: SegmentRules = SegmentRules()) -> Column:
    """Check whether an account has been inactive for longer than the churn threshold."""
    return holds(as_column(recency) > rules.churn_days)


def is_new_active(
    age_days: ColumnOrName, recency: ColumnOrName, rules: SegmentRules = SegmentRules()
) -> Column:
    """Check whether an account is both new and recently active."""
    return holds(
        (as_column(age_days) < rules.new_days)
        & (as_column(recency) <= rules.recent_days)
    )
