"""Sequential pattern mining over sessions with a massive transfer volume."""

import math
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellsign.functions.numbers import safe_divide, sum_where
from tellsign.functions.predicates import is_transfer
from tellsign.functions.times import time_bucket, to_micros
from tellsign.insiders.detection import SIZE_COLUMN
from tellsign.operators.joins import lookup_join
from tellsign.operators.sequences import mine_frequent_patterns
from tellsign.operators.sessions import CELL, SESSION, cell_spans, chain_spans
from tellsign.operators.tables import filter_not_null
from tellsign.rules import WORK_SESSION_GAP, InsiderRules
from tellsign.sources.scratch import materialize

_EMPLOYEE_KEYS = ["employee_id"]


def mine_exfiltration_patterns(
    accesses: DataFrame,
    rules: InsiderRules = InsiderRules(),
    *,
    gap: timedelta = WORK_SESSION_GAP,
    min_sessions: int = 2,
    min_support: Fraction = Fraction(2, 100),
    max_steps: int = 4,
) -> DataFrame:
    """Find frequent sequences of two or more steps in massive sessions.

    A step is a system and an action, such as ``crm:Export``. A session is massive if its transfers
    total more than ``rules.massive_bytes``. ``massive_share`` is the fraction of sessions containing
    the pattern that are massive: values near 1 indicate exfiltration, and near 0 routine activity.

    Args:
        min_sessions: Minimum number of massive sessions that must contain a pattern.
        min_support: Minimum fraction of massive sessions that must contain it. Both minimums apply.
    """
    if max_steps < 2:
        raise ValueError("a pattern has at least two steps")
    timestamped = filter_not_null(accesses, *_EMPLOYEE_KEYS, "timestamp")
    transferred_bytes = sum_where(
        is_transfer(), F.col(SIZE_COLUMN).cast("decimal(19,0)")
    ).alias("moved")
    is_massive = (
        F.sum("moved").over(Window.partitionBy(*_EMPLOYEE_KEYS, SESSION))
        > rules.massive_bytes
    )
    buckets = chain_spans(
        cell_spans(timestamped, _EMPLOYEE_KEYS, gap, transferred_bytes),
        _EMPLOYEE_KEYS,
        gap,
    )
    buckets = materialize(
        buckets.select(
            *_EMPLOYEE_KEYS, CELL, SESSION, "started", is_massive.alias("marked")
        )
    )
    massive_session_count = buckets.filter(
        F.col("marked") & (F.col("started") == F.col(SESSION))
    ).count()

    steps = filter_not_null(timestamped, "system_accessed", "action").select(
        *_EMPLOYEE_KEYS,
        time_bucket("timestamp", gap).alias(CELL),
        F.concat_ws(":", "system_accessed", "action").alias("step"),
        to_micros("timestamp").alias("time"),
    )
    sessionized_steps = lookup_join(
        steps, buckets.drop("started"), [*_EMPLOYEE_KEYS, CELL]
    )
    events = materialize(sessionized_steps.drop(CELL).distinct())
    min_support_count = max(
        min_sessions, math.ceil(min_support * massive_session_count)
    )
    patterns = filter_not_null(
        mine_frequent_patterns(
            events, [*_EMPLOYEE_KEYS, SESSION], min_support_count, max_steps
        ),
        "step_2",
    )
    return patterns.withColumn(
        "massive_share", safe_divide("marked", F.col("marked") + F.col("other"))
    ).withColumnsRenamed({"marked": "massive_sessions", "other": "other_sessions"})
