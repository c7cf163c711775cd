"""Check that every job expressible in SQL matches the result of its reference query."""

import importlib.util

import pytest

from tellsign.plans.catalog import JOBS
from tests.support import (
    assert_tables_equal,
    get_physical_plan,
    run_sql,
    get_sample_data_dir,
)


def _get_reference_sql(job) -> str | None:
    module = f"{job.__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job.__name__.upper(), None)


JOBS_WITH_SQL = [name for name, job in JOBS.items() if _get_reference_sql(job)]
# Most single-step jobs share code with the analyses, so they need not run on every dataset.
CUSTOM_CODE_JOBS = [
    "brute_force_flags",
    "travel_flags",
    "exfiltration_flags",
    "slow_leak_flags",
]
END_TO_END_JOBS = CUSTOM_CODE_JOBS + [
    name for name, job in JOBS.items() if not job.__module__.endswith("steps")
]


def _validate_and_count_rows(spark, job_name: str, data_dir: str) -> int:
    result = JOBS[job_name](spark, data_dir)
    if job_name not in JOBS_WITH_SQL:
        return result.count()
    expected = run_sql(data_dir, _get_reference_sql(JOBS[job_name]))
    assert_tables_equal(result, expected)
    for slow_operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert slow_operator not in get_physical_plan(result)
    return expected.num_rows


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_data(spark, side_by_side, name):
    assert side_by_side(
        lambda job: _validate_and_count_rows(spark, job, get_sample_data_dir("sf0.01")),
        name,
    )


@pytest.mark.parametrize(
    "name", [name for name in END_TO_END_JOBS if name in JOBS_WITH_SQL]
)
def test_matches_sql_on_adversarial_data_with_skew_handling(
    large_spark, hostile_dir, side_by_side, name
):
    assert side_by_side(
        lambda job: _validate_and_count_rows(large_spark, job, hostile_dir), name
    )


@pytest.mark.parametrize("name", END_TO_END_JOBS)
def test_handles_empty_tables(spark, empty_dir, side_by_side, name):
    row_count = side_by_side(
        lambda job: _validate_and_count_rows(spark, job, empty_dir), name
    )
    assert name in JOBS_WITH_SQL or row_count == 0
