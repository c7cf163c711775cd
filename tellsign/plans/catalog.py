"""Registry of jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tellsign.plans import (
    analyses,
    customers,
    exports,
    incremental,
    ingest,
    insiders,
    learning,
    logins,
    steps,
    streams,
)

Job = Callable[..., DataFrame]

MODULES = (
    analyses,
    ingest,
    exports,
    logins,
    insiders,
    customers,
    incremental,
    streams,
    learning,
    steps,
)


def _is_job(function: Job) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


JOBS: dict[str, Job] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member) and not name.startswith("_") and _is_job(member)
}
