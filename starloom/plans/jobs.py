"""Job discovery."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from starloom import plans

# These match the job signature, but only read input for other jobs.
_READERS = {
    "raw_registrations",
    "registrations_to_load",
    "staged_registrations",
    "stored_registrations",
    "staged_hosts",
    "staged_listings",
}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir) -> DataFrame`` jobs in ``starloom.plans``, keyed by name."""
    jobs = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        jobs.update(inspect.getmembers(importlib.import_module(module.name), _is_job))
    return dict(sorted(jobs.items()))


def _is_job(member: object) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__name__.startswith("_")
        or member.__name__ in _READERS
    ):
        return False
    signature = inspect.signature(member)
    required_params = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
