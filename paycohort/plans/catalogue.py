"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from paycohort.plans import (
    assistant,
    corrections,
    estimates,
    exploration,
    ingestion,
    modeling,
    preparation,
    quality,
    retention,
    scoring,
    streams,
)

JOB_MODULES = (
    ingestion,
    preparation,
    quality,
    exploration,
    retention,
    estimates,
    modeling,
    scoring,
    assistant,
    corrections,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `modules` whose first parameters are `spark` and `data_dir`, by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
