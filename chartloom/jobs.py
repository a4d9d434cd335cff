"""Registry of jobs by name, used by the CLI and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from chartloom import streaming
from chartloom.plans import (
    archive,
    billing,
    clinical,
    deliveries,
    models,
    population,
    quality,
    records,
)

JOB_MODULES = (
    records,
    archive,
    deliveries,
    quality,
    clinical,
    billing,
    population,
    models,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
