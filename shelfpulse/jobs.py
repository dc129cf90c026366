"""Job registry, built from the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from shelfpulse.ingest import queries as ingest
from shelfpulse.models import queries as models
from shelfpulse.plans import queries as plans
from shelfpulse.quality import queries as quality
from shelfpulse.reports import queries as reports
from shelfpulse.rollups import queries as rollups
from shelfpulse.social import queries as social
from shelfpulse.streaming import queries as streaming

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``modules``, keyed by name and excluding imports."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(
    plans, ingest, rollups, quality, reports, social, streaming, models
)
