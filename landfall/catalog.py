"""Registry of batch and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from landfall.models import (
    allocation,
    demand,
    destination,
    forecast,
    segments,
    stay_length,
)
from landfall.plans import (
    airport_history,
    dimensions,
    facts,
    loading,
    monthly_update,
    refresh,
    replay,
    star_schema,
)
from landfall.quality import arrival_audits, place_audits
from landfall.reports import (
    admissions,
    airports,
    estimates,
    origins,
    ports,
    states,
    stays,
    travellers,
)
from landfall.streaming.admissions import (
    AdmissionSessions,
    DeduplicateEntries,
    QuickReentries,
)
from landfall.streaming.counts import FactCounts, PortWeeklyWindows, QualityMonitor
from landfall.streaming.dimension import ArrivalsDimension
from landfall.streaming.job import StreamJob

_BATCH_MODULES = (
    *(
        star_schema,
        dimensions,
        facts,
        loading,
        refresh,
        monthly_update,
        replay,
        airport_history,
    ),
    *(arrival_audits, place_audits),
    *(travellers, origins, ports, states, stays, admissions, airports, estimates),
    *(allocation, demand, destination, forecast, segments, stay_length),
)

_STREAM_JOBS = (
    ArrivalsDimension,
    FactCounts,
    PortWeeklyWindows,
    QualityMonitor,
    DeduplicateEntries,
    AdmissionSessions,
    QuickReentries,
)


def batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules whose first parameter is ``spark``."""
    return {
        name: function
        for module in _BATCH_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def stream_jobs() -> dict[str, type[StreamJob]]:
    return {job.name: job for job in _STREAM_JOBS}
