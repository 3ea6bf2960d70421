"""Catalogue of the ready-made jobs, by name.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame; the
command-line runner in :mod:`scourkit.__main__` looks jobs up here.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scourkit.plans import catalog, events, postings, shoppers, sightings, subtitles, vehicles
from scourkit.streaming import events as event_streams
from scourkit.streaming import postings as postings_streams
from scourkit.streaming import tables as table_streams

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (postings, sightings, subtitles, vehicles, shoppers, catalog, events, postings_streams, table_streams, event_streams)


def _is_job(fn: object, module: object) -> bool:
    if not inspect.isfunction(fn) or fn.__module__ != module.__name__ or fn.__name__.startswith("_"):
        return False
    params = list(inspect.signature(fn).parameters)
    return params[:2] == ["spark", "tables_dir"]


def all_jobs() -> dict[str, Job]:
    """Every public function of the plan and stream modules that takes
    ``(spark, tables_dir)``, by name."""
    jobs: dict[str, Job] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if _is_job(fn, module):
                jobs[name] = fn
    return dict(sorted(jobs.items()))
