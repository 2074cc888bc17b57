"""Runnable jobs of ``(spark, location)``; ``jobs()`` lists them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable


def jobs() -> dict[str, Callable]:
    """Every public job in the plan modules, by function name."""
    from shelfwise.plans import ingest, models, report_set, reports, streams

    found: dict[str, Callable] = {}
    for module in (reports, report_set, ingest, models, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "location"]:
                found[name] = fn
    return found
