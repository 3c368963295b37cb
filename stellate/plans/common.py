"""Parameters and helpers shared by the jobs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed wall-clock instant the jobs use when no `now` is passed, so that reruns agree.
DEFAULT_NOW = "2025-06-01 12:00:00"


def ts_lit(value: str) -> Column:
    """A timestamp without time zone from ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.lit(value).cast("timestamp_ntz")


def run_concurrently(fn, names) -> dict:
    """``{name: fn(name)}`` with each call in its own thread (each submits its own Spark jobs)."""
    names = list(names)
    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        results = list(pool.map(fn, names))
    return dict(zip(names, results))
