"""Spark session setup and concurrent submission of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A nightly run exceeds the default codegen cache size of 100 classes, which would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "5000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for warehouse jobs. Resource sizing is left to `settings` or spark-submit."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` for each item concurrently, so that small jobs don't leave the cluster idle.

    All jobs run to completion even if one fails; the first exception in input order is then raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables concurrently using `map_concurrently`."""
    return map_concurrently(spark, lambda job: job(), jobs)
