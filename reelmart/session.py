"""Spark session configuration and helpers for running independent jobs concurrently."""

import contextvars
import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

# These settings do not affect results. Adaptive query execution (AQE) splits skewed join partitions.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Below this row count, task startup overhead exceeds processing time.
LEAST_ROWS_PER_TASK = 50_000
# Approximate upper limit on the rows that a single task should hash or sort.
MOST_ROWS_PER_TASK = 500_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("reelmart").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def task_count(spark: SparkSession, rows: int | None = None) -> int:
    """Return the partition count to use where AQE must not choose it, reduced for inputs known to be small."""
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        max_partitions
        if rows is None
        else min(max_partitions, max(rows // LEAST_ROWS_PER_TASK, 2))
    )


def bounded_task_count(spark: SparkSession, rows: int) -> int:
    """Return a `task_count` for in-memory operations, scaled up with the input to bound the rows per task."""
    return max(task_count(spark, rows), math.ceil(rows / MOST_ROWS_PER_TASK))


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent jobs concurrently, so that one job's straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish before returning or raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = {
            key: pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(job)
            )
            for key, job in jobs.items()
        }
    return {key: future.result() for key, future in futures.items()}


def run_once(job: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize a shared dependency of `run_concurrently` jobs. The first caller runs it while the others block."""
    cached_job, lock = cache(job), Lock()

    def get_result() -> Result:
        with lock:
            return cached_job()

    return get_result
