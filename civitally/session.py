"""Helpers for building a Spark session and running independent jobs on it concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A daily run or micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every Column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Omit ``master`` to use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("civitally")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently so straggler tasks do not leave the cluster idle.

    Results are returned in the order of ``jobs``. A failure is raised only after all jobs finish.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        thread_targets = map(inheritable_thread_target(spark), jobs)
        futures = [pool.submit(copy_context().run, job) for job in thread_targets]
    return [future.result() for future in futures]
