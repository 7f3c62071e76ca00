"""Spark session configuration and concurrent execution of independent actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def session_builder(app_name: str = "recallgap") -> SparkSession.Builder:
    """Return a builder with the library's config. Set master and resources via `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Split skewed join partitions even when an aggregation follows the join.
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        # Sketches are small, so keep more groups in memory before the sort-based fallback.
        .config("spark.sql.objectHashAggregate.sortBased.fallbackThreshold", "4096")
        # Clean up unreferenced checkpoints, which would otherwise accumulate in streaming jobs.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # A single job or micro-batch compiles more classes than the default codegen cache holds.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        # Recording a Python call site costs several JVM calls per column expression.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions as concurrent Spark jobs and return their results in order.

    Waits for all actions to finish, so no writes are in flight when an exception is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
