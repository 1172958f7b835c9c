"""Spark session helpers. The library works with any session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Write timestamps with statistics so that predicate pushdown can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # AQE re-renders the plan as text at every step, and the contract validation plan is very long.
    "spark.sql.ui.explainMode": "simple",
    # Loads and micro-batches repeat the same plans. Compiled code is reused only if it is still in
    # the cache, and only by sessions that share a class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Opening files dominates small batches that span many dates, so spread it across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def create_session_builder(app_name: str = "triplake") -> SparkSession.Builder:
    """Return a builder with the recommended config. Set master and sizing via `spark-submit`."""
    return SparkSession.builder.appName(app_name).config(map=DEFAULT_SPARK_CONF)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local or local-cluster mode."""
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, a proxy for the expected workload size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent writes concurrently so that executors are not idle while one commits.

    Waits for all steps to finish, then returns their results or raises the first error in order.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def unless_configured(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that the user has not already configured."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
