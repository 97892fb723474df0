"""Helpers for Spark session setup, configuration, code serialization and concurrent actions."""

import re
import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Results do not depend on any of these options: the library works in any session.
STARTUP_OPTIONS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
COMPACT_TIMESTAMPS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    **COMPACT_TIMESTAMPS,
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session, respecting the master and SQL options passed to spark-submit."""
    builder = SparkSession.builder.appName("ridegain").config(
        map={**STARTUP_OPTIONS, **(options or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark, SQL_DEFAULTS)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys that are not already set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Apply config defaults for the duration of a `with` block."""
    applied_keys = apply_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the automatic broadcast join threshold in bytes; negative if disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
