"""SparkSession setup and the Spark configuration that the jobs rely on."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# The report joins several inputs on the same member id key. By default, adaptive query execution
# (AQE) does not split a skewed partition when the next join could reuse the partitioning.
SKEW_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

_ROWS_PER_PARTITION = 150_000


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the jobs' SparkSession. Master and cluster sizing default to ``spark-submit``'s."""
    builder = SparkSession.builder.appName("duewatch").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # The daily report alone generates more classes than the default cache size of 100.
            "spark.sql.codegen.cache.maxEntries": "2000",
            **SKEW_SETTINGS,
            **(overrides or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark, local_defaults(spark))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return config for one shuffle partition per core in local mode. Cluster tuning is left to the user."""
    num_cores = str(spark.sparkContext.defaultParallelism)
    return {"spark.sql.shuffle.partitions": num_cores} if is_local(spark) else {}


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply the config defaults that are not already set, and return the applied keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply config defaults like ``apply_defaults``, and unset them on exit."""
    applied_keys = apply_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete a query's shuffle files when it ends, instead of at a later garbage collection.

    A job that materializes each step then only needs disk for its largest shuffle, not for all of them.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return temporary_defaults(spark, {config_key: "true"})


def sized_shuffle_partitions(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Scale the initial shuffle partition count to the row count, so tasks sort without spilling.

    AQE coalesces small partitions by compressed size, which is a fraction of their in-memory size.
    """
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        row_count // _ROWS_PER_PARTITION,
    )
    aqe_config = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
    return temporary_defaults(spark, aqe_config)


def run_concurrently[T](
    spark: SparkSession, steps: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent steps in a thread pool to make use of otherwise idle cores."""
    run_step = inheritable_thread_target(spark)(lambda step: step())
    # Set the defaults around the whole pool, so the first step to finish does not unset them for the rest.
    with temporary_defaults(spark, SKEW_SETTINGS), ThreadPoolExecutor() as pool:
        return list(pool.map(run_step, steps))
