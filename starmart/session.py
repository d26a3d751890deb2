"""Spark session defaults and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Lets SQL queries reference registered tables by names such as dw.fact_orders.
    "spark.sql.globalTempDatabase": "dw",
    # Recording the Python call site of every column costs more than planning a small load.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load reuses the same few hundred generated classes for every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

PLAN_SETTINGS = {
    # The JVM doesn't JIT-compile methods larger than this, which makes wide projections three times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Arrow batches of full text contents are held off-heap, in both the executor and each Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# Spark's default skew thresholds suit a cluster. With few local partitions, they miss one holding a third of all rows.
LOCAL_MODE_PLAN_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.25",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
}
_SETTINGS_BY_CORES = (
    # Two scans of a CSV file must use the same input splits, even if the executor count changes between them.
    "spark.sql.files.minPartitionNum",
    # By default, Spark launches a separate listing task for each file that a stream picks up.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)

MAX_CONCURRENT_ACTIONS = 10


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults. If `master` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("starmart").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return tune_session((builder.master(master) if master else builder).getOrCreate())


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply the settings that the library's query plans rely on, without overriding user configuration."""
    parallelism = dict.fromkeys(
        _SETTINGS_BY_CORES, str(spark.sparkContext.defaultParallelism)
    )
    apply_unset_settings(
        spark,
        PLAN_SETTINGS
        | parallelism
        | (LOCAL_MODE_PLAN_SETTINGS if is_local_mode(spark) else {}),
    )
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec, defaulting to Zstandard because, unlike Snappy, it also compresses IDs."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def apply_unset_settings(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that aren't already configured on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def setting_where_unset(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that aren't already configured, and unset them on exit."""
    applied_keys = apply_unset_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def attempt_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[Future[T]]:
    """Run actions concurrently in the caller's job group and return their completed futures in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        return [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run actions concurrently and return their results in input order, or raise the first failure."""
    return [future.result() for future in attempt_concurrently(spark, actions)]
