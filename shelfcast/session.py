"""SparkSession setup and the session helpers that jobs depend on."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# These settings do not affect results, so jobs can also run on any other session.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A job has too many stages for the default codegen cache of 100 classes, which causes repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spark regenerates the full plan description after every stage, even when the UI is disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_DISK_SAVING_SETTINGS = {
    # Without this, shuffle files stay on disk until the driver runs garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("shelfcast").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or a default based on the core count."""
    if configured := spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None):
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
    )


@contextmanager
def saving_disk(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable zstd Parquet compression and shuffle file cleanup after each write.

    Settings that are explicitly configured on the session are not overridden.
    """
    unset_keys = [
        key for key in _DISK_SAVING_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _DISK_SAVING_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], at_once: int = 4
) -> list[T]:
    """Run independent Spark actions in a thread pool so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
