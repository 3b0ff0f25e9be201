"""Spark session configuration and concurrent execution of independent actions within a session."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results, so every job also runs in an externally created session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

MAX_CONCURRENT_ACTIONS = 8

# Reference count of active `session_defaults` contexts per (session, config key).
_open_defaults: Counter[tuple[SparkSession, str]] = Counter()
_defaults_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the value passed to `spark-submit` is used."""
    builder = SparkSession.builder.appName("creditlake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of the given settings that are not already set on the session.

    Settings are reference-counted across threads and unset when the last context using them exits.
    """
    with _defaults_lock:
        managed_keys = [
            key
            for key in settings
            if _open_defaults[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            if not _open_defaults[spark, key]:
                spark.conf.set(key, settings[key])
            _open_defaults[spark, key] += 1
    try:
        yield
    finally:
        with _defaults_lock:
            for key in reversed(managed_keys):
                _open_defaults[spark, key] -= 1
                if not _open_defaults[spark, key]:
                    del _open_defaults[spark, key]
                    spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def concurrently[K, V](
    spark: SparkSession, action: Callable[[K], V], items: Iterable[K]
) -> dict[K, V]:
    """Run one Spark action per item concurrently, so small tables can use task slots left idle by large ones.

    Waits for all actions to finish before returning the results or raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
