"""Spark session configuration tuned for these jobs. The library also works in any other session."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Lookup tables are much smaller than the readings, so hash joins outperform sort-merge joins.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Timestamps and settings compress so well that a 1 MB partition is too much work for one core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Jobs and micro-batches share most of their stages, so let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_default_ref_counts: Counter[tuple[str, str]] = Counter()
_default_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("soilbreath").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the defaults whose keys are not set in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def read_with_defaults(
    spark: SparkSession,
    defaults: Mapping[str, str],
    read_source: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Read a source with `defaults` applied for its lifetime, without changing the session config.

    A streaming source re-reads its settings on every micro-batch from the session that created it.
    """
    source_session = spark.newSession()
    view_name = f"source_{uuid.uuid4().hex}"
    for key, value in {**defaults, **spark.conf.getAll}.items():
        if source_session.conf.get(key, None) != value:
            source_session.conf.set(key, value)
    read_source(source_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def shared_default(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Apply a reference-counted default to an unset key until the last thread using it exits."""
    ref_key = spark._jsparkSession.sessionUUID(), key
    with _default_lock:
        uses_default = (
            ref_key in _default_ref_counts or spark.conf.get(key, None) is None
        )
        if uses_default:
            spark.conf.set(key, value)
            _default_ref_counts[ref_key] += 1
    try:
        yield
    finally:
        if uses_default:
            with _default_lock:
                _default_ref_counts[ref_key] -= 1
                if not _default_ref_counts[ref_key]:
                    del _default_ref_counts[ref_key]
                    spark.conf.unset(key)
