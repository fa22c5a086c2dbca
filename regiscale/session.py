"""SparkSession creation and configuration helpers."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The waves of a release repeatedly generate the same classes, more of them than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every Column costs more than planning the wide operand tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# Fact rows expand to 10-20 times their compressed size in a hash table or sort buffer.
COMPRESSED_BYTES_PER_TASK = 16 * 2**20
ROWS_PER_SHUFFLE_PARTITION = 500_000
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SIZE_UNITS = "kmgtp"


def build_session(
    app_name: str = "regiscale", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings.

    Master, memory and shuffle partitions are left to the deployment.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def create_child_session(spark: SparkSession) -> SparkSession:
    """Create a session that copies the configuration of ``spark`` but has its own temporary views."""
    child = spark.newSession()
    inherited_conf = child.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            child.conf.set(key, value)
    return child


def get_size_setting_bytes(spark: SparkSession, key: str) -> int:
    """Return the value of a size setting, such as ``10MB``, in bytes."""
    size = spark.conf.get(key).strip().lower().removesuffix("b")
    return int(size.rstrip(_SIZE_UNITS)) * 1024 ** (_SIZE_UNITS.find(size[-1]) + 1)


def limit_task_sizes(session: SparkSession, rows: int) -> None:
    """Cap partition sizes and scale up shuffle partitions for a fact table with ``rows`` rows.

    This modifies ``session``, so use one dedicated to the job. Settings that already give smaller tasks are kept.
    """
    for key in _TASK_SIZE_SETTINGS:
        session.conf.set(
            key, min(get_size_setting_bytes(session, key), COMPRESSED_BYTES_PER_TASK)
        )
    min_partitions = math.ceil(rows / ROWS_PER_SHUFFLE_PARTITION)
    session.conf.set(
        _SHUFFLE_PARTITIONS,
        max(int(session.conf.get(_SHUFFLE_PARTITIONS)), min_partitions),
    )


@contextmanager
def temporary_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
