"""Spark configuration used by the library, and SparkSession setup for the CLI.

The library works with any SparkSession. None of these settings affects query results.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Directory for checkpoints and scratch tables. Must be accessible from every node.
SHARED_FOLDER = "spark.checkpoint.dir"

# Approximate row count at which a key is considered hot. Raising it shrinks the sample used to detect skew.
HOT_KEY_ROWS = "spark.tieout.hotKeyRows"

# Maximum measured size, in bytes, for broadcasting a lookup table.
BROADCAST_BYTES = "spark.tieout.broadcastBytes"

# Number of buckets for a staged table, applied on its next full rewrite.
STAGED_BUCKETS = "spark.tieout.stagedBuckets"

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs run many similar plans, so their generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The Spark UI is disabled, so detailed explain output for every AQE re-plan is unnecessary.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def open_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The master and cluster sizing come from ``spark-submit`` or ``settings``."""
    spark = (
        SparkSession.builder.appName("tieout")
        .config(map={**_SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )
    if is_single_machine(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        # Spark's default of 200 partitions would produce hundreds of small files in local mode.
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def get_hot_key_rows(spark: SparkSession) -> int:
    """Return the ``HOT_KEY_ROWS`` setting."""
    return int(spark.conf.get(HOT_KEY_ROWS, "5000"))


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the ``BROADCAST_BYTES`` setting, defaulting to 32 MiB."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 2**20)))


def get_staged_buckets(spark: SparkSession) -> int:
    """Return the ``STAGED_BUCKETS`` setting, defaulting to one bucket per shuffle partition."""
    return int(spark.conf.get(STAGED_BUCKETS, None) or get_shuffle_partitions(spark))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
