"""SparkSession helpers and the default configuration this library is tuned for."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # AQE uses a shuffled hash join, avoiding sorts, when every partition on one side is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Keys compress so well that file size alone would qualify tables with millions of rows for a broadcast join.
    "spark.sql.sources.fileCompressionFactor": "4",
    # HotSpot does not JIT-compile longer methods; skipping whole-stage codegen is faster than interpreting them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Crawl waves and micro-batches reuse the same plans; the default cache of 100 classes is too small for them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # INT96, Spark's default, has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session on the master given to ``spark-submit``, or on ``local_cores`` local cores."""
    builder = SparkSession.builder.appName("keystride").config(map=DEFAULT_SPARK_CONF)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            "spark.sql.shuffle.partitions", local_cores
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, used to derive bucket and salt counts."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as each write completes instead of waiting for garbage collection."""
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_KEY).lower() == "true"
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        # Only the caller that enabled cleanup disables it, so concurrent writes cannot leave it enabled.
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library's location on the driver to the Python workers' ``PYTHONPATH``.

    This supports running from an uninstalled checkout. Executors on other machines need the library
    installed, or passed with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[1])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
