"""Spark session setup for the CLI. The library itself works with any session it is given."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def get_or_create_session(
    app_name: str = "kopeck", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. Master, memory and the shared folder come from ``spark-submit``."""
    defaults = {
        # Recording the Python call site of every expression would double the time it takes to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Above 2,000 partitions Spark otherwise reports only average block sizes, which hides skew.
        "spark.shuffle.accurateBlockSkewedFactor": "5",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(settings or {})}
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before any AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings and restore them when the ``with`` block exits."""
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
