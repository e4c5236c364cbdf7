"""Spark session factory with the default configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Adaptive query execution splits skewed join keys and large output partitions across tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "stationlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName(name).config(
        map=DEFAULT_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
