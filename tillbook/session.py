"""Build Spark sessions tuned for these jobs. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge when every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Above 2000 partitions Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A load generates code for nine tables at once, which overflows the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tillbook").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def child_session(
    spark: SparkSession, defaults: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session that inherits the settings of ``spark`` but has its own temporary views.

    ``defaults`` apply where ``spark`` has no explicit value. The caller's session is unchanged.
    """
    child = spark.newSession()
    inherited_conf = child.conf.getAll
    for key, value in {**(defaults or {}), **spark.conf.getAll}.items():
        if inherited_conf.get(key) != value:
            child.conf.set(key, value)
    return child
