"""Spark session creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Performance tuning only; no job depends on these settings for correctness.
_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Lets loops and restarted streams reuse generated code that the JVM has already optimized.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("gaugeworks").config(
        map={**_DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, capped in local mode at twice the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sc = spark.sparkContext
    return (
        min(shuffle_partitions, 2 * sc.defaultParallelism)
        if is_local(spark)
        else shuffle_partitions
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` for any config keys the user has not set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
