"""Spark session setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Common foods and shared folders are skewed join keys; AQE splits their partitions at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The cycle and streaming jobs reuse more distinct plans than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
# Logs a harmless stack trace whenever a table location is a glob pattern.
NOISY_LOGGER = "org.apache.spark.sql.execution.streaming.sinks.FileStreamSink"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `SETTINGS`. `master` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("notelake").config(
        map=SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    log4j = spark._jvm.org.apache.logging.log4j
    log4j.core.config.Configurator.setLevel(NOISY_LOGGER, log4j.Level.ERROR)
    return spark
