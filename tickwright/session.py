"""Spark sessions and the settings that the library depends on."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Trading days, archive folders and timestamps without a time zone are all UTC.
    "spark.sql.session.timeZone": "UTC",
    # JSON records with duplicate keys are valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # AQE splits large output table partitions across multiple tasks.
    "spark.sql.adaptive.enabled": "true",
}

# Applied only where the session does not set them.
TUNING_DEFAULTS = {
    # Optimize skewed joins even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Ticks compress so well that even a small shuffle block justifies its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The JVM does not JIT-compile larger generated methods, such as the one casting record fields.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Executors and their Python workers both retain the memory allocated for their largest batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Unlike the legacy default, this type has Parquet statistics, so time filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let Spark clean up checkpoints that are no longer referenced by any DataFrame.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Cache all of a job's generated code to avoid recompiling it for each micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings and tuning defaults to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in TUNING_DEFAULTS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session; `settings` override the library's defaults."""
    builder = SparkSession.builder.appName("tickwright")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**STARTUP_DEFAULTS, **(settings or {})}).getOrCreate()
    )
