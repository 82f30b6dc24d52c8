"""Data quality and load monitoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import delivery_quality, sketches, tick_quality
from tickwright.sources.inputs import read_input
from tickwright.sources.scratch import new_scratch_folder
from tickwright.sources.table import publish


def tick_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each corrected tick, with the period in which it was served."""
    return tick_quality.build_correction_history(read_input(spark, data_dir, "ticks"))


def tick_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, overwrites, nulls and bad prices, times and symbols per day and feed."""
    instruments = read_input(spark, data_dir, "instruments")
    return tick_quality.daily_quality(read_input(spark, data_dir, "ticks"), instruments)


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure late and out-of-order arrivals at the serving table for each symbol."""
    return tick_quality.arrival_lags(read_input(spark, data_dir, "ticks"))


def change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks whose reported change does not match stored prices, a sign of missing ticks."""
    return tick_quality.find_change_mismatches(read_input(spark, data_dir, "ticks"))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types of delivered records per day."""
    return delivery_quality.profile_fields(
        read_input(spark, data_dir, "stream_batches")
    )


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined records by day and reason, and those neither archived nor served."""
    return delivery_quality.count_rejections_by_reason(
        read_input(spark, data_dir, "stream_batches")
    )


def shard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly load, redeliveries and hottest key of each stream shard."""
    return delivery_quality.compute_shard_loads(
        read_input(spark, data_dir, "stream_batches")
    )


def approx_active_symbols(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct symbol and tick counts."""
    output = output or new_scratch_folder(spark, "approx_active_symbols")
    daily_sketches = sketches.daily_sketches(read_input(spark, data_dir, "ticks"))
    return sketches.estimate_distinct_counts(
        publish(daily_sketches, output, "daily_sketches")
    )


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy-hitter symbols by write count, using bounded memory."""
    return sketches.find_heavy_hitters(read_input(spark, data_dir, "ticks"))
