"""Streaming jobs for tick feed deduplication, throughput metrics and outage detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwright.functions.clock import MINUTE_US, SECOND_US, slot_start
from tickwright.functions.moves import is_anomaly
from tickwright.operators.history import with_double_prices
from tickwright.operators.publishing import DEFAULT_SOURCE
from tickwright.sources.inputs import stream_input
from tickwright.sources.scratch import new_scratch_folder
from tickwright.sources.table import TableSpec
from tickwright.streaming.runner import (
    ledger_spec,
    lookup_ledger_rows,
    upsert_and_read_groups,
    run_foreach_batch,
    with_hour_partition,
)

STATS_SLOT_US = 10 * SECOND_US
MAX_GAP_US = MINUTE_US

_TICK_COLUMNS = ("symbol", "ts", "price", "price_change", "pct_change", "volume")

DISTINCT_TICKS = ledger_spec(
    "distinct_ticks",
    """symbol string, ts timestamp, price double, price_change double, pct_change double,
    volume bigint""",
    time="ts",
)
SLOT_WRITES = ledger_spec(
    "slot_writes",
    "seq bigint, slot_start timestamp, source string, pct_change double, volume bigint",
    time="slot_start",
    key=("seq",),
)
SLOT_STATS = TableSpec(
    "slot_stats",
    """slot_start timestamp, source string, writes bigint, anomalies bigint, volume bigint,
    largest_move double""",
    key=("slot_start", "source"),
)
TICK_TIMES = ledger_spec(
    "tick_times",
    "symbol string, ts timestamp, slot timestamp",
    time="slot",
    key=("symbol", "ts"),
)
# Ticks in a slot no longer than MAX_GAP_US belong to the same run, so store one segment per slot.
RUN_SEGMENTS = TableSpec(
    "run_pieces",
    "symbol string, slot timestamp, first_ts timestamp, last_ts timestamp, tick_count bigint",
    key=("symbol", "slot"),
)


def pass_on_new_ticks(writes: DataFrame, output: str) -> None:
    """Deduplicate a micro-batch and append the ticks not already in the output table."""
    table = DISTINCT_TICKS.at(writes.sparkSession, output)
    ticks = with_double_prices(writes).select(*_TICK_COLUMNS)
    tick_struct = F.struct(*_TICK_COLUMNS)
    # Compare structs so that the anti join is null-safe on every field.
    existing = lookup_ledger_rows(table, ticks.select("symbol", "ts")).select(
        tick_struct.alias("seen")
    )
    table.upsert(
        with_hour_partition(
            table,
            ticks.distinct().join(
                existing, tick_struct == existing["seen"], "left_anti"
            ),
        )
    )


def stream_dedup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate the tick stream, dropping resends and keeping corrections as separate rows."""
    output = output or new_scratch_folder(spark, "stream_dedup")
    writes = stream_input(spark, data_dir, "ticks").select(*_TICK_COLUMNS)
    run_foreach_batch(writes, pass_on_new_ticks, output, DISTINCT_TICKS.name, interval)
    return DISTINCT_TICKS.at(spark, output).read().select(*_TICK_COLUMNS)


def update_slot_stats(writes: DataFrame, output: str) -> None:
    """Recompute statistics for the time slots affected by a micro-batch."""
    spark = writes.sparkSession
    writes_with_slot = (
        writes.distinct()
        .fillna({"source": DEFAULT_SOURCE})
        .withColumn("slot_start", slot_start("ts", STATS_SLOT_US))
    )
    SLOT_STATS.at(spark, output).upsert(
        upsert_and_read_groups(
            SLOT_WRITES.at(spark, output), writes_with_slot, "slot_start"
        )
        .groupBy("slot_start", "source")
        .agg(
            F.count("*").alias("writes"),
            F.count_if(is_anomaly()).alias("anomalies"),
            F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"),
            F.max(F.abs("pct_change")).alias("largest_move"),
        )
    )


def stream_window_stats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate writes, anomalies, volume and largest move per source and 10s event-time window."""
    output = output or new_scratch_folder(spark, "stream_window_stats")
    writes = stream_input(spark, data_dir, "ticks")
    writes = writes.select("seq", "ts", "source", "pct_change", "volume")
    run_foreach_batch(writes, update_slot_stats, output, SLOT_STATS.name, interval)
    return SLOT_STATS.at(spark, output).read()


def update_runs(writes: DataFrame, output: str) -> None:
    """Recompute the run segments for the minutes affected by a micro-batch."""
    spark = writes.sparkSession
    tick_times = writes.select(
        "symbol", "ts", slot_start("ts", MAX_GAP_US).alias("slot")
    ).distinct()
    RUN_SEGMENTS.at(spark, output).upsert(
        upsert_and_read_groups(
            TICK_TIMES.at(spark, output), tick_times, *RUN_SEGMENTS.key
        )
        .groupBy(*RUN_SEGMENTS.key)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("tick_count"),
        )
    )


def read_runs(spark: SparkSession, output: str) -> DataFrame:
    """Return each run and the gap before it; merge by day first to keep window partitions small."""
    segments = (
        RUN_SEGMENTS.at(spark, output).read().withColumn("trade_day", F.to_date("slot"))
    )
    return _merge_spans(_merge_spans(segments, "symbol", "trade_day"), "symbol")


def stream_feed_runs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize each symbol's ticks into runs separated by outages longer than one minute."""
    output = output or new_scratch_folder(spark, "stream_feed_runs")
    writes = stream_input(spark, data_dir, "ticks").select("symbol", "ts")
    run_foreach_batch(writes, update_runs, output, RUN_SEGMENTS.name, interval)
    return read_runs(spark, output)


def _merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge disjoint tick spans into runs where the gap between them is at most `MAX_GAP_US`."""
    window = Window.partitionBy(*keys).orderBy("first_ts")
    gap_us = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(window))
    return (
        spans.withColumn("silence", F.when(gap_us > MAX_GAP_US, gap_us))
        .withColumn("run", F.count("silence").over(window))
        .groupBy(*keys, "run")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("tick_count").alias("tick_count"),
            F.max("silence").alias("silence_before_us"),
        )
        .drop("run")
    )
