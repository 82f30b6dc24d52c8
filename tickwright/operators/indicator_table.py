"""Incremental updates to the stored table of all indicators."""

from __future__ import annotations

from dataclasses import replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwright.distributed.skew import broadcast_if_small
from tickwright.functions.clock import MINUTE_US, slot_start
from tickwright.functions.indicators import MA_LENGTHS, STANDARD_MACD
from tickwright.operators.history import deduplicate_ticks, get_latest_ticks
from tickwright.operators.series import INDICATOR_COLUMNS, MACD_STATE, PriceSeries
from tickwright.sources.scratch import materialize
from tickwright.sources.table import LOOKUP_PAGE_ROWS, TableSpec, Table

INDICATORS_LAYOUT = TableSpec(
    "indicators",
    """symbol string, ts timestamp, price double, ma7 double, ma20 double, ma50 double,
    rsi double, macd double, macd_signal double, macd_hist double,
    bb_mid double, bb_std double, bb_upper double, bb_lower double,
    seq bigint, fast_gap double, slow_gap double, signal_level double,
    minute timestamp, trade_day date""",
    key=("symbol", "ts"),
    partition_by=("trade_day",),
    sort_by=("minute", "symbol", "ts"),
    page_rows=LOOKUP_PAGE_ROWS,
)
# Index of the days and minutes in which each symbol has stored rows, with a lower bound on the row
# count. It lets a load read only the minutes needed for the lookback before its changes.
TICK_DAYS_LAYOUT = TableSpec(
    "indicator_days",
    """symbol string, trade_day date, ticks bigint,
    minutes array<struct<minute: timestamp, ticks: bigint>>""",
    key=("symbol", "trade_day"),
    sort_by=("trade_day", "symbol"),
)

_TICK_COLUMNS = ("symbol", "ts", "seq", "price")
_MINUTE_KEY = ("symbol", "trade_day", "minute")
_LOOKBACK_TICKS = max(MA_LENGTHS)


def apply_load(load: DataFrame, output: str) -> None:
    """Upsert a load of writes into the table at `output` and recompute the affected rows.

    Only symbols with a new or superseding write are recomputed, starting at the first such write.
    Computation resumes from the preceding stored rows, which provide the rolling window lookback
    and the unrounded MACD state. A failed load must be retried; reapplying a successful load is
    a no-op.
    """
    table, day_index = (
        spec.at(load.sparkSession, output)
        for spec in (INDICATORS_LAYOUT, TICK_DAYS_LAYOUT)
    )
    changes, minute_counts = _detect_changes(table, load.select(*_TICK_COLUMNS))
    if changes.isEmpty():
        return

    ticks = changes.withColumn("settled", F.lit(False))
    if table.exists():
        first_changes = broadcast_if_small(
            minute_counts.groupBy("symbol").agg(F.min("first_ts").alias("since"))
        )
        stored_minutes = materialize(_get_recent_minutes(day_index, first_changes))
        minute_counts = minute_counts.drop("first_ts").unionByName(stored_minutes)
        stored_ticks = materialize(
            _read_ticks_with_lookback(table, stored_minutes, first_changes)
        )
        ticks = stored_ticks.unionByName(ticks, allowMissingColumns=True)
    minutes_array = F.collect_list(F.struct("minute", "ticks")).alias("minutes")
    minute_counts = minute_counts.groupBy(*_MINUTE_KEY).agg(
        F.max("ticks").alias("ticks")
    )
    day_index.upsert(
        minute_counts.groupBy(*TICK_DAYS_LAYOUT.key).agg(
            F.sum("ticks").alias("ticks"), minutes_array
        )
    )
    recomputed = (
        PriceSeries.of(ticks, STANDARD_MACD.memory).with_all_indicators().ticks()
    )
    table.upsert(_with_day_and_minute(recomputed.filter(~F.col("settled"))))


def read_indicators(spark: SparkSession, output: str) -> DataFrame:
    """Read the stored prices and indicators, excluding the table's internal columns."""
    return (
        INDICATORS_LAYOUT.at(spark, output)
        .read()
        .select("symbol", "ts", "price", *INDICATOR_COLUMNS)
    )


def split_by_arrival(writes: DataFrame, num_loads: int) -> list[DataFrame]:
    """Split `writes` into `num_loads` consecutive, equal-length intervals of arrival time."""
    arrived_at = F.col("arrived_at")
    min_us, max_us = writes.agg(
        *(F.unix_micros(agg_fn(arrived_at)) for agg_fn in (F.min, F.max))
    ).first()
    if min_us is None:
        return [writes]
    boundaries = (
        F.timestamp_micros(F.lit(min_us + (max_us + 1 - min_us) * step // num_loads))
        for step in range(num_loads + 1)
    )
    return [
        writes.filter((arrived_at >= start) & (arrived_at < end))
        for start, end in pairwise(boundaries)
    ]


def _with_day_and_minute(ticks: DataFrame) -> DataFrame:
    return ticks.withColumns(
        {"trade_day": F.to_date("ts"), "minute": slot_start("ts", MINUTE_US)}
    )


def _aggregate_by_minute(ticks: DataFrame) -> DataFrame:
    grouped = _with_day_and_minute(ticks).groupBy(*_MINUTE_KEY)
    return grouped.agg(F.count("*").alias("ticks"), F.min("ts").alias("first_ts"))


def _detect_changes(table: Table, load: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the writes in `load` that are new or supersede a stored row, and their minute counts.

    The load is read once. Ticks after the last minute that overlaps the table are all new, so only
    the earlier ones are compared with stored rows and recounted.
    """
    ticks = materialize(deduplicate_ticks(load))
    if not table.exists():
        return ticks, _aggregate_by_minute(ticks)

    minute_counts = materialize(_aggregate_by_minute(ticks))
    overlapping_rows = table.read(matching=minute_counts.select(*_MINUTE_KEY))
    stored_versions = materialize(
        overlapping_rows.select("symbol", "ts", F.col("seq").alias("held"))
    )
    minute_us = F.unix_micros(slot_start("ts", MINUTE_US))
    last_overlap_us = stored_versions.agg(F.max(minute_us)).first()[0]
    if last_overlap_us is None:
        return ticks, minute_counts

    earlier_changes = materialize(
        ticks.filter(minute_us.isNull() | (minute_us <= last_overlap_us))
        .join(stored_versions, ["symbol", "ts"], "left")
        .filter(F.col("held").isNull() | (F.col("seq") > F.col("held")))
        .drop("held")
    )
    return (
        ticks.filter(minute_us > last_overlap_us).unionByName(earlier_changes),
        minute_counts.filter(F.unix_micros("minute") > last_overlap_us).unionByName(
            _aggregate_by_minute(earlier_changes)
        ),
    )


def _select_periods_with_lookback(
    periods: DataFrame,
    first_changes: DataFrame,
    period_column: str,
    start_period: Column,
) -> DataFrame:
    """Select each symbol's periods from `start_period` on, plus enough earlier ones for lookback."""
    recency_window = Window.partitionBy("symbol").orderBy(F.desc(period_column))
    lookback_count = F.sum(F.when(F.col(period_column) < start_period, F.col("ticks")))
    return (
        periods.join(first_changes, "symbol")
        .withColumn(
            "found",
            lookback_count.over(
                recency_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter(F.coalesce("found", F.lit(0)) < _LOOKBACK_TICKS)
    )


def _get_recent_minutes(day_index: Table, first_changes: DataFrame) -> DataFrame:
    """Return the stored per-minute tick counts for the days that a load needs."""
    counts_spec = replace(
        TICK_DAYS_LAYOUT, schema="symbol string, trade_day date, ticks bigint"
    )
    daily_counts = Table(day_index.spark, day_index.path, counts_spec).read(
        matching=first_changes.select("symbol")
    )
    required_days = _select_periods_with_lookback(
        daily_counts, first_changes, "trade_day", F.to_date("since")
    ).select(*TICK_DAYS_LAYOUT.key)
    return day_index.read(matching=required_days).select(
        *TICK_DAYS_LAYOUT.key, F.inline("minutes")
    )


def _read_ticks_with_lookback(
    table: Table, minute_counts: DataFrame, first_changes: DataFrame
) -> DataFrame:
    """Read stored ticks from each symbol's first change on, plus lookback ticks marked `settled`."""
    required_minutes = _select_periods_with_lookback(
        minute_counts, first_changes, "minute", slot_start("since", MINUTE_US)
    )
    stored_ticks = materialize(
        table.read(matching=required_minutes.select(*_MINUTE_KEY))
        .join(first_changes, "symbol")
        .select(
            *_TICK_COLUMNS, *MACD_STATE, (F.col("ts") < F.col("since")).alias("settled")
        )
    )
    lookback_ticks = get_latest_ticks(
        stored_ticks.filter("settled"), _LOOKBACK_TICKS
    ).drop("age")
    ticks_to_recompute = stored_ticks.filter(~F.col("settled")).drop(*MACD_STATE)
    return lookback_ticks.unionByName(ticks_to_recompute, allowMissingColumns=True)
