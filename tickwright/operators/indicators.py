"""Technical indicators computed for every tick."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.distributed.segments import total
from tickwright.functions.indicators import (
    BAND_PERIOD,
    MA_LENGTHS,
    RSI_PERIOD,
    STANDARD_MACD,
    MacdSpans,
)
from tickwright.functions.numeric import CENTS
from tickwright.operators.history import HISTORY_LENGTH, get_latest_ticks
from tickwright.operators.series import INDICATOR_COLUMNS, PriceSeries
from tickwright.sources.scratch import materialize

_TICK_VALUES = ("price", "pct_change", "volume")


def moving_averages(
    writes: DataFrame, lengths: Sequence[int] = MA_LENGTHS
) -> DataFrame:
    """Compute a simple moving average for each window length, rounded to the cent.

    Partial windows use all prices available so far.
    """
    series = PriceSeries.of(writes, look_back=max(lengths))
    averages = series.moving_averages(lengths)
    return (
        series.with_columns(averages).ticks().select("symbol", "ts", "price", *averages)
    )


def rsi(writes: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """Compute the price `delta` and the relative strength index, from 0 (all losses) to 100."""
    series = PriceSeries.of(writes, look_back=period)
    columns = {"delta": F.col("move") / CENTS, "rsi": series.rsi(period)}
    return series.with_columns(columns).ticks().select("symbol", "ts", *columns)


def bollinger_bands(writes: DataFrame, period: int = BAND_PERIOD) -> DataFrame:
    """Compute the rolling mean price and bands two sample standard deviations above and below."""
    series = PriceSeries.of(writes, look_back=period)
    bands = series.bands(period)
    return series.with_columns(bands).ticks().select("symbol", "ts", "price", *bands)


def macd(writes: DataFrame, spans: MacdSpans = STANDARD_MACD) -> DataFrame:
    """Compute the fast and slow EMAs, the MACD line, the signal line and the histogram."""
    series = PriceSeries.of(writes, look_back=spans.memory).with_macd(spans)
    return series.ticks().select(
        "symbol",
        "ts",
        (F.col("price") + F.col("fast_gap")).alias(f"ema{spans.fast.span}"),
        (F.col("price") + F.col("slow_gap")).alias(f"ema{spans.slow.span}"),
        "macd",
        "macd_signal",
        "macd_hist",
    )


def crossing_direction() -> Column:
    """Return 'up' or 'down' where MACD crosses above or below its signal line, otherwise null."""
    current_diff = F.col("macd") - F.col("macd_signal")
    previous_diff = F.col("previous_macd") - F.col("previous_signal")
    return F.when((current_diff > 0) & (previous_diff <= 0), "up").when(
        (current_diff < 0) & (previous_diff >= 0), "down"
    )


def macd_crossovers(writes: DataFrame, spans: MacdSpans = STANDARD_MACD) -> DataFrame:
    """Return the ticks at which MACD crosses its signal line."""
    series = PriceSeries.of(writes, look_back=spans.memory).with_macd(spans)
    return (
        series.ticks()
        .withColumn("direction", crossing_direction())
        .filter(F.col("direction").isNotNull())
        .select("symbol", "ts", "direction", "price", "macd", "macd_signal")
    )


def indicator_frames(writes: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """Compute all indicators using only each symbol's latest `length` ticks."""
    latest_ticks = materialize(
        get_latest_ticks(writes, length).select("symbol", "ts", *_TICK_VALUES)
    )
    series = PriceSeries.of(
        latest_ticks, look_back=STANDARD_MACD.memory
    ).with_all_indicators()
    return series.ticks().select("symbol", "ts", *_TICK_VALUES, *INDICATOR_COLUMNS)


def volume_analysis(writes: DataFrame, period: int = 20) -> DataFrame:
    """Compute rolling mean, relative and on-balance volume. Null volume is treated as 0."""
    series = PriceSeries.of(writes.fillna({"volume": 0}), look_back=period)
    volume = F.col("volume")
    price_delta = F.col("move")
    mean_column = f"volume_ma{period}"
    ticks = series.rows.select(
        *series.segments.partition,
        "own",
        "ts",
        "volume",
        F.avg(volume).over(series.window.rowsBetween(1 - period, 0)).alias(mean_column),
        F.when(price_delta > 0, volume)
        .when(price_delta < 0, -volume)
        .otherwise(0)
        .alias("flow"),
    )
    return series.segments.scan(ticks, on_balance_volume=total(F.col("flow"))).select(
        "symbol",
        "ts",
        "volume",
        mean_column,
        F.try_divide(volume, F.col(mean_column)).alias("relative_volume"),
        "on_balance_volume",
    )
