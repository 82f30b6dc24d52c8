"""Latest indicator values, computed from a short price history stored in an array column.

Advice needs only the latest value of each indicator, so aggregating a bounded array is cheaper than
running window functions over every tick. It also lets overlapping histories be scored in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions import indicators
from tickwright.functions.indicators import (
    STANDARD_MACD,
    ExponentialSmoothing,
    round_macd,
)
from tickwright.functions.numeric import CENTS, FRACTIONS_PER_CENT, from_units


def with_latest_indicators(histories: DataFrame) -> DataFrame:
    """Add the latest `price` and all scoring indicators from the `prices` array (oldest first)."""
    prices = F.col("prices")
    units = F.col("_units")
    units_per_cent = F.col("_per_cent")
    recent_prices = _array_tail(prices, max(indicators.MA_LENGTHS))
    all_whole_cents = F.forall(
        recent_prices, lambda price: price == F.rint(price * CENTS) / CENTS
    )

    rsi_window = _array_tail(units, indicators.RSI_PERIOD + 1)
    price_changes = F.zip_with(
        rsi_window, F.slice(rsi_window, 2, indicators.RSI_PERIOD), lambda a, b: b - a
    )
    # Offsets from the latest price are small, so their squares stay exact in double precision.
    offsets = F.transform(
        _array_tail(units, indicators.BAND_PERIOD),
        lambda value: value - _array_last(units),
    )
    count = F.size("_offsets")
    scaled_variance = count * _array_sum("_offsets", lambda x: x * x) - F.pow(
        _array_sum("_offsets"), 2
    )

    def mean_cents(length: int) -> Column:
        window = _array_tail(units, length)
        return F.try_divide(_array_sum(window), F.size(window) * units_per_cent)

    return (
        histories.withColumn(
            "_per_cent", F.when(all_whole_cents, 1.0).otherwise(FRACTIONS_PER_CENT)
        )
        .withColumn(
            "_units",
            F.transform(
                recent_prices, lambda price: F.rint(price * CENTS * units_per_cent)
            ),
        )
        .withColumns(
            {"_moves": price_changes, "_offsets": offsets, "_macd": _macd(prices)}
        )
        .withColumns(
            {
                "_gain": _array_sum(
                    "_moves", lambda change: F.greatest(change, F.lit(0.0))
                ),
                "_loss": _array_sum(
                    "_moves", lambda change: F.greatest(-change, F.lit(0.0))
                ),
                "_mean": mean_cents(indicators.BAND_PERIOD),
                "_variance": F.try_divide(
                    scaled_variance,
                    count * (count - 1) * units_per_cent * units_per_cent,
                ),
                **{
                    f"ma{n}": from_units(mean_cents(n), CENTS)
                    for n in indicators.MA_LENGTHS
                },
            }
        )
        .withColumns(
            {
                "price": _array_last(prices),
                "rsi": indicators.relative_strength(F.col("_gain"), F.col("_loss")),
                **indicators.bands(F.col("_mean"), F.col("_variance")),
            }
        )
        .select("*", "_macd.*")
        .drop("_per_cent", "_units", "_moves", "_offsets", "_macd")
        .drop("_gain", "_loss", "_mean", "_variance")
    )


def _array_last(values: Column) -> Column:
    return F.try_element_at(values, F.lit(-1))


def _array_tail(values: Column, count: int) -> Column:
    return F.slice(values, F.greatest(F.size(values) - count + 1, F.lit(1)), count)


def _array_sum(values: Column | str, transform=lambda value: value) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + transform(value))


def _macd(prices: Column) -> Column:
    """Compute MACD and its signal line for the latest and previous prices."""

    def update_ema(
        ema: Column, value: Column, smoothing: ExponentialSmoothing
    ) -> Column:
        return ema + (value - ema) * smoothing.weight

    def macd_line(state: Column) -> Column:
        return round_macd(state["fast"] - state["slow"])

    def signal_line(state: Column) -> Column:
        return update_ema(
            state["previous_signal"], macd_line(state), STANDARD_MACD.signal
        )

    def build_state(
        fast: Column, slow: Column, previous_macd: Column, previous_signal: Column
    ) -> Column:
        return F.struct(
            fast.alias("fast"),
            slow.alias("slow"),
            previous_macd.alias("previous_macd"),
            previous_signal.alias("previous_signal"),
        )

    first_price = F.get(prices, 0)
    return F.aggregate(
        prices,
        build_state(first_price, first_price, F.lit(0.0), F.lit(0.0)),
        lambda state, price: build_state(
            update_ema(state["fast"], price, STANDARD_MACD.fast),
            update_ema(state["slow"], price, STANDARD_MACD.slow),
            macd_line(state),
            signal_line(state),
        ),
        lambda state: F.struct(
            macd_line(state).alias("macd"),
            round_macd(signal_line(state)).alias("macd_signal"),
            state["previous_macd"].alias("previous_macd"),
            round_macd(state["previous_signal"]).alias("previous_signal"),
        ),
    )
