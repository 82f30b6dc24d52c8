"""Technical indicator formulas on price sums, shared by full-series and latest-state queries."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwright.functions.numeric import CENTS, from_units

# Standard look-back periods, in ticks.
MA_LENGTHS = (7, 20, 50)
RSI_PERIOD = 14
BAND_PERIOD = 20

BAND_DEVIATIONS = 2
NEUTRAL_RSI = 50.0
MACD_UNITS = 10_000

# A weight this small is negligible at double precision, even for the largest storable price.
_NEGLIGIBLE_WEIGHT = 1e-30


@dataclass(frozen=True)
class ExponentialSmoothing:
    """An exponential moving average (EMA): each step is `decay * previous + weight * value`."""

    span: int

    def __post_init__(self) -> None:
        if self.span < 2:
            raise ValueError(
                f"an exponential average needs a span of at least 2, not {self.span}"
            )

    @property
    def weight(self) -> float:
        return 2 / (self.span + 1)

    @property
    def decay(self) -> float:
        return 1 - self.weight

    @property
    def memory(self) -> int:
        """The number of steps after which a value no longer affects the EMA at double precision."""
        return math.ceil(math.log(_NEGLIGIBLE_WEIGHT) / math.log(self.decay))


@dataclass(frozen=True)
class MacdSpans:
    """The fast, slow and signal EMAs used to compute MACD."""

    fast: ExponentialSmoothing = ExponentialSmoothing(12)
    slow: ExponentialSmoothing = ExponentialSmoothing(26)
    signal: ExponentialSmoothing = ExponentialSmoothing(9)

    @property
    def memory(self) -> int:
        """The look-back, in ticks, needed for the signal line at the current and previous tick."""
        return max(self.fast.memory, self.slow.memory) + self.signal.memory + 1


STANDARD_MACD = MacdSpans()


def relative_strength(gain: Column, loss: Column) -> Column:
    """Compute RSI to two decimal places from total gains and losses; neutral if `loss` is 0."""
    rsi_hundredths = gain * 10_000.0 / (gain + loss)
    return F.when(loss == 0, NEUTRAL_RSI).otherwise(from_units(rsi_hundredths, 100))


def bands(mean_cents: Column, variance_cents: Column) -> dict[str, Column]:
    """Compute Bollinger bands from the rounded mean and standard deviation.

    A null variance is treated as 0.
    """
    mid = F.rint(mean_cents)
    stddev = F.rint(F.sqrt(F.coalesce(variance_cents, F.lit(0.0))))
    return {
        "bb_mid": from_units(mid, CENTS),
        "bb_std": from_units(stddev, CENTS),
        "bb_upper": from_units(mid + BAND_DEVIATIONS * stddev, CENTS),
        "bb_lower": from_units(mid - BAND_DEVIATIONS * stddev, CENTS),
    }


def round_macd(value: Column) -> Column:
    """Round a MACD value to four decimal places."""
    return from_units(value * MACD_UNITS, MACD_UNITS)
