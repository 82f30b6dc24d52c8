"""Full price histories, segmented for computing rolling and exponential moving averages.

Everything here runs in the JVM after a single shuffle. Rolling sums are differences of running
totals, so their cost does not depend on the window length.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tickwright.distributed.segments import Segments
from tickwright.functions import indicators
from tickwright.functions.indicators import (
    STANDARD_MACD,
    MacdSpans,
    ExponentialSmoothing,
    round_macd,
)
from tickwright.functions.numeric import (
    CENTS,
    FRACTIONS_PER_CENT,
    cent_fraction,
    scaled_covariance,
    from_units,
    to_cents,
    to_wide_decimal,
)
from tickwright.operators.history import segment_ticks

INDICATOR_COLUMNS = (
    *("ma7", "ma20", "ma50", "rsi", "macd", "macd_signal", "macd_hist"),
    *("bb_mid", "bb_std", "bb_upper", "bb_lower"),
)
# Unrounded MACD state at a tick: the offsets of the fast and slow EMAs from the price, and the
# signal line. If the first tick of a series has these columns, the calculation resumes from them.
MACD_STATE = ("fast_gap", "slow_gap", "signal_level")

_FRACTION_SUFFIX = "_fraction"


@dataclass(frozen=True, eq=False)
class PriceSeries:
    """Deduplicated ticks with `cents`, the `move` in cents and running totals of both.

    If the price type allows fractional cents, the fractions get separate running totals so that
    all totals remain exact integers.
    """

    rows: DataFrame
    segments: Segments
    window: WindowSpec

    @classmethod
    def of(cls, writes: DataFrame, look_back: int) -> PriceSeries:
        """Build a series for columns that depend on at most `look_back` preceding ticks."""
        if look_back < 1:
            raise ValueError(f"a period must be at least 1 tick, not {look_back}")
        segments = Segments.by_time(writes)
        window = segments.window
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        cents = F.col("cents")
        fraction = F.col("fraction")
        move = F.col("move")
        price_parts = {"cents": to_cents(F.col("price"))}
        terms = {"total_squares": to_wide_decimal(cents) * to_wide_decimal(cents)}
        combined_move = F.col("cents_move")
        price_type = writes.schema["price"].dataType
        if not (isinstance(price_type, DecimalType) and price_type.scale <= 2):
            price_parts["fraction"] = cent_fraction(F.col("price")).cast("long")
            terms["total_mixed"] = to_wide_decimal(cents) * to_wide_decimal(fraction)
            terms["total_fraction_squares"] = to_wide_decimal(fraction * fraction)
            combined_move += F.col("fraction_move") / FRACTIONS_PER_CENT
        deltas = {}
        for part, suffix in zip(price_parts, ("", _FRACTION_SUFFIX)):
            deltas[f"{part}_move"] = F.coalesce(
                F.col(part) - F.lag(part).over(window), F.lit(0)
            )
            terms[f"total_cents{suffix}"] = F.col(part)
            terms[f"total_gain{suffix}"] = F.when(
                move > 0, F.col(f"{part}_move")
            ).otherwise(0)
            terms[f"total_loss{suffix}"] = F.when(
                move < 0, -F.col(f"{part}_move")
            ).otherwise(0)
        df = (
            segment_ticks(writes, segments, look_back)
            .withColumns(price_parts)
            .withColumns({"seen": F.row_number().over(window), **deltas})
            .withColumn("move", combined_move)
            .withColumns(
                {name: F.sum(term).over(running_window) for name, term in terms.items()}
            )
        )
        return cls(df, segments, window)

    def ticks(self) -> DataFrame:
        """Return each tick once with all added columns, dropping the look-back overlap rows."""
        return self.rows.filter("own")

    def with_columns(self, columns: Mapping[str, Column]) -> PriceSeries:
        """Return a copy of the series with `columns` added."""
        return replace(self, rows=self.rows.withColumns(dict(columns)))

    def earlier(self, column: Column | str, offset: int = 1) -> Column:
        """Lag `column` by `offset` ticks; null before the start of the series."""
        return F.lag(column, offset).over(self.window)

    def rolling_count(self, length: int) -> Column:
        """Count the ticks in the rolling window: `length`, or fewer at the start of the series."""
        if length < 1:
            raise ValueError(f"a period must be at least 1 tick, not {length}")
        return F.least(F.col("seen"), F.lit(length)).cast("long")

    def rolling_sum(self, total_col: str, length: int) -> Column:
        """Return the sum in cents over the last `length` ticks from running total `total_col`."""
        if total_col + _FRACTION_SUFFIX not in self.rows.columns:
            return self._added(total_col, length)
        fraction_sum = self._added(total_col + _FRACTION_SUFFIX, length)
        return self._added(total_col, length) + fraction_sum / FRACTIONS_PER_CENT

    def moving_averages(
        self, lengths: Sequence[int] = indicators.MA_LENGTHS
    ) -> dict[str, Column]:
        """Return a simple moving average column `ma<length>` for each length."""
        return {
            f"ma{length}": from_units(self._mean_cents(length), CENTS)
            for length in lengths
        }

    def rsi(self, period: int = indicators.RSI_PERIOD) -> Column:
        """Compute the relative strength index from unsmoothed sums of the last `period` moves."""
        gain_loss_sums = [
            self.rolling_sum(f"total_{side}", period) for side in ("gain", "loss")
        ]
        if "fraction" in self.rows.columns:
            gain_loss_sums = [
                F.rint(cents * FRACTIONS_PER_CENT) for cents in gain_loss_sums
            ]
        return indicators.relative_strength(*gain_loss_sums)

    def bands(self, period: int = indicators.BAND_PERIOD) -> dict[str, Column]:
        """Compute the four Bollinger Band columns over the last `period` prices."""
        count = self.rolling_count(period)
        cents_sum = self._added("total_cents", period)
        scaled_var = scaled_covariance(
            count, cents_sum, cents_sum, self._added("total_squares", period)
        )
        if "fraction" in self.rows.columns:
            fraction_sum = self._added(f"total_cents{_FRACTION_SUFFIX}", period)
            cross_term = scaled_covariance(
                count, cents_sum, fraction_sum, self._added("total_mixed", period)
            )
            fraction_term = scaled_covariance(
                count,
                fraction_sum,
                fraction_sum,
                self._added("total_fraction_squares", period),
            )
            scaled_var += (
                2 * cross_term + fraction_term / FRACTIONS_PER_CENT
            ) / FRACTIONS_PER_CENT
        return indicators.bands(
            self._mean_cents(period), F.try_divide(scaled_var, count * (count - 1))
        )

    def with_macd(self, spans: MacdSpans = STANDARD_MACD) -> PriceSeries:
        """Add macd and macd_signal with their previous values, macd_hist and the `MACD_STATE`.

        An EMA lags the price by an exponentially decayed sum of past moves. Computing that gap
        makes precision independent of the price level and keeps a flat series at exactly 0.
        The series needs a look-back of `spans.memory`.
        """
        move = F.col("move") / CENTS
        with_gaps = self._with_decayed_sums(
            fast_gap=(-spans.fast.decay * move, spans.fast),
            slow_gap=(-spans.slow.decay * move, spans.slow),
        ).with_columns({"macd": round_macd(F.col("fast_gap") - F.col("slow_gap"))})
        with_signal = with_gaps._with_decayed_sums(
            signal_level=(spans.signal.weight * F.col("macd"), spans.signal)
        ).with_columns({"macd_signal": round_macd(F.col("signal_level"))})
        return with_signal.with_columns(
            {
                "macd_hist": round_macd(F.col("macd") - F.col("macd_signal")),
                "previous_macd": with_signal.earlier("macd"),
                "previous_signal": with_signal.earlier("macd_signal"),
            }
        )

    def with_all_indicators(self) -> PriceSeries:
        """Add all indicators with default parameters. Needs the same look-back as `with_macd`."""
        rolling_cols = {**self.moving_averages(), "rsi": self.rsi(), **self.bands()}
        return self.with_columns(rolling_cols).with_macd()

    def _added(self, total_col: str, length: int) -> Column:
        return F.col(total_col) - F.coalesce(self.earlier(total_col, length), F.lit(0))

    def _mean_cents(self, length: int) -> Column:
        return self.rolling_sum("total_cents", length) / self.rolling_count(length)

    def _with_decayed_sums(
        self, **sums: tuple[Column, ExponentialSmoothing]
    ) -> PriceSeries:
        """Solve the recurrence `sum[t] = decay * sum[t - 1] + impulse[t]` with window functions.

        Within a block of ticks this is `decay**t * running_sum(impulse / decay**t)`. Blocks are
        short enough for the powers to fit in a double, and longer than the EMA's memory, so only
        the previous block's last value needs to be carried over. Block lengths are powers of
        four, which lets similar spans share one sort.
        """
        index = F.col("seen") - 1
        helper_cols, partial_sums, final_sums = {}, {}, {}
        window = self.window
        for name, (impulse, smoothing) in sums.items():
            if name in self.rows.columns:
                impulse = F.coalesce(F.when(index == 0, F.col(name)), impulse)
            block_size = 4 ** math.ceil(math.log(smoothing.memory, 4))
            block_col = f"_block_{block_size}"
            decay_factor = F.col(f"_faded_{name}")
            helper_cols[block_col] = F.floor(index / block_size)
            helper_cols[f"_faded_{name}"] = F.exp(
                (index % block_size + 1) * math.log(smoothing.decay)
            )

            block_window = Window.partitionBy(
                *self.segments.partition, block_col
            ).orderBy("seen")
            block_window = block_window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            partial_sums[name] = (
                F.sum(impulse / decay_factor).over(block_window) * decay_factor
            )

            window = Window.partitionBy(*self.segments.partition).orderBy(
                block_col, "seen"
            )
            block_end_value = F.when(F.col("seen") % block_size == 0, F.col(name))
            carry = F.last(block_end_value, ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
            final_sums[name] = (
                F.col(name) + F.coalesce(carry, F.lit(0.0)) * decay_factor
            )
        # Reuse existing block columns; redefining one would make Spark sort by it again.
        df = self.rows.withColumns(
            {
                name: column
                for name, column in helper_cols.items()
                if name not in self.rows.columns
            }
        )
        return replace(
            self,
            rows=df.withColumns(partial_sums).withColumns(final_sums),
            window=window,
        )
