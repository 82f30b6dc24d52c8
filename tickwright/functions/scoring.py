"""The five scoring rules that derive trading recommendations from technical indicators.

The expressions read the columns price, rsi, ma7, ma20, ma50, macd, macd_signal, previous_macd,
previous_signal, bb_upper and bb_lower.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_DATA = "NO DATA"
INSUFFICIENT_DATA = "INSUFFICIENT DATA"

RSI_OVERSOLD = 30
RSI_OVERBOUGHT = 70
CONFIDENCE_PER_POINT = 20
HOLD_RANK = 2

# Per-rule mapping from points awarded to reason code.
REASON_CODES = {
    "rsi_points": {2: "RSI_OVERSOLD", -2: "RSI_OVERBOUGHT", 0: "RSI_NEUTRAL"},
    "trend_points": {2: "TREND_SHORT_UP", -2: "TREND_SHORT_DOWN"},
    "long_points": {1: "TREND_LONG_UP", -1: "TREND_LONG_DOWN"},
    "macd_points": {
        2: "MACD_CROSS_UP",
        0: "MACD_CROSS_UP",
        -2: "MACD_CROSS_DOWN",
        1: "MACD_ABOVE",
        -1: "MACD_BELOW",
    },
    "band_points": {1: "BAND_LOW", -1: "BAND_HIGH"},
}
RULES = tuple(REASON_CODES)


@dataclass(frozen=True)
class ScoringProfile:
    """The scoring settings that differ between `AS_WRITTEN` and `CORRECTED`."""

    name: str
    # Whether crossover detection compares the previous MACD with the signal line or with zero.
    crosses_signal_line: bool
    cross_up_points: int
    strong_sell: str
    # Watchlist sort rank per label, best first; unlisted labels default to the HOLD rank.
    label_ranks: Mapping[str, int]

    def points(self) -> dict[str, Column]:
        """Return the points expression for each rule; the first matching condition applies."""
        price, rsi, ma7, ma20, ma50 = map(
            F.col, ("price", "rsi", "ma7", "ma20", "ma50")
        )
        macd, signal, prev_macd = map(F.col, ("macd", "macd_signal", "previous_macd"))
        prev_baseline = (
            F.col("previous_signal") if self.crosses_signal_line else F.lit(0.0)
        )
        return {
            "rsi_points": _score_signal(2, rsi < RSI_OVERSOLD, rsi > RSI_OVERBOUGHT),
            "trend_points": _score_signal(
                2, (price > ma7) & (ma7 > ma20), (price < ma7) & (ma7 < ma20)
            ),
            "long_points": _score_signal(1, ma7 > ma50, ma7 < ma50),
            "macd_points": (
                F.when(
                    (macd > signal) & (prev_macd <= prev_baseline), self.cross_up_points
                )
                .when((macd < signal) & (prev_macd >= prev_baseline), -2)
                .when(macd > signal, 1)
                .otherwise(-1)
            ),
            "band_points": _score_signal(
                1, price <= F.col("bb_lower"), price >= F.col("bb_upper")
            ),
        }

    def score(self) -> Column:
        """Return the total points across all rules."""
        return sum(self.points().values())

    def advice(self, score: Column) -> dict[str, Column]:
        """Return the short-term and long-term labels and an unsigned confidence from 0 to 100."""
        return {
            "short_term": (
                F.when(score >= 3, "STRONG BUY")
                .when(score >= 1, "BUY")
                .when(score == 0, "HOLD")
                .when(score >= -2, "SELL")
                .otherwise(self.strong_sell)
            ),
            "long_term": F.when(score >= 4, "BUY")
            .when(score >= -1, "HOLD")
            .otherwise("SELL"),
            "confidence": F.least(F.abs(score) * CONFIDENCE_PER_POINT, F.lit(100)),
        }

    def label_rank(self, label: Column) -> Column:
        """Return the sort rank of `label`; lower ranks come first."""
        return F.coalesce(translate(label, self.label_ranks), F.lit(HOLD_RANK))


# Legacy behaviour, preserved for consumers that depend on the current output: a bullish
# crossover scores 0, the strongest sell label is misspelt, and strong labels rank as HOLD.
AS_WRITTEN = ScoringProfile(
    name="as_written",
    crosses_signal_line=False,
    cross_up_points=0,
    strong_sell="STRING SELL",
    label_ranks={"BUY": 1, "HOLD": 2, "SELL": 3},
)
CORRECTED = ScoringProfile(
    name="corrected",
    crosses_signal_line=True,
    cross_up_points=2,
    strong_sell="STRONG SELL",
    label_ranks={"STRONG BUY": 0, "BUY": 1, "HOLD": 2, "SELL": 3, "STRONG SELL": 4},
)


def reason_codes() -> Column:
    """Return an array of reason codes for the points columns, in rule order."""
    codes = (
        translate(F.col(rule), code_map) for rule, code_map in REASON_CODES.items()
    )
    return F.array_compact(F.array(*codes))


def translate(value: Column, mapping: Mapping) -> Column:
    """Look up `value` in a small constant `mapping`, returning null for missing keys."""
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[value]


def _score_signal(weight: int, bullish: Column, bearish: Column) -> Column:
    return F.when(bullish, weight).when(bearish, -weight).otherwise(0)
