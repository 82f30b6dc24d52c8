"""Approximate aggregates from mergeable sketches whose size is independent of the tick count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwright.operators.history import deduplicate_ticks

PERMILLES = (500, 900, 990, 999)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# 2**14 registers give distinct counts a standard error of 0.8 %.
HLL_PRECISION = 14

# Midpoint between the share that must be reported (1 %) and the lowest that may be (0.5 %).
HEAVY_HITTER_SHARE = 0.0075
# Tracking this many symbols bounds each count's error to 0.1 % of the day's rows.
TRACKED_SYMBOLS = 4096
_MAX_HEAVY_HITTERS = 200


def move_quantiles(
    writes: DataFrame, permilles: Sequence[int] = PERMILLES
) -> DataFrame:
    """Estimate quantiles of absolute percent change per day and overall (period key 'all')."""
    probabilities = [permille / 1000 for permille in permilles]
    quantiles = F.percentile_approx(
        F.abs("pct_change"), probabilities, QUANTILE_ACCURACY
    )
    quantiles_by_permille = F.map_from_arrays(F.lit(list(permilles)), "quantiles")
    return (
        deduplicate_ticks(writes)
        .filter(F.col("pct_change").isNotNull())
        .withColumn(
            "period_key",
            F.explode(F.array(F.to_date("ts").cast("string"), F.lit("all"))),
        )
        .groupBy("period_key")
        .agg(F.count("*").alias("moves"), quantiles.alias("quantiles"))
        .select("*", F.explode(quantiles_by_permille).alias("permille", "move_pct"))
        .select("period_key", "permille", "moves", "move_pct")
    )


def daily_sketches(writes: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of distinct symbols and ticks, one row per day."""
    # Hash first, because the sketch would ignore an empty symbol.
    return writes.groupBy(F.to_date("ts").alias("trade_day")).agg(
        F.hll_sketch_agg(F.xxhash64("symbol"), HLL_PRECISION).alias("symbols"),
        F.hll_sketch_agg(F.xxhash64("symbol", "ts"), HLL_PRECISION).alias("ticks"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct counts from `daily_sketches`."""
    # An unpartitioned window is safe here because there is only one row per calendar day.
    day_window = Window.orderBy(F.unix_date("trade_day"))

    def estimate_distinct_symbols(window: WindowSpec) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg("symbols").over(window))

    return sketches.select(
        "trade_day",
        F.hll_sketch_estimate("symbols").alias("symbols_day"),
        F.hll_sketch_estimate("ticks").alias("ticks_day"),
        estimate_distinct_symbols(day_window.rangeBetween(-6, 0)).alias("symbols_week"),
        estimate_distinct_symbols(
            day_window.rangeBetween(Window.unboundedPreceding, 0)
        ).alias("symbols_ever"),
    )


def find_heavy_hitters(writes: DataFrame) -> DataFrame:
    """Find daily heavy hitters: all symbols with at least 1 % of the rows, none below 0.5 %."""
    top_symbols = F.call_function(
        "approx_top_k",
        F.col("symbol"),
        F.lit(_MAX_HEAVY_HITTERS),
        F.lit(TRACKED_SYMBOLS),
    )
    return (
        writes.groupBy(F.to_date("ts").alias("trade_day"))
        .agg(top_symbols.alias("frequent"), F.count("*").alias("day_rows"))
        .select(
            "trade_day",
            F.inline("frequent").alias("symbol", "estimated_rows"),
            "day_rows",
        )
        .filter(F.col("estimated_rows") >= HEAVY_HITTER_SHARE * F.col("day_rows"))
    )
