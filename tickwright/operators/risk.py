"""Per-symbol volatility metrics: risk ranking and sigma-clipped volatility."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.distributed.ordering import values_at_ranks, with_global_rank
from tickwright.distributed.segments import Segments, max_aggregate
from tickwright.distributed.skew import broadcast_if_small
from tickwright.functions.numeric import (
    PCT_UNITS,
    scaled_covariance,
    from_units,
    percent_change,
    to_pct_units,
    to_wide_decimal,
)
from tickwright.operators.history import deduplicate_ticks, segment_ticks
from tickwright.sources.scratch import materialize, stage

CLIP_DEVIATIONS = 3
# Spark applies a window's top-N filter before the shuffle only for limits up to this size.
EDGE_MOVES = 1000

_RESULT_COLUMNS = ("symbol", "moves", "kept", "rounds", "mean_pct", "std_pct")
_CLIPPED_SCHEMA = """symbol string, moves bigint, kept bigint, rounds int, mean_pct double, std_pct double,
    low bigint, high bigint, done boolean"""


def risk_ranking(writes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Rank symbols by realised volatility, with their 5th percentile move and maximum drawdown."""
    segments = Segments.by_time(writes)
    valid_ticks = segment_ticks(writes, segments).filter(F.col("price") > 0)
    valid_ticks = valid_ticks.select(
        *segments.partition, "own", "ts", "price", "pct_change"
    )
    ticks = materialize(
        segments.scan(valid_ticks, peak=max_aggregate(F.col("price"))).select(
            "symbol",
            to_pct_units(F.col("pct_change")).alias("move"),
            F.abs(percent_change(F.col("peak"), F.col("price"))).alias("drawdown"),
        )
    )
    move = to_wide_decimal(F.col("move"))
    count = F.count("move")
    scaled_var = scaled_covariance(count, F.sum(move), F.sum(move), F.sum(move * move))
    # Expressed in hundredths of a unit, matching the result's six decimal places.
    stddev = F.sqrt(F.try_divide(scaled_var * 100**2, count * (count - 1.0)))
    risk_metrics = (
        ticks.groupBy("symbol")
        .agg(
            count.alias("moves"),
            from_units(stddev, 100 * PCT_UNITS).alias("realised_pct"),
            F.max("drawdown").alias("max_drawdown_pct"),
        )
        .filter(F.col("moves") >= 2)
        .join(
            values_at_ranks(ticks, ["symbol"], F.col("move"), tail=lambda n: n / 20),
            "symbol",
        )
        .join(instruments, "symbol", "left")
        .select(
            *("symbol", "moves", "realised_pct"),
            (100 * F.col("volatility")).alias("configured_pct"),
            (F.col("tail") / PCT_UNITS).alias("tail_pct"),
            "max_drawdown_pct",
        )
    )
    return with_global_rank(
        risk_metrics, "place", F.desc("realised_pct"), F.asc("symbol")
    )


def clipped_volatility(writes: DataFrame, edge_moves: int = EDGE_MOVES) -> DataFrame:
    """Compute each symbol's mean move and standard deviation after sigma clipping to convergence.

    Outliers are removed from the tails of a symbol's histogram, so a task needs only its power sums
    and the `edge_moves` lowest and highest distinct moves. A symbol that exhausts a tail gets
    another pass over its remaining bins, so `edge_moves` has no effect on the result.
    """
    histograms = materialize(
        deduplicate_ticks(writes)
        .filter(F.col("pct_change").isNotNull())
        .groupBy("symbol", to_pct_units(F.col("pct_change")).alias("move"))
        .count()
    )
    bins = histograms.withColumns(
        {"moves": F.lit(None).cast("long"), "rounds": F.lit(0)}
    )
    passes = []
    while True:
        passes.append(
            stage(
                _collect_histogram_tails(bins, edge_moves).mapInArrow(
                    _clip_tails, _CLIPPED_SCHEMA
                )
            )
        )
        pending = (
            passes[-1]
            .filter("not done")
            .select("symbol", "moves", "rounds", "low", "high")
        )
        if pending.isEmpty():
            return (
                reduce(DataFrame.union, passes).filter("done").select(*_RESULT_COLUMNS)
            )
        bins = histograms.join(broadcast_if_small(pending), "symbol")
        bins = bins.filter("move between low and high")


def _collect_histogram_tails(bins: DataFrame, edge_moves: int) -> DataFrame:
    """Collect each symbol's exact power `sums` of moves (orders 0 to 2) and tail bins (`ends`)."""
    move = to_wide_decimal(F.col("move"))
    count = F.col("count")
    power_sums = F.array(F.sum(count), F.sum(move * count), F.sum(move * move * count))
    totals = bins.groupBy("symbol", "rounds").agg(
        F.coalesce(F.max("moves"), F.sum(count)).alias("moves"),
        power_sums.alias("sums"),
    )
    tail_window = Window.partitionBy("symbol", "side").orderBy(
        F.desc(F.col("side") * F.col("move"))
    )
    return (
        bins.withColumn("side", F.explode(F.lit([-1, 1])))
        .withColumn("depth", F.row_number().over(tail_window))
        .filter(F.col("depth") <= edge_moves)
        .groupBy("symbol")
        .agg(F.collect_list(F.struct("side", "move", "count")).alias("ends"))
        .join(totals.filter(F.col("moves") >= 2), "symbol")
    )


def _clip_tails(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sigma-clip each batch, vectorized across symbols, using arbitrary-precision integers."""
    for batch in batches:
        num_symbols = len(batch)
        rounds = np.array(batch["rounds"])
        power_sums = np.frompyfunc(int, 1, 1)(
            np.asarray(batch["sums"].flatten())
        ).reshape(num_symbols, 3)
        side, move, count = (
            field.to_numpy() for field in batch["ends"].flatten().flatten()
        )
        symbol_idx = np.repeat(np.arange(num_symbols), batch["ends"].value_lengths())
        terms = count.astype(object)[:, None] * move.astype(object)[
            :, None
        ] ** np.arange(3)
        is_retained = np.ones(len(move), bool)
        has_both_tails = np.ones(num_symbols, bool)
        low, high = _inlier_bounds(power_sums)
        while True:
            is_outlier = np.where(
                side < 0, move < low[symbol_idx], move > high[symbol_idx]
            )
            removed = np.flatnonzero(
                is_retained & is_outlier & has_both_tails[symbol_idx]
            )
            if not len(removed):
                break
            is_retained[removed] = False
            np.subtract.at(power_sums, symbol_idx[removed], terms[removed])
            changed = np.unique(symbol_idx[removed])
            rounds[changed] += 1
            tail_sizes = np.bincount(
                (2 * symbol_idx + (side > 0))[is_retained], minlength=2 * num_symbols
            )
            has_both_tails = tail_sizes.reshape(num_symbols, 2).all(axis=1)
            changed = changed[has_both_tails[changed]]
            new_low, new_high = _inlier_bounds(power_sums[changed])
            low[changed], high[changed] = low[changed].clip(new_low), high[
                changed
            ].clip(max=new_high)
        n = power_sums[:, 0]
        yield pa.record_batch(
            {
                "symbol": batch["symbol"],
                "moves": batch["moves"],
                "kept": n.astype(np.int64),
                "rounds": rounds,
                "mean_pct": (power_sums[:, 1] / (n * PCT_UNITS)).astype(float),
                "std_pct": np.sqrt(
                    (_scaled_variance(power_sums) / (n * (n - 1))).astype(float)
                )
                / PCT_UNITS,
                "low": low,
                "high": high,
                "done": has_both_tails,
            }
        )


def _scaled_variance(power_sums: np.ndarray) -> np.ndarray:
    n, total, sum_squares = power_sums.T
    return n * sum_squares - total**2


def _inlier_bounds(power_sums: np.ndarray) -> np.ndarray:
    """Return the inclusive bounds for non-outlier moves, using exact integer arithmetic."""
    n, total, _ = power_sums.T
    margin = np.frompyfunc(math.isqrt, 1, 1)(
        CLIP_DEVIATIONS**2 * n * _scaled_variance(power_sums) // (n - 1)
    )
    return np.array([-((margin - total) // n), (total + margin) // n], np.int64)
