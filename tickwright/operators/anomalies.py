"""Detect price anomalies in stored ticks and measure their relative size and price impact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.distributed.segments import (
    MergeableAggregate,
    WindowFrame,
    Segments,
    max_aggregate,
    min_aggregate,
    total,
)
from tickwright.distributed.skew import broadcast_if_small, salted_join
from tickwright.functions.clock import SECOND_US, add_micros, slot_start
from tickwright.functions.moves import ANOMALY_THRESHOLD_PCT, is_anomaly
from tickwright.functions.numeric import is_finite
from tickwright.operators.history import deduplicate_ticks
from tickwright.sources.scratch import materialize

AFTERMATH_SECONDS = 60


def detect_scaled_anomalies(
    writes: DataFrame, instruments: DataFrame, threshold: float = ANOMALY_THRESHOLD_PCT
) -> DataFrame:
    """Return deduplicated ticks that moved more than `threshold` percent, scaled by volatility."""
    volatility = F.col("volatility")
    has_valid_volatility = is_finite(volatility) & (volatility > 0)
    sigmas = F.when(has_valid_volatility, F.col("pct_change") / (100 * volatility))
    exceeds_threshold = is_anomaly(threshold=threshold)
    # Only the few ticks with at least one anomalous write need to be deduplicated.
    candidate_keys = broadcast_if_small(
        writes.filter(exceeds_threshold).select("symbol", "ts").distinct()
    )
    anomalies = materialize(
        deduplicate_ticks(writes.join(candidate_keys, ["symbol", "ts"], "left_semi"))
        .filter(exceeds_threshold)
        .select("symbol", "ts", "price", "pct_change")
    )
    return salted_join(
        anomalies, instruments, ["symbol"], spread_by=["ts"], how="left"
    ).select(
        *anomalies.columns,
        F.col("start_price").isNotNull().alias("listed"),
        *("name", "volatility", sigmas.alias("sigmas")),
    )


def measure_anomaly_impact(
    writes: DataFrame, seconds: int = AFTERMATH_SECONDS
) -> DataFrame:
    """Summarize prices in the `seconds` after each anomaly and flag whether the move reversed.

    A range join of anomalies to subsequent ticks would be quadratic for a high-frequency symbol.
    Instead, time is bucketed into slots of the window length. Each window then spans the rest of
    the anomaly's slot and the next slot up to a marker row, and both parts are running aggregates.
    """
    window_us = seconds * SECOND_US
    ticks = materialize(_ticks_near_anomalies(writes, window_us))
    anomaly = F.when(is_anomaly(), F.struct("ts", "price", "pct_change")).alias(
        "anomaly"
    )
    markers = ticks.filter(is_anomaly()).select(
        "symbol",
        anomaly,
        add_micros("ts", window_us).alias("ts"),
        F.lit(True).alias("is_marker"),
    )
    timeline = (
        ticks.select("*", anomaly, F.lit(False).alias("is_marker"))
        .unionByName(markers, allowMissingColumns=True)
        .withColumn("slot", slot_start("ts", window_us))
    )

    segments = Segments.plan(
        timeline, ["symbol", "slot"], ["ts", "is_marker"], F.unix_micros("ts")
    )
    prefix_aggs = _post_anomaly_measures(WindowFrame.SO_FAR)
    suffix_aggs = _post_anomaly_measures(WindowFrame.LATER)
    partials = segments.scan(
        segments.assign(timeline),
        **{f"start_{name}": agg for name, agg in prefix_aggs.items()},
        **{f"rest_{name}": agg for name, agg in suffix_aggs.items()},
    )
    is_marker = F.col("is_marker")
    merged_aggs = (
        agg.aggregate(
            F.when(is_marker, F.col(f"start_{name}")).otherwise(F.col(f"rest_{name}"))
        ).alias(name)
        for name, agg in prefix_aggs.items()
    )
    last_price = F.col("last.price")
    return (
        partials.filter(F.col("anomaly").isNotNull())
        .groupBy("symbol", "anomaly")
        .agg(*merged_aggs)
        .select("symbol", "anomaly.*", *prefix_aggs)
        .withColumn("last_after", last_price)
        .withColumn("reversed", (last_price - F.col("price")) * F.col("pct_change") < 0)
        .drop("last")
    )


def _ticks_near_anomalies(writes: DataFrame, window_us: int) -> DataFrame:
    """Return deduplicated ticks from each slot with an anomalous write and the following slot."""
    slot = slot_start("ts", window_us)
    slots = writes.filter(is_anomaly()).select(
        "symbol", F.explode(F.array(slot, add_micros(slot, window_us))).alias("slot")
    )
    nearby_writes = writes.withColumn("slot", slot).join(
        broadcast_if_small(slots.distinct()), ["symbol", "slot"], "left_semi"
    )
    return deduplicate_ticks(nearby_writes).select(
        "symbol", "ts", "price", "pct_change"
    )


def _post_anomaly_measures(frame: WindowFrame) -> dict[str, MergeableAggregate]:
    is_tick = ~F.col("is_marker")
    return {
        "followers": total(is_tick.cast("long"), frame),
        "further_anomalies": total(is_anomaly().cast("long"), frame),
        "high_after": max_aggregate(F.col("price"), frame),
        "low_after": min_aggregate(F.col("price"), frame),
        "last": max_aggregate(F.when(is_tick, F.struct("ts", "price")), frame),
    }
