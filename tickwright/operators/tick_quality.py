"""Data quality checks on the write log: corrections, defects, late arrivals and missing ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.distributed.ordering import values_at_ranks
from tickwright.distributed.segments import WindowFrame, Segments, min_aggregate, total
from tickwright.distributed.skew import broadcast_if_small
from tickwright.functions.numeric import price_difference, rounded_percent_change
from tickwright.operators.history import (
    deduplicate_ticks,
    segment_ticks,
    with_double_prices,
)
from tickwright.operators.publishing import DEFAULT_SOURCE, PRICE_FLOOR
from tickwright.sources.scratch import materialize


def build_correction_history(writes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of every tick whose price or volume was corrected."""
    tick_key = ["symbol", "ts"]
    writes = with_double_prices(writes).select(
        *tick_key, "seq", "price", "volume", "arrived_at"
    )
    has_changes = (
        (F.min("price") != F.max("price"))
        | (F.min("volume") != F.max("volume"))
        | F.count("volume").between(1, F.count("*") - 1)
    )
    corrected_keys = (
        writes.groupBy(*tick_key)
        .agg(has_changes.alias("varies"))
        .filter("varies")
        .select(*tick_key)
    )
    corrected_writes = materialize(
        writes.join(
            broadcast_if_small(corrected_keys), tick_key, "left_semi"
        ).distinct()
    )

    segments = Segments.plan(corrected_writes, tick_key, ["seq"], F.col("seq"))
    tracked_values = F.struct("price", "volume")
    versions = (
        segments.assign(corrected_writes, look_back=1)
        .withColumn(
            "is_resend",
            F.lag(tracked_values).over(segments.window).eqNullSafe(tracked_values),
        )
        .filter(~F.col("is_resend"))
    )
    numbered_versions = segments.scan(
        versions,
        version_no=total(F.lit(1)),
        next=min_aggregate(F.struct("seq", "arrived_at"), WindowFrame.LATER),
    )
    return numbered_versions.select(
        *tick_key,
        F.col("version_no").cast("int"),
        *("seq", "price", "volume"),
        F.col("arrived_at").alias("valid_from"),
        F.col("next.arrived_at").alias("valid_to"),
    )


def daily_quality(writes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Count duplicate, overwritten, incomplete and invalid writes per day and source."""
    ts = F.col("ts")
    trade_day = F.to_date("ts").alias("trade_day")
    defect_flags = {
        "missing_values": F.isnull("price_change")
        | F.isnull("pct_change")
        | F.isnull("volume"),
        "below_floor": F.col("price") < PRICE_FLOOR,
        "wrong_clock": ~(
            F.date_format(ts, "yyyy-MM-dd").eqNullSafe(F.col("tick_date"))
            & F.date_format(ts, "HH").eqNullSafe(F.col("tick_hour"))
        ),
    }
    writes = writes.fillna({"source": DEFAULT_SOURCE})
    symbol_metrics = (
        writes.withColumns(defect_flags)
        .groupBy("seq", "symbol", trade_day, "source", *defect_flags)
        .count()
        .groupBy("symbol", "trade_day", "source")
        .agg(
            F.sum("count").alias("stored_rows"),
            F.count("*").alias("writes"),
            *(F.count_if(name).alias(name) for name in defect_flags),
        )
    )
    unlisted_count = F.when(F.col("start_price").isNull(), F.col("writes")).otherwise(0)
    source_metrics = (
        symbol_metrics.join(instruments, "symbol", "left")
        .groupBy("trade_day", "source")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("stored_rows", "writes", *defect_flags)
            ),
            F.sum(unlisted_count).alias("unlisted"),
        )
    )
    deduplicated_counts = deduplicate_ticks(writes).groupBy(trade_day, "source").count()
    overwritten_count = F.col("writes") - F.coalesce("count", F.lit(0))
    return source_metrics.join(
        deduplicated_counts, ["trade_day", "source"], "left"
    ).select(
        *("trade_day", "source", "stored_rows", "writes"),
        overwritten_count.alias("overwritten"),
        *defect_flags,
        "unlisted",
    )


def arrival_lags(writes: DataFrame) -> DataFrame:
    """Compute exact first-arrival latency percentiles and out-of-order tick counts per symbol."""
    arrivals = materialize(
        writes.groupBy("symbol", "ts")
        .agg(F.min("arrived_at").alias("arrival"))
        .withColumn("lag_us", F.unix_micros("arrival") - F.unix_micros("ts"))
    )
    segments = Segments.by_time(arrivals)
    with_newer_arrival = segments.scan(
        segments.assign(arrivals),
        first_newer=min_aggregate(F.col("arrival"), WindowFrame.LATER),
    )
    arrival_stats = with_newer_arrival.groupBy("symbol").agg(
        F.count("*").alias("tick_count"),
        F.max("lag_us").alias("lag_max_us"),
        F.count_if(F.col("first_newer") < F.col("arrival")).alias("out_of_order"),
    )
    percentiles = values_at_ranks(
        arrivals,
        ["symbol"],
        F.col("lag_us"),
        lag_p50_us=lambda n: n / 2,
        lag_p99_us=lambda n: n * 99 / 100,
    )
    return arrival_stats.join(percentiles, "symbol").select(
        "symbol", "tick_count", "lag_p50_us", "lag_p99_us", "lag_max_us", "out_of_order"
    )


def find_change_mismatches(writes: DataFrame) -> DataFrame:
    """Find ticks whose reported change differs from the change since the previous stored tick."""
    segments = Segments.by_time(writes)
    previous_price = F.col("previous_price")
    price = F.col("price")
    gap_us = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(segments.window))
    return (
        segment_ticks(writes, segments, look_back=1)
        .withColumns(
            {"previous_price": F.lag(price).over(segments.window), "gap_us": gap_us}
        )
        .filter(F.col("own") & previous_price.isNotNull())
        .select(
            *("symbol", "ts", "previous_price", "price"),
            F.col("price_change").alias("reported_change"),
            price_difference(previous_price, price).alias("actual_change"),
            rounded_percent_change(previous_price, price).alias("actual_pct"),
            "gap_us",
        )
        .filter(~F.col("reported_change").eqNullSafe(F.col("actual_change")))
    )
