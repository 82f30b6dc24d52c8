"""Point-in-time lookups and backtesting for the advisor's calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.distributed.ordering import max_as_of
from tickwright.distributed.skew import broadcast_if_small, salted_join
from tickwright.functions.clock import HOUR_US, add_micros
from tickwright.functions.numeric import percent_change
from tickwright.operators.calls import (
    ANALYSIS,
    LIVE_PRICE,
    join_to_calls,
    filter_valid_calls,
)
from tickwright.operators.history import (
    HISTORY_LENGTH,
    deduplicate_ticks,
    paginate_ticks,
    with_double_prices,
)
from tickwright.operators.signals import mark_missing_reports, with_report
from tickwright.sources.scratch import materialize

ADVICE_HORIZON_HOURS = 168


def get_point_in_time_prices(
    validated_calls: DataFrame, writes: DataFrame
) -> DataFrame:
    """Return the latest tick received as of each live-price call, with its age and final price."""
    calls = _get_tool_calls(LIVE_PRICE, validated_calls)
    arrivals = with_double_prices(writes).select(
        "symbol",
        F.col("arrived_at").alias("called_at"),
        F.struct("ts", "seq", "price").alias("seen"),
    )
    as_of_ticks = max_as_of(arrivals, calls, ["symbol"], "called_at", "seen")
    as_of_ticks = materialize(
        as_of_ticks.select("symbol", "called_at", "seen.ts", "seen.price")
    )
    joined = materialize(join_to_calls(calls, as_of_ticks, "symbol", "called_at"))
    tick_keys = broadcast_if_small(as_of_ticks.select("symbol", "ts").distinct())
    final_prices = deduplicate_ticks(
        writes.join(tick_keys, ["symbol", "ts"], "left_semi")
    ).select("symbol", "ts", F.col("price").alias("final_price"))
    age_us = F.unix_micros("called_at") - F.unix_micros("ts")
    return join_to_calls(joined, final_prices, "symbol", "ts").select(
        "call_id", "symbol", "ts", "price", age_us.alias("age_us"), "final_price"
    )


def advice_outcomes(
    validated_calls: DataFrame,
    writes: DataFrame,
    horizon_hours: int = ADVICE_HORIZON_HOURS,
) -> DataFrame:
    """Compute the advice as of each analysis call and the forward return over the horizon."""
    calls = _get_tool_calls(ANALYSIS, validated_calls)
    called_at = F.col("called_at")
    as_of_ts = F.col("at")
    lookup_times = (
        calls.select("symbol", "called_at")
        .distinct()
        .withColumn(
            "at",
            F.explode(
                F.array(called_at, add_micros(called_at, horizon_hours * HOUR_US))
            ),
        )
    )
    as_of_histories = _with_history_as_of(lookup_times, writes)
    latest_tick = F.element_at("history", -1)
    histories = as_of_histories.groupBy("symbol", "called_at").agg(
        F.max(F.when(as_of_ts == called_at, F.col("history.price"))).alias("prices"),
        F.max(F.when(latest_tick["ts"] > called_at, latest_tick["price"])).alias(
            "price_later"
        ),
    )
    has_history = F.col("prices").isNotNull()
    advice_columns = ("data_points", "short_term", "long_term", "confidence")
    outcomes = with_report(histories).select(
        *("symbol", "called_at", F.col("price").alias("price_then"), "price_later"),
        *(F.when(has_history, F.col(name)).alias(name) for name in advice_columns),
    )
    price_at_call = F.col("price_then")
    return mark_missing_reports(
        join_to_calls(calls, outcomes, "symbol", "called_at")
    ).select(
        *("call_id", "symbol", "data_points", "short_term", "confidence"),
        *("price_then", "price_later"),
        F.when(
            price_at_call > 0, percent_change(price_at_call, F.col("price_later"))
        ).alias("return_pct"),
    )


def _get_tool_calls(tool: str, validated_calls: DataFrame) -> DataFrame:
    return materialize(
        filter_valid_calls(tool, validated_calls).select(
            "call_id", "symbol", "called_at"
        )
    )


def _with_history_as_of(lookup_times: DataFrame, writes: DataFrame) -> DataFrame:
    """Add `history`, the symbol's latest ticks as of `at`, dropping rows that have none.

    Each lookup is joined to the single page of ticks that covers it, not to every earlier tick.
    """
    pages = materialize(paginate_ticks(writes, HISTORY_LENGTH, "price"))
    page_starts = pages.select("symbol", "starts_at", F.col("starts_at").alias("at"))
    matched_pages = max_as_of(page_starts, lookup_times, ["symbol"], "at", "starts_at")
    page_lookups = materialize(lookup_times.join(matched_pages, ["symbol", "at"]))
    as_of_count = F.size(F.filter("ticks", lambda tick: tick["ts"] <= F.col("at")))
    slice_length = F.least("until_then", F.lit(HISTORY_LENGTH))
    return (
        salted_join(page_lookups, pages, ["symbol", "starts_at"], spread_by=["at"])
        .withColumn("until_then", as_of_count)
        .withColumn(
            "history",
            F.slice("ticks", F.col("until_then") - slice_length + 1, slice_length),
        )
    )
