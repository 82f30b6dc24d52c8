"""Price bars and the market-wide reports derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.distributed.ordering import values_at_ranks
from tickwright.functions.clock import HOUR_US, slot_start
from tickwright.functions.moves import is_anomaly
from tickwright.functions.numeric import (
    CENTS,
    PCT_UNITS,
    rounded_percent_change,
    to_pct_units,
)
from tickwright.operators.history import deduplicate_ticks
from tickwright.operators.watchlists import join_on_symbol, get_distinct_members

TOP_MOVERS_LIMIT = 5

# The grains of the activity rollup and the date patterns of their period keys.
_PERIOD_PATTERNS = {
    "hour": "yyyy-MM-dd'T'HH",
    "day": "yyyy-MM-dd",
    "month": "yyyy-MM",
    "year": "yyyy",
    "all": "'all'",
}


def bar_aggregates() -> list[Column]:
    """Return the OHLC, tick count and volume aggregates over ticks with a positive price."""
    is_valid = F.col("price") > 0
    price = F.when(is_valid, F.col("price"))
    ts = F.when(is_valid, F.col("ts"))
    return [
        F.min_by(price, ts).alias("open_price"),
        F.max(price).alias("high_price"),
        F.min(price).alias("low_price"),
        F.max_by(price, ts).alias("close_price"),
        F.count(price).alias("tick_count"),
        F.coalesce(F.sum(F.when(is_valid, F.col("volume"))), F.lit(0)).alias("volume"),
    ]


def daily_bars(writes: DataFrame) -> DataFrame:
    """Build one bar per symbol and UTC day, with its return relative to the previous close."""
    # Each window partition has one row per day, regardless of the symbol's tick count.
    previous_close = F.lag("close_price").over(
        Window.partitionBy("symbol").orderBy("trade_day")
    )
    return (
        deduplicate_ticks(writes)
        .filter(F.col("price") > 0)
        .groupBy("symbol", F.to_date("ts").alias("trade_day"))
        .agg(
            *bar_aggregates(),
            F.try_divide(_turnover(), F.sum("volume")).alias("vwap"),
            F.count_if(is_anomaly()).alias("anomalies"),
        )
        .withColumn(
            "return_pct", rounded_percent_change(previous_close, F.col("close_price"))
        )
    )


def summarise_market(bars: DataFrame) -> DataFrame:
    """Compute daily advancers, decliners, the exact median return and the advance-decline line."""
    return_pct = F.col("return_pct")
    medians = values_at_ranks(
        bars,
        ["trade_day"],
        to_pct_units(return_pct),
        low=lambda n: n / 2,
        high=lambda n: (n + 1) / 2,
    )
    daily_totals = bars.groupBy("trade_day").agg(
        F.count("*").alias("symbol_count"),
        F.count_if(return_pct > 0).alias("advancers"),
        F.count_if(return_pct < 0).alias("decliners"),
        F.count_if(return_pct == 0).alias("unchanged"),
        F.sum("volume").alias("volume"),
        F.sum("anomalies").alias("anomalies"),
    )
    # The unpartitioned window is safe: there is only one row per calendar day.
    breadth = F.sum(F.col("advancers") - F.col("decliners")).over(
        Window.orderBy("trade_day")
    )
    return daily_totals.join(medians, "trade_day", "left").select(
        *("trade_day", "symbol_count", "advancers", "decliners", "unchanged"),
        ((F.col("low") + F.col("high")) / (2 * PCT_UNITS)).alias("median_return_pct"),
        *("volume", "anomalies", breadth.alias("advance_decline")),
    )


def top_movers(
    bars: DataFrame, instruments: DataFrame, limit: int = TOP_MOVERS_LIMIT
) -> DataFrame:
    """Return each day's top `limit` gainers, losers and most traded symbols."""
    return_units = to_pct_units(F.col("return_pct"))
    rank_metrics = {
        "gainers": F.when(return_units > 0, return_units),
        "losers": F.when(return_units < 0, -return_units),
        "most_traded": F.col("volume"),
    }
    output_cols = ["close_price", "return_pct", "volume"]
    rank_window = Window.partitionBy("trade_day", "board").orderBy(
        F.desc("merit"), "symbol"
    )
    return (
        bars.withColumns(rank_metrics)
        .unpivot(
            ["trade_day", "symbol", *output_cols], list(rank_metrics), "board", "merit"
        )
        .filter(F.col("merit").isNotNull())
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= limit)
        .join(instruments.select("symbol", "name"), "symbol", "left")
        .select("trade_day", "board", "place", "symbol", "name", *output_cols)
    )


def activity_rollup(writes: DataFrame) -> DataFrame:
    """Roll up ticks, symbols, volume, turnover and anomalies by hour, day, month, year and overall."""
    measures = {
        "tick_count": F.count("*"),
        "volume": F.sum("volume"),
        "turnover": _turnover(),
        "anomalies": F.count_if(is_anomaly()),
    }
    periods = {
        grain: F.date_format("start", fmt) for grain, fmt in _PERIOD_PATTERNS.items()
    }
    # Pre-aggregate by symbol and hour so that the ticks are not replicated for the five grains.
    return (
        deduplicate_ticks(writes)
        .groupBy("symbol", slot_start("ts", HOUR_US).alias("start"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .withColumns(periods)
        .unpivot(["symbol", *measures], list(periods), "grain", "period_key")
        .groupBy("grain", "period_key")
        .agg(
            F.count_distinct("symbol").alias("symbol_count"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .select(
            "grain",
            "period_key",
            "tick_count",
            "symbol_count",
            "volume",
            "turnover",
            "anomalies",
        )
        .fillna(0)
    )


def watchlist_index(watchlists: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute an equal-weight index per watchlist, forward-filling levels for missing bars."""
    # With one row per day, the calendar is small enough for an unpartitioned window and a broadcast.
    calendar = F.broadcast(
        bars.select("trade_day")
        .distinct()
        .withColumns(
            {
                "day_no": F.row_number().over(Window.orderBy("trade_day")),
                "day_count": F.count("*").over(Window.partitionBy()),
            }
        )
    )
    symbol_window = Window.partitionBy("symbol").orderBy("day_no")
    levels = bars.join(calendar, "trade_day").select(
        "symbol",
        (100 * F.col("close_price") / F.first("close_price").over(symbol_window)).alias(
            "level"
        ),
        F.col("day_no").alias("from_day"),
        F.coalesce(F.lead("day_no").over(symbol_window) - 1, "day_count").alias(
            "to_day"
        ),
    )
    return (
        join_on_symbol(get_distinct_members(watchlists), levels)
        .withColumn("day_no", F.explode(F.sequence("from_day", "to_day")))
        .groupBy("watchlist_id", "day_no")
        .agg(
            F.count("*").cast("int").alias("members"),
            F.count_if(F.col("day_no") > F.col("from_day"))
            .cast("int")
            .alias("carried"),
            F.avg("level").alias("index_level"),
        )
        .join(calendar, "day_no")
        .select("watchlist_id", "trade_day", "members", "carried", "index_level")
    )


def _turnover() -> Column:
    return F.sum(F.rint(F.col("price") * CENTS) * F.col("volume")) / CENTS
