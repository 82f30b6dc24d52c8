"""Backtest of the advisor's main recommendation: which symbol in a watchlist to buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.distributed.skew import salted_join
from tickwright.functions.scoring import CORRECTED, NO_DATA
from tickwright.operators.history import HISTORY_LENGTH, paginate_ticks
from tickwright.operators.signals import with_report
from tickwright.operators.watchlists import TERMS, explode_entries
from tickwright.sources.scratch import materialize

STARTING_EQUITY = 100


def backtest_daily_picks(watchlists: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the pick, growth and equity per watchlist, timeframe and market day except the last.

    The pick is the top-ranked entry under the corrected rules, using only ticks up to that day. It
    is held until the next market day if it is labelled a buy; otherwise the strategy stays in cash.
    `list_equity` is an equal-weight benchmark of all distinct entries.
    """
    snapshots = materialize(_end_of_day_snapshots(writes))
    # Safe to collect: one row per calendar day.
    day_rows = (
        snapshots.filter(F.col("close").isNotNull())
        .select("trade_day")
        .distinct()
        .collect()
    )
    market_days = sorted(row["trade_day"] for row in day_rows)

    def explode_days(days: list) -> Column:
        return F.explode(F.lit(days).cast("array<date>")).alias("trade_day")

    daily_advice = _forward_fill_advice(snapshots, explode_days(market_days))
    entries = explode_entries(
        watchlists.withColumn("symbols", F.array_distinct("symbols"))
    )
    candidates = salted_join(
        entries.select("*", explode_days(market_days[:-1])),
        daily_advice,
        ["symbol", "trade_day"],
        spread_by=["watchlist_id"],
        how="left",
    ).fillna({"factor": 1.0, "confidence": 0, **dict.fromkeys(TERMS, NO_DATA)})

    def select_top_pick(timeframe: str) -> Column:
        sort_key = F.struct(
            CORRECTED.label_rank(F.col(timeframe)), -F.col("confidence"), "pos"
        )
        fields = [
            F.lit(timeframe).alias("timeframe"),
            "symbol",
            F.col(timeframe).alias("label"),
            "factor",
        ]
        return F.min_by(F.struct(*fields), sort_key)

    def compound_equity(factor_col: str) -> Column:
        running_window = Window.partitionBy("watchlist_id", "timeframe").orderBy(
            "trade_day"
        )
        return STARTING_EQUITY * F.product(factor_col).over(running_window)

    growth = F.when(F.col("label").endswith("BUY"), F.col("factor")).otherwise(1.0)
    return (
        candidates.groupBy("watchlist_id", "trade_day")
        .agg(
            F.array(*map(select_top_pick, TERMS)).alias("picks"),
            F.avg("factor").alias("mean_factor"),
        )
        .select("*", F.inline("picks"))
        .withColumn("growth", growth)
        .select(
            *("watchlist_id", "timeframe", "trade_day", "symbol", "label", "growth"),
            compound_equity("growth").alias("equity"),
            compound_equity("mean_factor").alias("list_equity"),
        )
    )


def _end_of_day_snapshots(writes: DataFrame) -> DataFrame:
    """Return the end-of-day advice and last positive price for each symbol and day with ticks."""
    day = F.col("trade_day")
    history_size = F.least(F.size("ticks"), F.lit(HISTORY_LENGTH))
    page_timestamps = F.filter("ticks.ts", lambda ts: ts >= F.col("starts_at"))
    page_days = F.array_distinct(F.transform(page_timestamps, lambda ts: F.to_date(ts)))
    valid_day_ticks = F.filter(
        "ticks", lambda tick: (F.to_date(tick["ts"]) == day) & (tick["price"] > 0)
    )
    histories = (
        paginate_ticks(writes, HISTORY_LENGTH, "price")
        .withColumn("trade_day", F.explode(page_days))
        .withColumn(
            "ticks", F.filter("ticks", lambda tick: F.to_date(tick["ts"]) <= day)
        )
        .groupBy("symbol", "trade_day")
        .agg(
            F.max_by(
                F.slice("ticks.price", -history_size, history_size), "starts_at"
            ).alias("prices"),
            F.max(F.array_max(valid_day_ticks))["price"].alias("close"),
        )
    )
    reports = with_report(histories, CORRECTED)
    return reports.select("symbol", "trade_day", "close", *TERMS, "confidence")


def _forward_fill_advice(snapshots: DataFrame, market_day: Column) -> DataFrame:
    """Forward-fill each symbol's advice to every market day and add the next-day price `factor`."""
    date_spine = (
        snapshots.select("symbol")
        .distinct()
        .select("*", market_day, F.lit(True).alias("asked"))
    )
    # Each window partition has at most two rows per calendar day.
    symbol_window = Window.partitionBy("symbol").orderBy("trade_day", "asked")
    filled_cols = {
        name: F.last(name, True).over(symbol_window)
        for name in ("close", *TERMS, "confidence")
    }
    return (
        snapshots.unionByName(date_spine, allowMissingColumns=True)
        .withColumns(filled_cols)
        .filter("asked")
        .withColumn("factor", F.lead("close").over(symbol_window) / F.col("close"))
    )
