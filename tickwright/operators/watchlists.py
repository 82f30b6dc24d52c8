"""Compare and rank the symbols in each watchlist.

Each watchlist is stored as a single array, which bounds the size of its window partition. A symbol,
however, may appear in half of all watchlists, so joins on symbol are salted to handle skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.distributed.skew import salted_join
from tickwright.functions.scoring import AS_WRITTEN, ScoringProfile
from tickwright.operators.signals import mark_missing_reports

TERMS = ("short_term", "long_term")
TIMEFRAMES = (*TERMS, "both")


def explode_entries(watchlists: DataFrame) -> DataFrame:
    """Explode watchlists into one row per non-null entry, with its array index in `pos`."""
    entries = watchlists.select(
        "watchlist_id", F.posexplode("symbols").alias("pos", "symbol")
    )
    return entries.filter(F.col("symbol").isNotNull())


def get_distinct_members(watchlists: DataFrame) -> DataFrame:
    """Return one row per watchlist and distinct symbol, with the list's distinct symbol count."""
    deduplicated = watchlists.withColumn(
        "symbols", F.array_distinct(F.array_compact("symbols"))
    )
    return deduplicated.withColumn("list_size", F.size("symbols")).select(
        "watchlist_id", "list_size", F.explode("symbols").alias("symbol")
    )


def join_on_symbol(
    entries: DataFrame, symbol_data: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join watchlist entries or members to per-symbol data using a salted join."""
    return salted_join(
        entries, symbol_data, ["symbol"], spread_by=["watchlist_id"], how=how
    )


def join_entries_with_reports(watchlists: DataFrame, reports: DataFrame) -> DataFrame:
    """Left join each entry to its symbol's report, marking unmatched entries as NO DATA."""
    return mark_missing_reports(
        join_on_symbol(explode_entries(watchlists), reports, "left")
    )


def rank_by_confidence(watchlists: DataFrame, reports: DataFrame) -> DataFrame:
    """Rank each watchlist's entries by descending confidence, regardless of signal direction."""
    row_number = F.row_number().over(
        Window.partitionBy("watchlist_id").orderBy(*_confidence_sort_keys())
    )
    return join_entries_with_reports(watchlists, reports).select(
        *("watchlist_id", "pos", "symbol"),
        row_number.alias("place"),
        *("latest_price", "short_term", "long_term", "rsi", "confidence"),
    )


def rank_by_timeframe(
    watchlists: DataFrame,
    reports: DataFrame,
    timeframes: Sequence[str] = TIMEFRAMES,
    scoring: ScoringProfile = AS_WRITTEN,
) -> DataFrame:
    """Rank `join_entries_with_reports` rows once per timeframe, by its label, then confidence."""
    timeframe = F.col("timeframe")
    label = F.when(timeframe == "short_term", F.col("short_term")).when(
        timeframe == "long_term", F.col("long_term")
    )
    rank_window = Window.partitionBy("watchlist_id", "timeframe").orderBy(
        scoring.label_rank(F.col("label")), *_confidence_sort_keys()
    )
    return (
        join_entries_with_reports(watchlists, reports)
        .withColumn("timeframe", F.explode(F.lit(list(timeframes))))
        .withColumn("label", label)
        .withColumn("place", F.row_number().over(rank_window))
    )


def rank(
    watchlists: DataFrame,
    reports: DataFrame,
    timeframes: Sequence[str] = TIMEFRAMES,
    scoring: ScoringProfile = AS_WRITTEN,
) -> DataFrame:
    """Rank each watchlist's entries by investment potential.

    The 'both' timeframe uses the same ordering as `rank_by_confidence`.
    """
    return rank_by_timeframe(watchlists, reports, timeframes, scoring).select(
        "watchlist_id", "timeframe", "pos", "symbol", "label", "confidence", "place"
    )


def top_picks(watchlists: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each watchlist's highest-confidence entry that has ticks, with its reason codes."""
    pick = F.struct("symbol", "short_term", "confidence", "latest_price", "reasons")
    return (
        join_on_symbol(explode_entries(watchlists), reports)
        .groupBy("watchlist_id")
        .agg(F.min_by(pick, F.struct(*_confidence_sort_keys())).alias("pick"))
        .select("watchlist_id", "pick.*")
    )


def ranking_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two `rank_by_confidence` results for the same watchlists to compare their rankings."""
    previous_ranking = before.select(
        "watchlist_id",
        "pos",
        F.col("place").alias("place_before"),
        F.col("short_term").alias("short_term_before"),
    )
    return after.join(previous_ranking, ["watchlist_id", "pos"]).select(
        *("watchlist_id", "pos", "symbol", "place_before", "short_term_before"),
        *("place", "short_term", "long_term", "confidence", "latest_price"),
    )


def _confidence_sort_keys() -> list[Column]:
    return [-F.coalesce("confidence", F.lit(0)), F.col("pos")]
