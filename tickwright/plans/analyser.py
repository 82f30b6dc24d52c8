"""Analyser jobs: indicators, scores, reports and watchlist rankings.

If `serving` is set to the consumer's output directory, jobs read ticks from its serving table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.indicators import (
    BAND_PERIOD,
    MA_LENGTHS,
    RSI_PERIOD,
    STANDARD_MACD,
    MacdSpans,
    ExponentialSmoothing,
)
from tickwright.functions.scoring import AS_WRITTEN, CORRECTED, ScoringProfile
from tickwright.operators import (
    history,
    indicator_table,
    indicators,
    signals,
    watchlists,
)
from tickwright.operators.history import HISTORY_LENGTH
from tickwright.operators.ingestion import read_ticks
from tickwright.sources.inputs import read_input
from tickwright.sources.scratch import new_scratch_folder
from tickwright.sources.table import publish


def history_tail(
    spark: SparkSession, data_dir: str, length: int = HISTORY_LENGTH
) -> DataFrame:
    """Return the latest ticks used to compute each symbol's advice, in chronological order."""
    return history.history_tail(read_input(spark, data_dir, "ticks"), length)


def moving_averages(
    spark: SparkSession, data_dir: str, lengths: Sequence[int] = MA_LENGTHS
) -> DataFrame:
    """Compute the short, medium and long moving averages at every tick."""
    return indicators.moving_averages(read_input(spark, data_dir, "ticks"), lengths)


def rsi_series(
    spark: SparkSession, data_dir: str, period: int = RSI_PERIOD
) -> DataFrame:
    """Compute the relative strength index at every tick."""
    return indicators.rsi(read_input(spark, data_dir, "ticks"), period)


def macd_series(
    spark: SparkSession,
    data_dir: str,
    fast: int = STANDARD_MACD.fast.span,
    slow: int = STANDARD_MACD.slow.span,
    signal: int = STANDARD_MACD.signal.span,
) -> DataFrame:
    """Compute the EMAs, MACD, signal line and histogram at every tick."""
    spans = MacdSpans(
        ExponentialSmoothing(fast),
        ExponentialSmoothing(slow),
        ExponentialSmoothing(signal),
    )
    return indicators.macd(read_input(spark, data_dir, "ticks"), spans)


def bollinger_bands(
    spark: SparkSession, data_dir: str, period: int = BAND_PERIOD
) -> DataFrame:
    """Compute the Bollinger bands at every tick."""
    return indicators.bollinger_bands(read_input(spark, data_dir, "ticks"), period)


def macd_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ticks where MACD crosses its signal line."""
    return indicators.macd_crossovers(read_input(spark, data_dir, "ticks"))


def volume_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume relative to its moving average, and on-balance volume, at every tick."""
    return indicators.volume_analysis(read_input(spark, data_dir, "ticks"))


def indicator_frame(
    spark: SparkSession, data_dir: str, length: int = HISTORY_LENGTH
) -> DataFrame:
    """Return each report's chart data: the latest ticks and the indicators computed over them."""
    return indicators.indicator_frames(read_input(spark, data_dir, "ticks"), length)


def indicator_table_incremental(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Incrementally update the indicator table in `loads` batches, split by arrival time."""
    output = output or new_scratch_folder(spark, "indicator_table")
    for batch in indicator_table.split_by_arrival(
        read_input(spark, data_dir, "ticks"), loads
    ):
        indicator_table.apply_load(batch, output)
    return indicator_table.read_indicators(spark, output)


def signal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's latest per-rule scores under the original rules."""
    return signals.scores(read_input(spark, data_dir, "ticks"))


def signal_scores_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's latest scores under the corrected rules, with the score difference."""
    return signals.corrected_scores(read_input(spark, data_dir, "ticks"))


def signal_without_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of each symbol's advice by leaving out one indicator at a time."""
    return signals.leave_one_out_scores(read_input(spark, data_dir, "ticks"))


def signal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the advice at every tick, for charts and backtests."""
    return signals.score_history(read_input(spark, data_dir, "ticks"))


def daily_close_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's advice from daily closing prices instead of individual ticks."""
    return signals.daily_close_scores(read_input(spark, data_dir, "ticks"))


def technical_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    symbols: Sequence[str] = (),
    length: int = HISTORY_LENGTH,
    corrected: bool = False,
    serving: str | None = None,
) -> DataFrame:
    """Write reports for `symbols`, or by default for all symbols that are listed or have ticks.

    Each report uses the symbol's latest `length` ticks.
    """
    writes = read_ticks(spark, data_dir, serving)
    if symbols:
        symbols_df = spark.createDataFrame(
            [(symbol,) for symbol in set(symbols)], "symbol string"
        )
        writes = writes.filter(F.col("symbol").isin(list(symbols)))
    else:
        symbols_df = read_input(spark, data_dir, "instruments")
    scoring = CORRECTED if corrected else AS_WRITTEN
    report = signals.reports_including_missing(symbols_df, writes, length, scoring)
    return publish(
        report, output or new_scratch_folder(spark, "technical_report"), "reports"
    )


def market_ranking(
    spark: SparkSession, data_dir: str, serving: str | None = None
) -> DataFrame:
    """Rank all symbols that are listed or have ticks, using the corrected rules."""
    instruments = read_input(spark, data_dir, "instruments")
    writes = read_ticks(spark, data_dir, serving)
    return signals.market_ranking(
        signals.reports_including_missing(instruments, writes, scoring=CORRECTED)
    )


def watchlist_compare(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    serving: str | None = None,
) -> DataFrame:
    """Write each watchlist's symbols and their advice, ranked by descending confidence."""
    ranking = watchlists.rank_by_confidence(
        *_load_watchlists_and_reports(spark, data_dir, serving)
    )
    return publish(
        ranking, output or new_scratch_folder(spark, "watchlist_compare"), "rankings"
    )


def watchlist_rank_by_timeframe(
    spark: SparkSession, data_dir: str, serving: str | None = None
) -> DataFrame:
    """Rank each watchlist for the short term, long term and both, using the advisor's ordering."""
    return watchlists.rank(*_load_watchlists_and_reports(spark, data_dir, serving))


def watchlist_rank_corrected(
    spark: SparkSession, data_dir: str, serving: str | None = None
) -> DataFrame:
    """Rank each watchlist from strong buy to strong sell under the corrected rules."""
    watchlists_df, reports = _load_watchlists_and_reports(
        spark, data_dir, serving, CORRECTED
    )
    return watchlists.rank(watchlists_df, reports, watchlists.TERMS, CORRECTED)


def top_pick(
    spark: SparkSession, data_dir: str, serving: str | None = None
) -> DataFrame:
    """Return each watchlist's top pick with its reason codes."""
    return watchlists.top_picks(*_load_watchlists_and_reports(spark, data_dir, serving))


def _load_watchlists_and_reports(
    spark: SparkSession,
    data_dir: str,
    serving: str | None,
    scoring: ScoringProfile = AS_WRITTEN,
) -> tuple[DataFrame, DataFrame]:
    reports = signals.reports(read_ticks(spark, data_dir, serving), scoring=scoring)
    return read_input(spark, data_dir, "watchlists"), reports
