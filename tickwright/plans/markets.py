"""Market analytics jobs: bars, movers, risk, anomalies and co-movement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.functions.moves import ANOMALY_THRESHOLD_PCT
from tickwright.operators import anomalies, market, risk, similarity, sketches
from tickwright.sources.inputs import read_input
from tickwright.sources.scratch import materialize, new_scratch_folder
from tickwright.sources.table import publish


def daily_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily OHLC bars with VWAP and returns, partitioned by day."""
    output = output or new_scratch_folder(spark, "daily_bars")
    return publish(
        _load_daily_bars(spark, data_dir),
        output,
        "daily_bars",
        partition_by=["trade_day"],
    )


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancers, decliners, median return, volume and the advance-decline line."""
    return market.summarise_market(materialize(_load_daily_bars(spark, data_dir)))


def top_movers(
    spark: SparkSession, data_dir: str, length: int = market.TOP_MOVERS_LIMIT
) -> DataFrame:
    """Return each day's top gainers, top losers and most traded symbols."""
    instruments = read_input(spark, data_dir, "instruments")
    return market.top_movers(_load_daily_bars(spark, data_dir), instruments, length)


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trading activity by hour, day, month and year, with a grand total."""
    return market.activity_rollup(read_input(spark, data_dir, "ticks"))


def watchlist_daily_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist's performance as an equal-weight daily index."""
    watchlists_df = read_input(spark, data_dir, "watchlists")
    return market.watchlist_index(
        watchlists_df, materialize(_load_daily_bars(spark, data_dir))
    )


def risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols by descending risk, with volatility, tail move and maximum drawdown."""
    instruments = read_input(spark, data_dir, "instruments")
    return risk.risk_ranking(read_input(spark, data_dir, "ticks"), instruments)


def clipped_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's typical move range, an alternative to a global anomaly threshold."""
    return risk.clipped_volatility(read_input(spark, data_dir, "ticks"))


def approx_move_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of move size per day and overall, to calibrate the anomaly threshold."""
    return sketches.move_quantiles(read_input(spark, data_dir, "ticks"))


def volatility_scaled_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = ANOMALY_THRESHOLD_PCT
) -> DataFrame:
    """Find stored moves exceeding `threshold` percent and scale them by instrument volatility."""
    instruments = read_input(spark, data_dir, "instruments")
    return anomalies.detect_scaled_anomalies(
        read_input(spark, data_dir, "ticks"), instruments, threshold
    )


def anomaly_aftermath(
    spark: SparkSession, data_dir: str, seconds: int = anomalies.AFTERMATH_SECONDS
) -> DataFrame:
    """Measure price changes just after each anomaly to separate lasting and transient moves."""
    return anomalies.measure_anomaly_impact(
        read_input(spark, data_dir, "ticks"), seconds
    )


def watchlist_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between symbols that share a watchlist."""
    watchlists_df = read_input(spark, data_dir, "watchlists")
    return similarity.watchlist_correlations(
        watchlists_df, read_input(spark, data_dir, "ticks")
    )


def comovement_groups(
    spark: SparkSession, data_dir: str, threshold: float = similarity.LINK_CORRELATION
) -> DataFrame:
    """Group correlated symbols into connected components to identify shared risk exposure."""
    return similarity.comovement_groups(
        watchlist_correlation(spark, data_dir), threshold
    )


def similar_price_patterns(
    spark: SparkSession, data_dir: str, neighbours: int = similarity.NEIGHBOURS
) -> DataFrame:
    """Find each symbol's nearest neighbours by recent price pattern."""
    return similarity.similar_patterns(read_input(spark, data_dir, "ticks"), neighbours)


def _load_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.daily_bars(read_input(spark, data_dir, "ticks"))
