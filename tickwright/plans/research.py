"""Jobs that backtest trading signals and train models on historical data."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.models import direction, forecast, profiles, regimes, rule_weights
from tickwright.models.training import first_test_day, save_model
from tickwright.operators import backtests, picks
from tickwright.sources.inputs import read_input
from tickwright.sources.scratch import materialize, new_scratch_folder
from tickwright.sources.table import publish


def signal_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, previous label and duration of each run of a short-term label."""
    return backtests.label_runs(read_input(spark, data_dir, "ticks"))


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both scoring profiles by measuring forward returns per score and horizon."""
    return backtests.score_backtest(read_input(spark, data_dir, "ticks"))


def crossover_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate trades that buy on bullish and sell on bearish MACD crossovers."""
    return backtests.crossover_trades(read_input(spark, data_dir, "ticks"))


def ma_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep pairs of moving-average window lengths to find the most profitable per symbol."""
    return backtests.moving_average_sweep(read_input(spark, data_dir, "ticks"))


def ranking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each watchlist's daily top-ranked symbol against holding the whole watchlist."""
    watchlists_df = read_input(spark, data_dir, "watchlists")
    tick_writes = read_input(spark, data_dir, "ticks")
    return picks.backtest_daily_picks(watchlists_df, tick_writes)


def signal_weights_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weight for each scoring rule as an alternative to the hard-coded points."""
    return rule_weights.fit_rule_weights(read_input(spark, data_dir, "ticks"))


def direction_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier for price rises ten ticks ahead, and score the held-out recent days."""
    output = output or new_scratch_folder(spark, "direction_classifier")
    tick_writes = read_input(spark, data_dir, "ticks")
    examples = materialize(direction.build_examples(tick_writes))
    test_start = first_test_day(tick_writes)

    model = direction.train(examples.filter(F.to_date("later_ts") < test_start))
    model_path = save_model(model, output, "direction")
    test_df = examples.filter(F.to_date("ts") >= test_start)
    predictions = direction.predict(PipelineModel.load(model_path), test_df)
    metrics = direction.evaluate(predictions).withColumn(
        "model_path", F.lit(model_path)
    )
    publish(metrics, output, "direction_quality")
    return predictions.select("symbol", "ts", "rose", "p_rise")


def volatility_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a next-day volatility model, and forecast each symbol's held-out recent days."""
    output = output or new_scratch_folder(spark, "volatility_forecast")
    tick_writes = read_input(spark, data_dir, "ticks")
    examples = materialize(
        forecast.cases(tick_writes, read_input(spark, data_dir, "instruments"))
    )
    is_test = F.col("trade_day") >= first_test_day(tick_writes)

    train_df = examples.filter(~is_test)
    model_path = save_model(forecast.train(train_df), output, "volatility")
    predictions = forecast.predict(
        PipelineModel.load(model_path), examples.filter(is_test)
    )
    metrics = forecast.quality(predictions, train_df).withColumn(
        "model_path", F.lit(model_path)
    )
    publish(metrics, output, "forecast_quality")
    return predictions.select("symbol", "trade_day", "actual_pct", "forecast_pct")


def symbol_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the symbols into five risk profiles, and save the centroids and feature scaling."""
    output = output or new_scratch_folder(spark, "symbol_clusters")
    features = materialize(
        profiles.build_features(read_input(spark, data_dir, "ticks"))
    )
    model = profiles.RiskProfiles.fit(features)
    publish(model.scaling_table(spark), output, "profile_scaling")
    publish(model.centre_table(spark), output, "profile_centres")
    return model.assign(features)


def volatility_regimes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a model of hidden low- and high-volatility regimes, then label every tick."""
    output = output or new_scratch_folder(spark, "volatility_regimes")
    moves = regimes.MoveSeries.of(read_input(spark, data_dir, "ticks"))
    model_df = publish(
        regimes.RegimeModel.fit(moves).to_table(spark), output, "regime_model"
    )
    return regimes.RegimeModel.from_table(model_df).label(moves)
