"""Forecast a symbol's mean absolute move per tick on its next trading day."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.distributed.ordering import values_at_ranks
from tickwright.functions.moves import MOVE_CAP_PCT, clamp
from tickwright.functions.numeric import is_finite
from tickwright.operators.history import deduplicate_ticks

# Added before the log transform to avoid log(0) on days without movement.
_OFFSET_PCT = 0.05
# Weight of the configured volatility prior, expressed as a number of observed moves.
_PRIOR_MOVES = 10
_FEATURE_COUNT = 5


def cases(tick_writes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Build one example per symbol and day, with the mean absolute move as target `actual_pct`.

    Features use earlier days only.
    """
    daily_moves = (
        deduplicate_ticks(tick_writes)
        .filter(F.col("pct_change").isNotNull())
        .groupBy("symbol", F.to_date("ts").alias("trade_day"))
        .agg(
            F.avg(clamp(F.abs("pct_change"))).alias("actual_pct"),
            F.count("*").alias("moves"),
        )
    )
    # These windows process one row per day, regardless of the symbol's tick count.
    symbol_window = Window.partitionBy("symbol").orderBy("trade_day")
    history_window = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    move_count = F.coalesce(F.sum("moves").over(history_window), F.lit(0))
    historical_mean = F.try_divide(
        F.sum(F.col("actual_pct") * F.col("moves")).over(history_window), move_count
    )
    history_weight = move_count / (move_count + _PRIOR_MOVES)

    volatility = F.col("volatility")
    prior_pct = F.when(
        is_finite(volatility) & (volatility >= 0), clamp(100 * volatility)
    )
    features = [
        history_weight,
        history_weight * _log_move(historical_mean),
        history_weight * _log_move(F.lag("actual_pct").over(symbol_window)),
        (1 - history_weight) * _log_move(prior_pct),
        (1 - history_weight) * prior_pct.isNull().cast("double"),
    ]
    return daily_moves.join(instruments, "symbol", "left").select(
        *("symbol", "trade_day", "actual_pct"),
        F.array(*(F.coalesce(feature, F.lit(0.0)) for feature in features)).alias(
            "inputs"
        ),
    )


def train(train_df: DataFrame) -> PipelineModel:
    """Fit a Huber regression on log moves to approximate the median, which minimises absolute error.

    One neutral example is added so that fitting works even on empty data.
    """
    prior_df = train_df.sparkSession.range(0, 1, 1, 1).select(
        F.lit([0.0] * _FEATURE_COUNT).alias("inputs"),
        F.lit(_OFFSET_PCT).alias("actual_pct"),
    )
    examples = train_df.select("inputs", "actual_pct").union(prior_df)
    examples = _with_features(examples).withColumn(
        "label", _log_move(F.col("actual_pct"))
    )
    regression = LinearRegression(loss="huber", regParam=1e-4, maxIter=40, tol=1e-4)
    return Pipeline(stages=[regression]).fit(examples)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add `forecast_pct`, the predicted mean absolute move, clamped to [0, `MOVE_CAP_PCT`]."""
    forecast = F.least(F.exp("prediction") - _OFFSET_PCT, F.lit(MOVE_CAP_PCT))
    return model.transform(_with_features(df)).select(
        *df.columns, F.greatest(forecast, F.lit(0.0)).alias("forecast_pct")
    )


def quality(predictions: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute mean absolute error for the model and a baseline that predicts the training median."""
    actual = F.col("actual_pct")
    single_group_df = train_df.withColumn("all", F.lit(True))
    median_bounds = values_at_ranks(
        single_group_df, ["all"], actual, low=lambda n: n / 2, up=lambda n: (n + 1) / 2
    )
    median = median_bounds.agg(F.max((F.col("low") + F.col("up")) / 2)).first()[0]
    return predictions.agg(
        F.count("*").alias("cases"),
        F.avg(F.abs(actual - F.col("forecast_pct"))).alias("model_error"),
        F.avg(F.abs(actual - F.lit(median))).alias("baseline_error"),
    )


def _log_move(move_pct: Column) -> Column:
    return F.log(move_pct + _OFFSET_PCT)


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("inputs"))
