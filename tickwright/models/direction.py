"""A classifier that predicts whether a price will be higher a few ticks later."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.distributed.ordering import value_position
from tickwright.distributed.segments import Segments, total
from tickwright.functions.indicators import NEUTRAL_RSI, RSI_PERIOD, STANDARD_MACD
from tickwright.functions.moves import clamp
from tickwright.operators.series import PriceSeries
from tickwright.sources.scratch import materialize

HORIZON_TICKS = 10

_FEATURE_COUNT = 11


def build_examples(tick_writes: DataFrame, horizon: int = HORIZON_TICKS) -> DataFrame:
    """Build features and a `rose` label for each tick that has a tick `horizon` ticks later.

    `later_ts` is the timestamp of that later tick.
    """
    series = PriceSeries.of(tick_writes, STANDARD_MACD.memory + horizon)
    rolling_sums = {
        side: series.rolling_sum(f"total_{side}", RSI_PERIOD)
        for side in ("gain", "loss")
    }
    series = series.with_columns(rolling_sums).with_all_indicators()
    example = F.struct(
        "ts", "price", "rsi", F.array(*_feature_columns()).alias("inputs")
    )
    return (
        series.with_columns({"case": series.earlier(example, horizon)})
        .ticks()
        .filter(F.col("case").isNotNull())
        .select(
            *("symbol", "case.ts", "case.rsi", "case.inputs"),
            F.col("ts").alias("later_ts"),
            (F.col("price") > F.col("case.price")).alias("rose"),
        )
    )


def train(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression.

    One neutral example per class is added so that fitting works on empty or single-class data.
    """
    prior_df = train_df.sparkSession.range(0, 2, 1, 1).select(
        F.lit([0.0] * _FEATURE_COUNT).alias("inputs"), (F.col("id") == 1).alias("rose")
    )
    examples = train_df.select("inputs", "rose").union(prior_df)
    examples = _with_features(examples).withColumn(
        "label", F.col("rose").cast("double")
    )
    return Pipeline(
        stages=[LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-5)]
    ).fit(examples)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add `p_rise`, the predicted probability of a price increase."""
    scored = model.transform(_with_features(df))
    return scored.select(*df.columns, vector_to_array("probability")[1].alias("p_rise"))


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC for the model and an RSI-only baseline."""
    scores = [F.col("p_rise").alias("model"), (F.col("rsi") / 100).alias("rsi")]
    score_counts = materialize(
        predictions.unpivot("rose", scores, "predictor", "score")
        .groupBy("predictor", "score")
        .agg(
            F.count_if("rose").alias("rises"),
            F.count_if(~F.col("rose")).alias("others"),
        )
    )
    segments = Segments.plan(
        score_counts, ["predictor"], ["score"], value_position(F.col("score") * 100)
    )
    pair_count = F.sum("rises").cast("double") * F.sum("others")
    return (
        segments.scan(segments.assign(score_counts), outscored=total(F.col("others")))
        .withColumn("wins", F.col("rises") * (F.col("outscored") - F.col("others") / 2))
        .groupBy("predictor")
        .agg(
            (F.sum("rises") + F.sum("others")).alias("cases"),
            F.try_divide(F.sum("wins"), pair_count).alias("auc"),
        )
    )


def _feature_columns() -> list[Column]:
    """Return indicator features, normalised to be comparable across symbols and within [-3, 3]."""
    gain, loss = F.col("gain"), F.col("loss")

    def scale_by_stddev(value: Column) -> Column:
        return clamp(value / F.greatest("bb_std", F.lit(0.01)), 3.0)

    return [
        F.col("rsi") / NEUTRAL_RSI - 1,
        *(
            scale_by_stddev(F.col("price") - F.col(ma_col))
            for ma_col in ("ma7", "ma20", "ma50")
        ),
        scale_by_stddev(F.col("macd")),
        scale_by_stddev(F.col("macd_hist")),
        F.signum("move"),
        ((gain > 0) & (loss == 0)).cast("double"),
        ((gain == 0) & (loss == 0) & (F.col("seen") > 1)).cast("double"),
        # When moves are only a few cents, the later price is often unchanged, which is not a rise.
        1 / (1 + (gain + loss) / RSI_PERIOD),
        1 / F.least("seen", F.lit(RSI_PERIOD)),
    ]


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("inputs"))
