"""Backtest the recommendations and simple trading rules over the full price history."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.distributed.segments import WindowFrame, max_aggregate, min_aggregate
from tickwright.functions.indicators import STANDARD_MACD
from tickwright.functions.numeric import CENTS, percent_change, price_difference
from tickwright.functions.scoring import AS_WRITTEN, CORRECTED
from tickwright.operators.indicators import crossing_direction
from tickwright.operators.series import PriceSeries
from tickwright.operators.signals import scored_series

HORIZONS = (1, 10, 60)
SWEEP_LENGTHS = (7, 20, 50, 100)


def compute_forward_returns(
    writes: DataFrame, horizons: Sequence[int], *columns: str
) -> DataFrame:
    """Return `columns` and `return_pct` per `horizon` for scored ticks with a positive price."""
    series = scored_series(writes, look_back=max(horizons))
    sample = F.when(F.col("scored") & (F.col("price") > 0), F.struct("price", *columns))
    # The series can look back but not ahead, so each return is computed at the end of its horizon.
    lagged_samples = [
        F.struct(
            F.lit(horizon).alias("horizon"),
            series.earlier("case", horizon).alias("case"),
        )
        for horizon in horizons
    ]
    return (
        series.with_columns({"case": sample})
        .with_columns({"earlier": F.array(*lagged_samples)})
        .ticks()
        .select("price", F.inline("earlier"))
        .filter(F.col("case").isNotNull())
        .select(
            "horizon",
            *(f"case.{name}" for name in columns),
            percent_change(F.col("case.price"), F.col("price")).alias("return_pct"),
        )
    )


def score_backtest(writes: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Aggregate forward returns by scoring profile, horizon (in ticks) and score."""
    scores = [
        F.col("score").alias(CORRECTED.name),
        F.col("score_as_written").alias(AS_WRITTEN.name),
    ]
    return (
        compute_forward_returns(writes, horizons, "score", "score_as_written")
        .unpivot(["horizon", "return_pct"], scores, "profile", "score")
        .groupBy("profile", "horizon", "score")
        .agg(
            F.count("*").alias("cases"),
            F.count_if(F.col("return_pct") > 0).alias("rises"),
            F.count_if(F.col("return_pct") < 0).alias("falls"),
            F.avg("return_pct").alias("mean_return_pct"),
        )
    )


def label_runs(writes: DataFrame) -> DataFrame:
    """Return consecutive runs of the same short-term label, with their start and end prices."""
    series = scored_series(writes, look_back=1)
    lagged_score = series.earlier(F.when(F.col("scored"), F.col("score")))
    ticks = series.with_columns({"score_before": lagged_score}).rows.filter("scored")
    required_columns = ("own", "ts", "price", "short_term", "score_before")
    ticks = ticks.select(*series.segments.partition, *required_columns)

    prev_score = F.col("score_before")
    prev_label = F.when(
        prev_score.isNotNull(), CORRECTED.advice(prev_score)["short_term"]
    )
    run_start = F.when(
        ~prev_label.eqNullSafe(F.col("short_term")), F.struct("ts", "price")
    )
    # All ticks in a run share the same next run start, so it serves as the grouping key.
    return (
        series.segments.scan(ticks, next=min_aggregate(run_start, WindowFrame.LATER))
        .groupBy("symbol", "short_term", "next")
        .agg(
            F.min("ts").alias("started_at"),
            F.min_by("price", "ts").alias("start_price"),
            F.min_by("score_before", "ts").alias("score_before"),
            F.count("*").alias("tick_count"),
        )
        .select(
            *("symbol", "started_at", "short_term", prev_label.alias("previous_label")),
            *("tick_count", "start_price"),
            F.col("next.ts").alias("ended_at"),
            F.col("next.price").alias("end_price"),
        )
    )


def crossover_trades(writes: DataFrame) -> DataFrame:
    """Simulate buying one share when MACD crosses up and selling it when MACD crosses down.

    Returns one row per trade. Downward crossovers split a history into legs. Each leg has at most
    one trade, from its first upward crossover to its end, so no sequential position tracking is
    needed.
    """
    series = PriceSeries.of(writes, look_back=STANDARD_MACD.memory + 1).with_macd()
    ts = F.col("ts")
    price = F.col("price")
    direction = F.col("direction")
    ticks = (
        series.with_columns({"direction": crossing_direction()})
        .with_columns(
            {"opens_leg": (series.earlier(direction) == "down") | (F.col("seen") == 1)}
        )
        .rows.select(
            *series.segments.partition, "own", "ts", "price", "direction", "opens_leg"
        )
    )
    position_ticks = series.segments.scan(
        ticks,
        leg=max_aggregate(F.when(F.col("opens_leg"), ts)),
        last_up=max_aggregate(F.when(direction == "up", ts)),
    ).filter(F.col("last_up") >= F.col("leg"))
    entry_price = F.min_by(price, ts)
    exit_price = F.max(F.when(direction == "down", price))
    trades = position_ticks.groupBy("symbol", "leg").agg(
        F.min(ts).alias("entry_ts"),
        entry_price.alias("entry_price"),
        F.max(F.when(direction == "down", ts)).alias("exit_ts"),
        exit_price.alias("exit_price"),
        price_difference(entry_price, exit_price).alias("profit"),
        F.min(price).alias("lowest_price"),
    )
    return trades.drop("leg")


def moving_average_sweep(
    writes: DataFrame, window_sizes: Sequence[int] = SWEEP_LENGTHS
) -> DataFrame:
    """Backtest being long while the fast average exceeds the slow, per symbol and window pair."""
    series = PriceSeries.of(writes, look_back=max(window_sizes) + 1)
    rules = {
        f"long_{f}_{s}": (f, s) for f, s in combinations(sorted(set(window_sizes)), 2)
    }

    def is_long(fast: int, slow: int) -> Column:
        # Cross-multiply integers so that equal averages compare as exactly equal.
        scaled_fast_sum = F.col(f"sum_{fast}") * series.rolling_count(slow)
        return scaled_fast_sum > F.col(f"sum_{slow}") * series.rolling_count(fast)

    def summarize_rule(rule: str) -> Column:
        is_held = F.col(rule)
        was_held = F.col(f"was_{rule}").eqNullSafe(True)
        return F.struct(
            F.lit(rules[rule][0]).alias("fast_ticks"),
            F.lit(rules[rule][1]).alias("slow_ticks"),
            F.count_if(is_held).alias("long_ticks"),
            F.count_if(is_held & ~was_held).alias("entries"),
            (F.sum(F.when(was_held, F.col("move")).otherwise(0)) / CENTS).alias(
                "profit"
            ),
        )

    profits = F.col("outcomes.profit")
    return (
        series.with_columns(
            {f"sum_{n}": series.rolling_sum("total_cents", n) for n in window_sizes}
        )
        .with_columns({rule: is_long(*pair) for rule, pair in rules.items()})
        .with_columns({f"was_{rule}": series.earlier(rule) for rule in rules})
        .ticks()
        .groupBy("symbol")
        .agg(F.array(*map(summarize_rule, rules)).alias("outcomes"))
        .withColumn("winner", F.array_position(profits, F.array_max(profits)) - 1)
        .select("symbol", "winner", F.posexplode("outcomes").alias("rule", "outcome"))
        .select("symbol", "outcome.*", (F.col("rule") == F.col("winner")).alias("best"))
    )
