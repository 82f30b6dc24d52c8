"""Scores, labels and reports derived from technical indicators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.distributed.ordering import with_global_rank
from tickwright.functions.indicators import NEUTRAL_RSI, STANDARD_MACD
from tickwright.functions.numeric import from_units
from tickwright.functions.scoring import (
    AS_WRITTEN,
    CORRECTED,
    INSUFFICIENT_DATA,
    NO_DATA,
    RULES,
    ScoringProfile,
    reason_codes,
)
from tickwright.operators.history import (
    HISTORY_LENGTH,
    get_recent_prices,
    with_double_prices,
)
from tickwright.operators.series import PriceSeries
from tickwright.operators.snapshot import with_latest_indicators
from tickwright.sources.scratch import materialize

MIN_TICKS = 2
ADVICE_COLUMNS = ("score", "short_term", "long_term", "confidence")
REPORT_COLUMNS = (
    "symbol",
    "data_points",
    "latest_price",
    "short_term",
    "long_term",
    "confidence",
    "rsi",
    "macd",
    "ma7",
    "ma20",
    "ma50",
    "reasons",
    "error",
)


def indicator_defaults() -> dict[str, dict[str, Column]]:
    """Return the default column values that the scoring rules use for each missing indicator."""
    price, zero = F.col("price"), F.lit(0.0)
    return {
        "rsi": {"rsi": F.lit(NEUTRAL_RSI)},
        "ma": {"ma7": price, "ma20": price, "ma50": price},
        "macd": {
            "macd": zero,
            "macd_signal": zero,
            "previous_macd": zero,
            "previous_signal": zero,
        },
        "bands": {"bb_upper": price * 1.02, "bb_lower": price * 0.98},
    }


def with_advice(df: DataFrame, scoring: ScoringProfile = AS_WRITTEN) -> DataFrame:
    """Add per-rule points, the total score and advice, using defaults for missing indicators."""
    missing_columns = {
        name: default
        for defaults in indicator_defaults().values()
        for name, default in defaults.items()
        if name not in df.columns
    }
    return (
        df.withColumns(missing_columns)
        .withColumns(scoring.points())
        .withColumn("score", sum(map(F.col, RULES)))
        .withColumns(scoring.advice(F.col("score")))
    )


def with_report(
    histories: DataFrame, scoring: ScoringProfile = AS_WRITTEN
) -> DataFrame:
    """Add `REPORT_COLUMNS` from the `prices` array, which must be non-empty and oldest first."""
    has_min_ticks = F.size("prices") >= MIN_TICKS
    return with_advice(with_latest_indicators(histories), scoring).withColumns(
        {
            "data_points": F.size("prices"),
            "latest_price": F.when(has_min_ticks, F.col("price")),
            "short_term": F.when(has_min_ticks, F.col("short_term")).otherwise(
                INSUFFICIENT_DATA
            ),
            "long_term": F.when(has_min_ticks, F.col("long_term")).otherwise(
                INSUFFICIENT_DATA
            ),
            "confidence": F.when(has_min_ticks, F.col("confidence")).otherwise(0),
            "rsi": F.when(
                has_min_ticks, from_units(F.rint(F.col("rsi") * 100) / 10, 10)
            ),
            **{
                name: F.when(has_min_ticks, F.col(name))
                for name in ("macd", "ma7", "ma20", "ma50")
            },
            "reasons": F.when(has_min_ticks, reason_codes()).otherwise(
                F.lit(["INSUFFICIENT_DATA"])
            ),
            "error": F.lit(None).cast("string"),
        }
    )


def mark_missing_reports(df: DataFrame) -> DataFrame:
    """Mark unmatched rows as NO DATA after an outer join with reports."""
    return df.withColumn(
        "error", F.when(F.col("data_points").isNull(), "no_data")
    ).fillna({"data_points": 0, "short_term": NO_DATA, "long_term": NO_DATA})


def reports(
    writes: DataFrame,
    history_length: int = HISTORY_LENGTH,
    scoring: ScoringProfile = AS_WRITTEN,
) -> DataFrame:
    """Build a technical report per symbol in `writes` from its latest `history_length` ticks."""
    return with_report(get_recent_prices(writes, history_length), scoring).select(
        *REPORT_COLUMNS
    )


def reports_including_missing(
    symbols: DataFrame,
    writes: DataFrame,
    history_length: int = HISTORY_LENGTH,
    scoring: ScoringProfile = AS_WRITTEN,
) -> DataFrame:
    """Return `reports` plus a NO DATA row for each of the distinct `symbols` without ticks."""
    joined = reports(writes, history_length, scoring).join(
        symbols.select("symbol"), "symbol", "full"
    )
    return mark_missing_reports(joined).select(*REPORT_COLUMNS)


def market_ranking(
    reports: DataFrame, scoring: ScoringProfile = CORRECTED
) -> DataFrame:
    """Rank all reports from strong buy to strong sell, then by descending confidence and symbol."""
    output_columns = ("symbol", "latest_price", "short_term", "long_term", "confidence")
    sort_keys = (
        scoring.label_rank(F.col("short_term")),
        F.desc_nulls_last("confidence"),
        "symbol",
    )
    return with_global_rank(
        materialize(reports.select(*output_columns)), "place", *sort_keys
    )


def scores(writes: DataFrame, scoring: ScoringProfile = AS_WRITTEN) -> DataFrame:
    """Return each symbol's per-rule points and the resulting advice."""
    return with_advice(_get_latest_indicators(writes), scoring).select(
        "symbol", *RULES, *ADVICE_COLUMNS
    )


def corrected_scores(writes: DataFrame) -> DataFrame:
    """Return `scores` under the corrected rules, with the difference from the original score."""
    score_shift = F.col("score") - AS_WRITTEN.score()
    return with_advice(_get_latest_indicators(writes), CORRECTED).select(
        "symbol", *RULES, *ADVICE_COLUMNS, score_shift.alias("score_shift")
    )


def leave_one_out_scores(
    writes: DataFrame, scoring: ScoringProfile = AS_WRITTEN
) -> DataFrame:
    """Rescore each symbol with one indicator `missing` at a time and flag label changes."""
    defaults = indicator_defaults()
    masked_columns = {
        name: F.when(F.col("missing") == indicator, default).otherwise(F.col(name))
        for indicator, columns in defaults.items()
        for name, default in columns.items()
    }
    scenarios = (
        with_advice(_get_latest_indicators(writes), scoring)
        .withColumn("full_label", F.col("short_term"))
        .withColumn("missing", F.explode(F.lit(list(defaults))))
        .withColumns(masked_columns)
    )
    label_changed = F.col("short_term") != F.col("full_label")
    return with_advice(scenarios, scoring).select(
        "symbol", "missing", *ADVICE_COLUMNS, label_changed.alias("changed")
    )


def daily_close_scores(
    writes: DataFrame, scoring: ScoringProfile = CORRECTED
) -> DataFrame:
    """Compute advice from each symbol's latest daily closing prices instead of its latest ticks."""
    sort_keys = [name for name in ("ts", "seq") if name in writes.columns]
    daily_closes = (
        with_double_prices(writes)
        .groupBy("symbol", F.to_date("ts"))
        .agg(F.max(F.struct(*sort_keys, "price")).alias("close"))
        .select("symbol", "close.ts", "close.price")
    )
    # A symbol has one close per calendar day, so its closes always fit in a single array.
    closes_desc = F.sort_array(F.collect_list(F.struct("ts", "price")), asc=False)
    latest_closes = F.slice(closes_desc, 1, HISTORY_LENGTH)
    histories = (
        daily_closes.groupBy("symbol")
        .agg(
            F.reverse(latest_closes["price"]).alias("prices"),
            F.max("ts").alias("last_ts"),
        )
        .filter(F.size("prices") >= MIN_TICKS)
    )
    return with_advice(with_latest_indicators(histories), scoring).select(
        "symbol",
        F.size("prices").alias("day_count"),
        F.to_date("last_ts").alias("last_day"),
        F.col("price").alias("close_price"),
        *("rsi", "macd", "ma7", "ma20", "ma50"),
        *ADVICE_COLUMNS,
    )


def scored_series(writes: DataFrame, look_back: int = 0) -> PriceSeries:
    """Build a price series with indicators, corrected advice and `score_as_written` per tick.

    `scored` is false for a symbol's first tick, which has no previous tick to compare against.
    Downstream windows can read up to `look_back` preceding ticks.
    """
    series = PriceSeries.of(
        writes, STANDARD_MACD.memory + look_back
    ).with_all_indicators()
    return (
        series.with_columns(
            {**CORRECTED.points(), "scored": F.col("seen") >= MIN_TICKS}
        )
        .with_columns(
            {"score": sum(map(F.col, RULES)), "score_as_written": AS_WRITTEN.score()}
        )
        .with_columns(CORRECTED.advice(F.col("score")))
    )


def score_history(writes: DataFrame) -> DataFrame:
    """Return point-in-time advice (no look-ahead) for every tick except each symbol's first."""
    return (
        scored_series(writes)
        .ticks()
        .filter("scored")
        .select("symbol", "ts", "price", *ADVICE_COLUMNS, "score_as_written")
    )


def _get_latest_indicators(writes: DataFrame) -> DataFrame:
    return with_latest_indicators(
        get_recent_prices(writes).filter(F.size("prices") >= MIN_TICKS)
    )
