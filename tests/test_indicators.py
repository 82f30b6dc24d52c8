"""Tests for indicators against exact arithmetic, using edge-case prices and parameters."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.odd_market import PRICE_PATTERNS
from tests.support import assert_same_rows, at, collect_by_key, create_ticks_df, records
from tickwright.distributed.segments import Segments
from tickwright.functions.indicators import MacdSpans, ExponentialSmoothing
from tickwright.functions.numeric import nearest_cents
from tickwright.operators import history, indicators
from tickwright.operators.indicator_table import INDICATORS_LAYOUT, apply_load
from tickwright.operators.series import PriceSeries
from tickwright.operators.snapshot import with_latest_indicators

TICKS_SCHEMA = "symbol string, ts timestamp, seq long, price double"


def make_noisy_prices(count: int, seed: int = 0) -> list[float]:
    rng = random.Random(seed)
    return [
        round(50 + 5 * math.sin(step / 9) + rng.random(), 2) for step in range(count)
    ]


PRICES = {
    **PRICE_PATTERNS,
    "JUMPY": make_noisy_prices(150),
    "LIMIT": [9_999_999_999.99, 0.01, 9_999_999_999.98, -9_999_999_999.99]
    + [9_999_999_999.9] * 30,
    "TIED": [5.0, 5.0, 5.0, 5.01, 5.0],
}


def test_rolling_indicators_are_exact_for_custom_periods(spark, split_above):
    split_above(30)
    ticks = create_ticks_df(spark, **PRICES)
    join_keys = ["symbol", "ts"]
    actual = (
        indicators.moving_averages(ticks)
        .join(indicators.rsi(ticks, period=5), join_keys)
        .join(indicators.bollinger_bands(ticks, period=4), join_keys)
    )
    expected = [
        {"symbol": symbol, "ts": at(i)}
        | brute_force.compute_rolling_indicators(
            prices[: i + 1], rsi_period=5, band_period=4
        )
        for symbol, prices in PRICES.items()
        for i in range(len(prices))
    ]
    assert_same_rows(actual.select(*expected[0]), expected)


@pytest.mark.parametrize("spans", [(12, 26, 9), (2, 60, 30)])
def test_macd_of_long_segmented_series_matches_recurrence(spark, split_above, spans):
    prices = make_noisy_prices(6000)
    prices[1500] = 1e6
    split_above(700)
    macd_df = indicators.macd(
        create_ticks_df(spark, LONG=prices),
        MacdSpans(*map(ExponentialSmoothing, spans)),
    )
    actual = records(macd_df.orderBy("ts").select("macd", "macd_signal"))
    assert actual == brute_force.compute_macd(prices, *spans)


def test_rsi_is_neutral_without_losses_and_zero_with_only_losses(spark):
    ticks = create_ticks_df(
        spark, **{name: PRICE_PATTERNS[name] for name in ("FLAT", "RISING", "FALLING")}
    )
    actual = (
        indicators.rsi(ticks)
        .filter(F.col("ts") > at(0))
        .select("symbol", "rsi")
        .distinct()
    )
    assert sorted(map(tuple, actual.collect())) == [
        ("FALLING", 0),
        ("FLAT", 50),
        ("RISING", 50),
    ]


def test_latest_indicators_are_exact_including_sub_cent_prices(spark):
    histories = {
        name: prices[-100:] for name, prices in PRICES.items() if len(prices) > 1
    }
    histories |= {
        "FINE": [10.001, 10.009, 10.0333, 10.0167],
        "FINE_TIE": [0.004, 0.006] * 10,
    }
    df = spark.createDataFrame(
        list(histories.items()), "symbol string, prices array<double>"
    )
    actual = collect_by_key(with_latest_indicators(df), "symbol")
    for symbol, prices in histories.items():
        *_, previous, latest = brute_force.compute_macd(prices)
        expected = brute_force.compute_rolling_indicators(prices) | latest
        expected |= {
            "previous_macd": previous["macd"],
            "previous_signal": previous["macd_signal"],
        }
        assert {name: actual[symbol][name] for name in expected} == expected, symbol


def test_price_rounding_uses_exact_binary_value(spark):
    raw_prices = [(cents + 0.5) / 100 for cents in range(-300, 20_000)]
    df = spark.createDataFrame([(price,) for price in raw_prices], "raw double")
    actual = [row[0] for row in df.select(nearest_cents(F.col("raw"))).collect()]
    assert actual == [round(Fraction(price) * 100) for price in raw_prices]


@pytest.mark.parametrize("limit", [1, 7, 50, 120, 1000])
def test_latest_ticks_limit_is_applied_after_deduplication(spark, split_above, limit):
    rows = [("BUSY", at(step), step, float(step)) for step in range(300)]
    for symbol in ("BUSY", "ONE"):
        rows += [(symbol, at(299), len(rows) + n, -float(n)) for n in range(200)]
    raw_ticks = spark.createDataFrame(
        [*rows, ("QUIET", at(0), 5000, 1.0)], TICKS_SCHEMA
    )
    split_above(50)
    assert Segments.by_time(raw_ticks).crowded

    prices = [-199.0, *map(float, range(298, -1, -1))][:limit]
    expected = [("BUSY", age, price) for age, price in enumerate(prices)]
    expected += [("ONE", 0, -199.0), ("QUIET", 0, 1.0)]
    actual = history.get_latest_ticks(raw_ticks, limit).select("symbol", "age", "price")
    assert sorted(map(tuple, actual.collect())) == expected


def test_incremental_load_rewrites_only_rows_from_earliest_change(spark, tmp_path):
    first = [
        (symbol, at(2 * step), 10 * step + symbol_index, price)
        for symbol_index, symbol in enumerate(["LATE", "STALE", "UNTOUCHED"])
        for step, price in enumerate(make_noisy_prices(200, symbol_index))
    ]
    second = [("LATE", at(301), 5000, 99.0), ("LATE", at(320), 5001, 1.0)]
    second += [("STALE", at(20), 3, 7.0)]
    incremental_dir = str(tmp_path / "stepwise")
    full_load_dir = str(tmp_path / "at_once")
    for load in (first, second, second):
        apply_load(spark.createDataFrame(load, TICKS_SCHEMA), incremental_dir)

    table = INDICATORS_LAYOUT.at(spark, incremental_dir)
    _, upsert_dir = table.folders()
    upsert_stats = (
        spark.read.parquet(upsert_dir).groupBy("symbol").agg(F.min("ts"), F.count("*"))
    )
    assert list(map(tuple, upsert_stats.collect())) == [("LATE", at(301), 50)]

    apply_load(spark.createDataFrame(first + second, TICKS_SCHEMA), full_load_dir)
    assert_same_rows(
        table.read(), records(INDICATORS_LAYOUT.at(spark, full_load_dir).read())
    )


def test_each_load_is_read_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_row(row):
        rows_read.add(1)
        return row

    ticks = [
        ("A", at(step), step, price)
        for step, price in enumerate(make_noisy_prices(150))
    ]
    for load in (ticks[:70], ticks[70:]):
        rdd = spark.sparkContext.parallelize(load, 2).map(count_row)
        apply_load(spark.createDataFrame(rdd, TICKS_SCHEMA), str(tmp_path))
    assert (
        rows_read.value
        == len(ticks)
        == INDICATORS_LAYOUT.at(spark, str(tmp_path)).read().count()
    )


def test_incremental_load_handles_empty_input_redeliveries_duplicates_and_nulls(
    spark, tmp_path
):
    ticks = [
        ("A", at(step), step, price)
        for step, price in enumerate(make_noisy_prices(150))
    ]
    null_rows = [
        (None, at(5), 200, 1.0),
        ("TIMELESS", None, 201, 2.0),
        ("UNPRICED", at(5), 202, None),
    ]
    first = ticks[:70]
    second = 2 * ticks[50:] + null_rows
    incremental_dir = str(tmp_path / "stepwise")
    full_load_dir = str(tmp_path / "at_once")
    for load in ([], first, [], second):
        apply_load(spark.createDataFrame(load, TICKS_SCHEMA), incremental_dir)

    table = INDICATORS_LAYOUT.at(spark, incremental_dir)
    _, upsert_dir = table.folders()
    upsert_counts = spark.read.parquet(upsert_dir).groupBy("symbol").count()
    assert dict(upsert_counts.collect()) == {"A": 80, None: 1, "UNPRICED": 1}
    apply_load(spark.createDataFrame(ticks + null_rows, TICKS_SCHEMA), full_load_dir)
    assert_same_rows(
        table.read(), records(INDICATORS_LAYOUT.at(spark, full_load_dir).read())
    )


def test_invalid_parameters_raise_value_error(spark):
    ticks = create_ticks_df(spark, A=[1.0])
    for build in (
        lambda: indicators.rsi(ticks, 0),
        lambda: history.get_latest_ticks(ticks, 0),
    ):
        with pytest.raises(ValueError, match="at least 1"):
            build()
    with pytest.raises(ValueError, match="at least 2"):
        ExponentialSmoothing(1)


def test_full_series_matches_latest_snapshot_for_sub_cent_prices(spark):
    rng = random.Random(3)
    sub_cent_prices = [round(20 + rng.random() / 10, 5) for _ in range(70)]
    ticks = create_ticks_df(
        spark, TINY=[10.004, 10.001, 10.003, 10.0], FINE=sub_cent_prices
    )
    columns = [
        "symbol",
        "rsi",
        "ma7",
        "ma20",
        "ma50",
        "macd",
        "macd_signal",
        "bb_std",
        "bb_upper",
    ]
    latest = collect_by_key(
        with_latest_indicators(history.collect_price_arrays(ticks)).select(columns),
        "symbol",
    )
    series = (
        PriceSeries.of(ticks, 100)
        .with_all_indicators()
        .ticks()
        .orderBy("ts")
        .select(columns)
    )
    assert {row["symbol"]: row for row in records(series)} == latest
    assert latest["TINY"]["rsi"] == 25
