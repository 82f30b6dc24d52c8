"""Tests for sketches, sigma clipping and similarity search against exact results."""

import datetime as dt
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, at, records
from tickwright.operators import risk, sketches
from tickwright.plans import audits, markets
from tickwright.sources.inputs import read_input
from tickwright.sources.table import read_published


@pytest.fixture(scope="module")
def histories(odd_tables):
    return brute_force.group_by_symbol(
        brute_force.get_latest_ticks(odd_tables["ticks"])
    )


@pytest.fixture(scope="module")
def crowded_day(spark):
    """Return 200,000 ticks for one day, with symbol cardinality far above any sketch's capacity."""
    row_id = F.col("id")
    symbol = (
        F.when(row_id % 3 == 0, "BUSY")
        .when(row_id % 99 == 1, "ÉTÉ")
        .when(row_id % 201 == 2, "RARE")
        .otherwise(row_id.cast("string"))
    )
    return spark.range(0, 200_000, 1, 8).select(
        symbol.alias("symbol"),
        F.timestamp_millis(row_id).alias("ts"),
        (row_id * 7919 % 200_000 / 10_000).alias("pct_change"),
    )


def test_quantiles_are_within_rank_error_bound(spark, odd_dir, histories):
    moves = {}
    for tick in (tick for ticks in histories.values() for tick in ticks):
        if tick["pct_change"] is not None:
            for period in (f"{tick['ts']:%Y-%m-%d}", "all"):
                moves.setdefault(period, []).append(abs(float(tick["pct_change"])))
    quantiles = records(markets.approx_move_quantiles(spark, odd_dir))
    assert len(quantiles) == 4 * len(moves)
    for quantile in quantiles:
        sizes = sorted(moves[quantile["period_key"]])
        rank = len(sizes) * quantile["permille"] / 1000
        error = len(sizes) / 2000 + 1
        assert quantile["moves"] == len(sizes)
        assert bisect_left(sizes, quantile["move_pct"]) <= rank + error
        assert bisect_right(sizes, quantile["move_pct"]) >= rank - error


def test_sketches_stay_accurate_at_high_cardinality(crowded_day):
    for quantile in sketches.move_quantiles(crowded_day).collect():
        assert quantile["move_pct"] * 10_000 == pytest.approx(
            200 * quantile["permille"], abs=100
        )

    counts = Counter(row["symbol"] for row in crowded_day.select("symbol").collect())
    estimates = sketches.estimate_distinct_counts(
        sketches.daily_sketches(crowded_day)
    ).first()
    assert estimates["symbols_day"] == pytest.approx(len(counts), rel=0.05)
    assert estimates["ticks_day"] == pytest.approx(200_000, rel=0.05)

    heavy_hitters = dict(
        sketches.find_heavy_hitters(crowded_day)
        .select("symbol", "estimated_rows")
        .collect()
    )
    assert heavy_hitters == pytest.approx(
        {symbol: counts[symbol] for symbol in ("BUSY", "ÉTÉ")}, abs=1000
    )


def test_distinct_counts_roll_up_from_stored_daily_sketches(
    spark, odd_dir, odd_tables, tmp_path
):
    ticks = {(tick["symbol"], tick["ts"]) for tick in odd_tables["ticks"]}
    estimates = records(audits.approx_active_symbols(spark, odd_dir, str(tmp_path)))
    assert sorted(row["trade_day"] for row in estimates) == sorted(
        {ts.date() for _, ts in ticks}
    )
    assert read_published(spark, str(tmp_path), "daily_sketches").count() == len(
        estimates
    )
    for row in estimates:
        for name, days in {
            "symbols_day": 1,
            "symbols_week": 7,
            "symbols_ever": 999,
        }.items():
            cutoff = row["trade_day"] - dt.timedelta(days)
            symbols = {
                symbol for symbol, ts in ticks if cutoff < ts.date() <= row["trade_day"]
            }
            assert row[name] == len(symbols)


def test_heavy_hitters_include_all_frequent_and_no_rare_symbols(
    spark, odd_dir, odd_tables
):
    counts = Counter(
        (tick["ts"].date(), tick["symbol"]) for tick in odd_tables["ticks"]
    )
    day_totals = Counter(tick["ts"].date() for tick in odd_tables["ticks"])
    actual = {
        tuple(row[:2]): row
        for row in audits.approx_heavy_symbols(spark, odd_dir).collect()
    }
    assert actual.keys() >= {
        key for key, count in counts.items() if count >= day_totals[key[0]] / 100
    }
    for key, row in actual.items():
        assert (
            row["day_rows"] == day_totals[key[0]]
            and counts[key] >= row["day_rows"] / 200
        )
        assert abs(row["estimated_rows"] - counts[key]) <= row["day_rows"] / 200


def sigma_clip(symbol, moves):
    sample, iterations = [Fraction(str(move)) for move in moves], 0
    while True:
        mean, variance = statistics.mean(sample), statistics.variance(sample)
        inliers = [move for move in sample if (move - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(sample):
            counts = {"moves": len(moves), "kept": len(sample), "rounds": iterations}
            return {
                "symbol": symbol,
                **counts,
                "mean_pct": float(mean),
                "std_pct": variance**0.5,
            }
        sample, iterations = inliers, iterations + 1


@pytest.mark.parametrize("edge_moves", [8, risk.EDGE_MOVES])
def test_clipping_matches_exact_arithmetic(spark, odd_dir, histories, edge_moves):
    moves = {
        symbol: [tick["pct_change"] for tick in ticks if tick["pct_change"] is not None]
        for symbol, ticks in histories.items()
    }
    raw_ticks = read_input(spark, odd_dir, "ticks")
    expected = [
        sigma_clip(symbol, values)
        for symbol, values in moves.items()
        if len(values) > 1
    ]
    assert_same_rows(risk.clipped_volatility(raw_ticks, edge_moves), expected)


def test_clipping_has_inclusive_three_sigma_bound_and_no_iteration_limit(spark):
    moves = {
        "EDGE": [0.0] * 17 + [0.3, -0.3],
        "ONION": [0.0] * 30 + [3**power / 10_000 for power in range(24)],
    }
    rows = [
        (symbol, at(n), move)
        for symbol in moves
        for n, move in enumerate(moves[symbol])
    ]
    ticks = spark.createDataFrame(
        rows, "symbol string, ts timestamp, pct_change double"
    )
    expected = [sigma_clip(*pair) for pair in moves.items()]
    assert [row["rounds"] for row in expected] == [0, 24]
    assert_same_rows(risk.clipped_volatility(ticks, edge_moves=10), expected)


def test_similar_patterns_match_exact_nearest_neighbours(spark, odd_dir, histories):
    recent_prices = {
        symbol: np.array([float(tick["price"]) for tick in ticks[-20:]])
        for symbol, ticks in histories.items()
    }
    patterns = {
        s: (p - p.mean()) / p.std()
        for s, p in recent_prices.items()
        if len(p) == 20 and np.ptp(p)
    }
    actual = records(markets.similar_price_patterns(spark, odd_dir))
    pairs = {(row["symbol"], row["neighbour"]) for row in actual}
    assert len(pairs) == len(actual) == 5 * len(patterns)
    for row in actual:
        query = patterns[row["symbol"]]
        distances = {
            s: np.linalg.norm(query - p)
            for s, p in patterns.items()
            if s != row["symbol"]
        }
        assert row["distance"] == pytest.approx(distances[row["neighbour"]], abs=1e-7)
        sorted_distances = sorted(distances.values())
        assert row["distance"] == pytest.approx(
            sorted_distances[row["place"] - 1], abs=1e-7
        )
