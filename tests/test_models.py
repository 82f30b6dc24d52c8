"""Tests for model examples against brute force, and model quality on held-out or synthetic data."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, at, collect_by_key, records, run_sql
from tickwright.definitions import render_sql
from tickwright.functions.scoring import RULES
from tickwright.models import direction, forecast, profiles, regimes
from tickwright.operators import indicators
from tickwright.plans import research
from tickwright.sources.inputs import read_input
from tickwright.sources.table import read_published


@pytest.fixture(scope="module")
def histories(odd_tables):
    return brute_force.group_by_symbol(
        brute_force.get_latest_ticks(odd_tables["ticks"])
    )


@pytest.fixture(scope="module")
def first_test_day(odd_tables):
    days = sorted({tick["ts"].date() for tick in odd_tables["ticks"]})
    return days[len(days) * 4 // 5]


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_classifier_scores_every_test_example(
    spark, odd_dir, histories, first_test_day
):
    predictions = research.direction_classifier(spark, odd_dir)
    expected = [
        {
            "symbol": symbol,
            "ts": tick["ts"],
            "rose": future["price"] > tick["price"],
            "valid": True,
        }
        for symbol, ticks in histories.items()
        for tick, future in zip(ticks, ticks[10:])
        if tick["ts"].date() >= first_test_day
    ]
    is_valid = F.col("p_rise").between(0, 1).alias("valid")
    assert_same_rows(predictions.select("symbol", "ts", "rose", is_valid), expected)


def test_classifier_auc_is_comparable_to_rsi_on_held_out_days(
    spark, sample_root, tmp_path
):
    data_dir = str(sample_root / "sf0.01")
    predictions = research.direction_classifier(spark, data_dir, str(tmp_path))
    rsi = indicators.rsi(read_input(spark, data_dir, "ticks"))
    examples = predictions.join(rsi, ["symbol", "ts"]).toPandas()
    model_auc, rsi_auc = (
        area_under_roc(examples[col], examples["rose"]) for col in ("p_rise", "rsi")
    )
    assert model_auc >= rsi_auc - 0.03

    metrics = collect_by_key(
        read_published(spark, str(tmp_path), "direction_quality"), "predictor"
    )
    assert metrics["model"]["auc"] == pytest.approx(model_auc, abs=1e-3)
    assert metrics["rsi"]["auc"] == pytest.approx(rsi_auc)


def test_features_do_not_leak_future_data(spark, odd_dir):
    raw_ticks, instruments = (
        read_input(spark, odd_dir, name) for name in ("ticks", "instruments")
    )
    cutoff = at(86_400).date()
    perturbed_ticks = raw_ticks.withColumns(
        {
            name: F.when(F.to_date("ts") >= cutoff, F.col(name) * 3).otherwise(
                F.col(name)
            )
            for name in ("price", "pct_change")
        }
    )

    def collect_features(ticks):
        direction_df = direction.build_examples(ticks).where(F.to_date("ts") < cutoff)
        forecast_df = forecast.cases(ticks, instruments).where(
            F.col("trade_day") <= cutoff
        )
        features = direction_df.select("symbol", "ts", "inputs").union(
            forecast_df.drop("actual_pct")
        )
        return records(features.select("symbol", "ts", F.posexplode("inputs")))

    assert_same_rows(collect_features(perturbed_ticks), collect_features(raw_ticks))


def test_rule_weights_match_ridge_regression(spark, odd_dir, split_above):
    examples = run_sql(
        f"""WITH series AS ({render_sql("whole_series")})
        SELECT 100 * (lead(price, 10) OVER (PARTITION BY id ORDER BY ts) - price) / price AS target,
            1 AS constant, {", ".join(RULES)}
        FROM ({render_sql("scored_series")}) WHERE corrected AND pos > 1
        QUALIFY price > 0 AND target IS NOT NULL""",
        odd_dir,
    )
    features = pd.DataFrame(examples)
    targets = features.pop("target").clip(-5, 5)
    weights, *_ = np.linalg.lstsq(
        np.vstack([features, np.eye(6)]), np.append(targets, np.zeros(6))
    )
    split_above(400)
    assert_same_rows(
        research.signal_weights_fit(spark, odd_dir),
        [
            {"term": t, "weight": w, "cases": len(examples)}
            for t, w in zip(features, weights.tolist())
        ],
    )


def test_forecast_covers_every_symbol_and_test_day(
    spark, odd_dir, histories, first_test_day
):
    daily_moves = {}
    for symbol, ticks in histories.items():
        for tick in ticks:
            if tick["pct_change"] is not None and tick["ts"].date() >= first_test_day:
                abs_move = min(abs(float(tick["pct_change"])), 5)
                daily_moves.setdefault((symbol, tick["ts"].date()), []).append(abs_move)
    expected = [
        {
            "symbol": symbol,
            "trade_day": day,
            "actual_pct": sum(moves) / len(moves),
            "valid": True,
        }
        for (symbol, day), moves in daily_moves.items()
    ]
    predictions = research.volatility_forecast(spark, odd_dir)
    is_valid = F.col("forecast_pct").between(0, 5)
    assert_same_rows(
        predictions.withColumn("valid", is_valid).drop("forecast_pct"), expected
    )


def test_forecast_outperforms_training_median_baseline(spark, sample_root, tmp_path):
    data_dir = str(sample_root / "sf0.01")
    predictions = research.volatility_forecast(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    metrics = read_published(spark, str(tmp_path), "forecast_quality").first()
    mae = (predictions["actual_pct"] - predictions["forecast_pct"]).abs().mean()
    assert metrics["model_error"] == pytest.approx(mae)
    assert mae < metrics["baseline_error"]
    assert (
        mae
        < (predictions["actual_pct"] - predictions["actual_pct"].median()).abs().mean()
    )


def test_risk_profile_clustering_is_near_optimal(spark, odd_dir, histories, tmp_path):
    expected = []
    for symbol, ticks in histories.items():
        valid_ticks = [tick for tick in ticks if tick["pct_change"] is not None]
        if len(valid_ticks) >= 20:
            abs_moves = np.abs([float(tick["pct_change"]) for tick in valid_ticks])
            volume = np.mean([max(tick["volume"] or 0, 0) for tick in valid_ticks])
            values = (
                abs_moves.clip(0, 5).mean(),
                (abs_moves > 1).mean(),
                math.log(1 + volume),
            )
            expected.append(
                {"symbol": symbol, **dict(zip(profiles.FEATURES, map(float, values)))}
            )
    clustered = research.symbol_clusters(spark, odd_dir, str(tmp_path))
    assert_same_rows(clustered.drop("cluster_no"), expected)

    symbols = clustered.toPandas()
    points = symbols[list(profiles.FEATURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    distances = np.linalg.norm(points[:, None] - points, axis=2)

    def compute_inertia(labels):
        return sum(
            points[labels == n].var(axis=0).sum() * (labels == n).sum()
            for n in set(labels)
        )

    seed_sets = combinations(range(len(points)), profiles.NUM_PROFILES)
    min_inertia = min(
        compute_inertia(distances[list(seeds)].argmin(axis=0)) for seeds in seed_sets
    )
    assert compute_inertia(symbols["cluster_no"].to_numpy()) <= 1.25 * min_inertia
    assert (
        read_published(spark, str(tmp_path), "profile_centres").count()
        == profiles.NUM_PROFILES
    )
    assert read_published(spark, str(tmp_path), "profile_scaling").count() == 3


def test_synthetic_regimes_are_recovered_across_volatility_scales(spark, split_above):
    rng, rows = np.random.default_rng(5), []
    for symbol, scale, count in [
        ("BUSY", 0.2, 6000),
        ("TAME", 0.01, 1500),
        ("WILD", 2.0, 1500),
    ]:
        turbulent = np.arange(count) % 300 >= 200
        moves = rng.normal(size=count) * scale * np.where(turbulent, 4, 1)
        rows += zip(
            [symbol] * count, map(at, range(count)), moves.tolist(), turbulent.tolist()
        )
    ticks = spark.createDataFrame(rows, ["symbol", "ts", "pct_change", "truth"])
    unsplit_model = regimes.RegimeModel.fit(regimes.MoveSeries.of(ticks))
    split_above(1000)
    series = regimes.MoveSeries.of(ticks)
    model = regimes.RegimeModel.fit(series)
    assert model.scale[1] / model.scale[0] == pytest.approx(4, rel=0.2)
    assert model.stays.min() > 0.97
    assert (
        model.converged
        and not regimes.RegimeModel.fit(series, max_iterations=1).converged
    )
    assert [*model.scale, *model.stays] == pytest.approx(
        [*unsplit_model.scale, *unsplit_model.stays], rel=1e-10
    )

    labels = (
        model.label(series).drop("pct_change").join(ticks, ["symbol", "ts"]).toPandas()
    )
    is_correct = (labels["regime"] == "turbulent") == labels["truth"]
    assert (
        len(labels) == len(rows)
        and is_correct.groupby(labels["symbol"]).mean().min() > 0.95
    )
    for _, history in labels.sort_values("ts").groupby("symbol"):
        expected = reference_forward_pass(model, history["pct_change"].to_numpy())
        assert history["p_turbulent"].tolist() == pytest.approx(
            list(expected), abs=1e-6
        )


def reference_forward_pass(model, moves):
    p_stay_calm, p_stay_turbulent = model.stays
    probs = np.array([1 - p_stay_turbulent, 1 - p_stay_calm])
    for size in (abs(moves) / np.exp(np.log(abs(moves)).mean())).clip(
        *regimes.SIZE_RANGE
    ):
        probs = probs @ [
            [p_stay_calm, 1 - p_stay_calm],
            [1 - p_stay_turbulent, p_stay_turbulent],
        ]
        probs *= (1 + (size / model.scale) ** 2 / 6) ** -3.5 / model.scale
        probs /= probs.sum()
        yield probs[1]


def test_regimes_cover_every_tick_and_label_flat_prices_calm(spark, odd_dir, histories):
    labels = records(research.volatility_regimes(spark, odd_dir))
    ticks = sorted(
        (symbol, tick["ts"]) for symbol in histories for tick in histories[symbol]
    )
    assert sorted((label["symbol"], label["ts"]) for label in labels) == ticks
    assert all(0 <= label["p_turbulent"] <= 1 for label in labels)
    assert {label["regime"] for label in labels if label["symbol"] == "FLAT"} == {
        "calm"
    }
