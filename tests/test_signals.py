"""Tests for scoring rules, labels and reports using hand-written indicator values."""

import pytest
from pyspark.sql import functions as F

from tests.support import collect_by_key
from tickwright.functions.scoring import AS_WRITTEN, CORRECTED, RULES
from tickwright.operators.signals import with_advice
from tickwright.plans import analyser
from tickwright.sources.table import read_published


@pytest.mark.parametrize(
    ("scoring", "strong_sell"),
    [(AS_WRITTEN, "STRING SELL"), (CORRECTED, "STRONG SELL")],
)
def test_score_maps_to_labels_and_confidence(spark, scoring, strong_sell):
    advice = spark.range(-6, 5).withColumns(scoring.advice(F.col("id")))
    assert list(map(tuple, advice.collect())) == [
        (-6, strong_sell, "SELL", 100),
        (-5, strong_sell, "SELL", 100),
        (-4, strong_sell, "SELL", 80),
        (-3, strong_sell, "SELL", 60),
        (-2, "SELL", "SELL", 40),
        (-1, "SELL", "HOLD", 20),
        (0, "HOLD", "HOLD", 0),
        (1, "BUY", "HOLD", 20),
        (2, "BUY", "HOLD", 40),
        (3, "STRONG BUY", "HOLD", 60),
        (4, "STRONG BUY", "BUY", 80),
    ]


def test_macd_crossover_detection_and_points_differ_by_scoring_profile(spark):
    # previous_macd, previous_signal, macd, macd_signal, then expected points for each profile.
    cases = [
        (-1.0, 0.5, 2.0, 1.0, 0, 2),
        (0.2, 0.5, 2.0, 1.0, 1, 2),
        (-0.2, -0.5, 2.0, 1.0, 0, 1),
        (1.0, 0.5, 0.0, 0.4, -2, -2),
        (0.2, 0.5, 0.0, 0.4, -2, -1),
        (-0.2, -0.5, -1.0, -0.6, -1, -2),
        (0.0, 0.0, 0.3, 0.3, -1, -1),
    ]
    columns = [
        "previous_macd",
        "previous_signal",
        "macd",
        "macd_signal",
        "as_written",
        "corrected",
    ]
    df = spark.createDataFrame(cases, columns).withColumn("price", F.lit(10.0))
    for scoring in (AS_WRITTEN, CORRECTED):
        for row in with_advice(df, scoring).collect():
            assert row["macd_points"] == row[scoring.name]


def test_missing_indicators_score_neutral_except_macd(spark):
    scored = with_advice(spark.createDataFrame([(10.0,)], "price double")).first()
    assert [scored[rule] for rule in RULES] == [0, 0, 0, -1, 0]


def test_report_gives_reasons_or_error_for_each_requested_symbol(
    spark, odd_dir, tmp_path
):
    symbols = ["RISING", "SINGLE", "UNHEARD", "RISING"]
    analyser.technical_report(
        spark, odd_dir, str(tmp_path), symbols, length=2, corrected=True
    )
    report = collect_by_key(read_published(spark, str(tmp_path), "reports"), "symbol")

    def get_summary(symbol):
        return [
            report[symbol][name]
            for name in ("data_points", "short_term", "reasons", "error")
        ]

    assert report.keys() == set(symbols)
    assert get_summary("RISING") == [2, "BUY", ["RSI_NEUTRAL", "MACD_CROSS_UP"], None]
    assert get_summary("SINGLE") == [
        1,
        "INSUFFICIENT DATA",
        ["INSUFFICIENT_DATA"],
        None,
    ]
    assert get_summary("UNHEARD") == [0, "NO DATA", None, "no_data"]
