"""Estimate scoring rule weights by ridge regression of forward returns on rule points."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.moves import clamp
from tickwright.functions.scoring import RULES
from tickwright.operators.backtests import compute_forward_returns

TERMS = ("constant", *RULES)


def fit_rule_weights(
    writes: DataFrame, horizon: int = 10, penalty: float = 1.0
) -> DataFrame:
    """Fit one weight per term: the predicted percent return per point over `horizon` ticks.

    The rules allow only 324 combinations of points. Spark aggregates the samples to a count and a
    sum per combination, which are sufficient statistics for the normal equations.
    """
    combinations = (
        compute_forward_returns(writes, [horizon], *RULES)
        .groupBy(*RULES)
        .agg(
            F.count("*").alias("cases"),
            F.sum(clamp(F.col("return_pct"))).alias("returns"),
        )
        .select("cases", "returns", F.lit(1), *RULES)
    )
    stats = np.array(combinations.collect(), dtype=float).reshape(-1, 2 + len(TERMS))
    counts = stats[:, 0]
    return_sums = stats[:, 1]
    features = stats[:, 2:]
    gram = (features.T * counts) @ features + penalty * np.eye(len(TERMS))
    weights = np.linalg.solve(gram, features.T @ return_sums)
    return writes.sparkSession.createDataFrame(
        [
            (term, float(weight), int(counts.sum()))
            for term, weight in zip(TERMS, weights)
        ],
        "term string, weight double, cases bigint",
    )
