"""Anomaly detection and outlier capping for price moves."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ANOMALY_THRESHOLD_PCT = 1.0
# Moves are capped at this size before averaging, so one bad price cannot dominate.
MOVE_CAP_PCT = 5.0


def is_anomaly(
    pct_change: Column | str = "pct_change", threshold: float = ANOMALY_THRESHOLD_PCT
) -> Column:
    """Return whether the absolute change exceeds `threshold` percent; false for null and NaN."""
    return ((F.abs(pct_change) > threshold) & ~F.isnan(pct_change)).eqNullSafe(True)


def clamp(value: Column, limit: float = MOVE_CAP_PCT) -> Column:
    """Clamp `value` to the range `[-limit, limit]`, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
