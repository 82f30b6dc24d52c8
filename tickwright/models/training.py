"""Shared helpers for the predictive models: time-based train/test split and model persistence."""

from __future__ import annotations

import datetime
import math
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_test_day(writes: DataFrame) -> datetime.date:
    """Return the first day of the test set, which covers the last 20% of days with ticks."""
    # Safe to collect: at most one row per calendar day.
    days = sorted(day for (day,) in writes.select(F.to_date("ts")).distinct().collect())
    return days[-math.ceil(len(days) / 5)] if days else datetime.date.max


def save_model(model: PipelineModel, output_dir: str, name: str) -> str:
    """Save `model` to a new path under `output_dir` and return it. Earlier models are kept."""
    path = f"{output_dir}/models/{name}-{uuid.uuid4().hex}"
    model.save(path)
    return path
