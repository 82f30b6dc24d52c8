"""Tests that jobs which compute statistics, iterate or train models handle empty input tables."""

import pytest

from tests.odd_market import write_table
from tickwright.catalog import JOBS
from tickwright.models.rule_weights import TERMS
from tickwright.sources.inputs import SCHEMAS


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        write_table(data_dir, table_name, [])
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "archive_compaction",
        "comovement_groups",
        "direction_classifier",
        "indicator_table_incremental",
        "similar_price_patterns",
        "stream_ingest",
        "symbol_clusters",
        "tool_call_dispatch",
        "volatility_forecast",
        "volatility_regimes",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []


def test_rule_weights_are_zero_without_training_samples(spark, empty_dir):
    weights = JOBS["signal_weights_fit"](spark, empty_dir).collect()
    assert list(map(tuple, weights)) == [(term, 0.0, 0) for term in TERMS]
