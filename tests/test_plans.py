"""Tests for the physical plans of performance-critical jobs."""

import re

import pytest

from tickwright.catalog import BATCH_JOBS


@pytest.fixture
def plan_of(spark, odd_dir, shuffled_joins, capsys):
    def explain(name: str) -> str:
        BATCH_JOBS[name](spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ["moving_averages", "signal_history", "signal_scores"])
def test_indicators_shuffle_once_prune_columns_and_avoid_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1
    assert (
        "ReadSchema: struct<seq:bigint,symbol:string,ts:timestamp,price:decimal(12,2)>"
        in plan
    )
    assert not re.search("Python|Pandas|Arrow", plan)


def test_skewed_symbol_is_split_without_extra_shuffle(plan_of, split_above):
    split_above(400)
    (partitioning,) = re.findall(
        r"hashpartitioning\((.*?)\)", plan_of("signal_history")
    )
    assert re.findall(r"(\w+)#", partitioning) == ["symbol", "segment"]


@pytest.mark.parametrize("name", ["watchlist_rank_by_timeframe", "live_price_calls"])
def test_symbol_joins_are_salted_only_when_skewed(plan_of, split_above, name):
    assert "_salt" not in plan_of(name)
    split_above(5)
    assert re.search(r"hashpartitioning\(symbol#\d+, _salt#", plan_of(name))


@pytest.mark.parametrize("name", ["live_price_calls", "analysis_calls"])
def test_calls_are_not_reparsed_and_ticks_are_scanned_once(plan_of, name):
    plan = plan_of(name)
    assert "parseJson" not in plan and "tool_calls.parquet" not in plan
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1


def test_segmented_scan_does_not_recompute_input(plan_of, split_above):
    split_above(400)
    plan = plan_of("signal_runs")
    assert (
        "Scan parquet" not in plan
        and len(re.findall(r"^\(\d+\) Window", plan, re.M)) == 2
    )
