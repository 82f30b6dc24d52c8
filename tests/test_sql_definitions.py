"""Tests that each batch job with a SQL definition returns the same rows as that SQL."""

import pytest

from tests.support import assert_same_rows, run_sql
from tickwright.catalog import BATCH_JOBS
from tickwright.definitions import get_statement_names, render_sql

DEFINED_JOBS = sorted(BATCH_JOBS.keys() & get_statement_names())


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_when_skewed_symbol_is_split(spark, odd_dir, split_above, name):
    split_above(400)
    expected = run_sql(render_sql(name), odd_dir)
    assert expected
    assert_same_rows(BATCH_JOBS[name](spark, odd_dir), expected)


@pytest.mark.parametrize(
    "name", ["publish_ticks", "technical_report", "signal_history", "risk_ranking"]
)
def test_job_matches_sql_on_sample_data(spark, sample_root, name):
    data_dir = sample_root / "sf0.001"
    expected = run_sql(render_sql(name), data_dir)
    assert_same_rows(BATCH_JOBS[name](spark, str(data_dir)), expected)
