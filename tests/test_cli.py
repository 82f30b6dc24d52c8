"""Tests for the command-line interface."""

import pytest

from tests import brute_force
from tickwright.catalog import JOBS
from tickwright.cli import main
from tickwright.sources.table import read_published


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert set(JOBS) <= set(help_tokens)


def test_passes_options_to_job_that_writes_its_own_tables(
    spark, odd_dir, tmp_path, capsys
):
    options = ["--symbols", "BUSY", "PAIR", "--length", "30", "--corrected"]
    main(["technical_report", "--input", odd_dir, "--output", str(tmp_path), *options])
    report_df = read_published(spark, str(tmp_path), "reports").select(
        "symbol", "data_points"
    )
    assert sorted(map(tuple, report_df.collect())) == [("BUSY", 30), ("PAIR", 2)]
    assert "BUSY" in capsys.readouterr().out


def test_technical_report_reads_ingested_serving_table(
    spark, odd_dir, odd_tables, tmp_path, split_above
):
    split_above(120)
    common_args = ["--input", odd_dir, "--output", str(tmp_path), "--show", "0"]
    main(["ingest_batches", *common_args])
    main(["technical_report", *common_args, "--serving", str(tmp_path)])

    served = brute_force.group_by_symbol(
        brute_force.build_serving_table(odd_tables["stream_batches"])
    )
    report_df = read_published(spark, str(tmp_path), "reports").filter(
        "data_points > 1"
    )
    assert set(
        map(tuple, report_df.select("symbol", "data_points", "latest_price").collect())
    ) == {
        (symbol, min(len(ticks), 100), ticks[-1]["price"])
        for symbol, ticks in served.items()
        if len(ticks) > 1
    }


def test_result_is_published_under_job_name_by_default(spark, odd_dir, tmp_path):
    main(
        ["history_tail", "--input", odd_dir, "--output", str(tmp_path), "--length", "1"]
    )
    result_df = read_published(spark, str(tmp_path / "results"), "history_tail")
    assert result_df.count() == result_df.select("symbol").distinct().count() > 0
