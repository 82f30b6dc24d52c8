"""Advisor jobs: answer tool calls and questions, and evaluate past answers.

If `serving` is set to the consumer's output directory, the tools read from its serving table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import answers, calls, hindsight, signals
from tickwright.operators.ingestion import read_ticks
from tickwright.sources.inputs import read_for_parsing, read_input
from tickwright.sources.scratch import materialize, new_scratch_folder
from tickwright.sources.table import publish


def live_price_calls(
    spark: SparkSession, data_dir: str, serving: str | None = None
) -> DataFrame:
    """Answer each live-price call with the latest stored tick for its symbol."""
    requests = _read_tool_requests(spark, data_dir, calls.LIVE_PRICE)
    return calls.live_prices(requests, read_ticks(spark, data_dir, serving))


def price_history_calls(
    spark: SparkSession, data_dir: str, serving: str | None = None
) -> DataFrame:
    """Answer each price-history call with the latest ticks for its symbol, oldest first."""
    requests = _read_tool_requests(spark, data_dir, calls.PRICE_HISTORY)
    ticks = calls.get_requested_ticks(requests, read_ticks(spark, data_dir, serving))
    return calls.price_histories(requests, ticks)


def analysis_calls(
    spark: SparkSession, data_dir: str, serving: str | None = None
) -> DataFrame:
    """Answer each analysis call with its symbol's report as JSON."""
    reports = signals.reports(read_ticks(spark, data_dir, serving))
    return calls.analyses(_read_tool_requests(spark, data_dir, calls.ANALYSIS), reports)


def compare_calls(
    spark: SparkSession, data_dir: str, serving: str | None = None
) -> DataFrame:
    """Answer each comparison call with the caller's watchlist, ranked for the given timeframe."""
    watchlists_df = read_input(spark, data_dir, "watchlists")
    reports = signals.reports(read_ticks(spark, data_dir, serving))
    return calls.build_comparisons(
        _read_tool_requests(spark, data_dir, calls.COMPARE), watchlists_df, reports
    )


def tool_call_dispatch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    serving: str | None = None,
) -> DataFrame:
    """Validate and route every tool call, then write its response or error as JSON."""
    responses = calls.dispatch(*_read_tool_inputs(spark, data_dir, serving))
    return publish(
        responses,
        output or new_scratch_folder(spark, "tool_call_dispatch"),
        "responses",
    )


def advisor_answers(
    spark: SparkSession, data_dir: str, serving: str | None = None
) -> DataFrame:
    """Answer each question in plain language, with outlooks, a recommendation and a disclaimer."""
    return answers.answer_questions(*_read_tool_inputs(spark, data_dir, serving))


def calls_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live-price call's point-in-time price, its staleness and its corrected value."""
    writes = read_input(spark, data_dir, "ticks")
    return hindsight.get_point_in_time_prices(
        _read_validated_calls(spark, data_dir), writes
    )


def advice_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the advice as of each analysis call with the price up to seven days later."""
    writes = read_input(spark, data_dir, "ticks")
    return hindsight.advice_outcomes(_read_validated_calls(spark, data_dir), writes)


def _read_validated_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return calls.validate(read_for_parsing(spark, data_dir, "tool_calls"))


def _read_tool_requests(spark: SparkSession, data_dir: str, tool: str) -> DataFrame:
    """Read the valid calls for `tool`, materialized so they are parsed only once."""
    return materialize(
        calls.filter_valid_calls(tool, _read_validated_calls(spark, data_dir)).drop(
            "question"
        )
    )


def _read_tool_inputs(
    spark: SparkSession, data_dir: str, serving: str | None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_for_parsing(spark, data_dir, "tool_calls"),
        read_ticks(spark, data_dir, serving),
        read_input(spark, data_dir, "watchlists"),
    )
