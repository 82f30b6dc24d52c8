"""Tests for tool call validation, dispatch and answer generation."""

import datetime as dt
import json
from collections import Counter

import pytest

from tests.odd_market import PRICE_PATTERNS, write_table, make_tick_rows
from tests.support import at, collect_by_key, records, run_sql
from tickwright.definitions import render_sql
from tickwright.functions.scoring import CORRECTED
from tickwright.operators import calls, history, signals
from tickwright.operators.answers import DISCLAIMER
from tickwright.plans import advisor
from tickwright.sources.inputs import read_input


@pytest.fixture(scope="module")
def report_of(odd_dir):
    """Return a function that looks up the non-null columns of a symbol's report."""
    reports = {
        row["symbol"]: row for row in run_sql(render_sql("symbol_reports"), odd_dir)
    }
    no_data = {"short_term": "NO DATA", "long_term": "NO DATA"}
    no_data |= {"data_points": 0, "error": "no_data"}

    def get_report(symbol):
        report = reports.get(symbol, {"symbol": symbol, **no_data})
        return {name: value for name, value in report.items() if value is not None}

    return get_report


def test_validates_arguments_and_applies_defaults(spark):
    # Synthetic inputs, several of them deliberately malformed.
    bad_input = ("bad_input", None, None, None)
    bad_limit = ("bad_limit", None, None, None)
    cases = [
        ("Get_Live_Price", "{", ("unknown_tool", None, None, None)),
        (calls.LIVE_PRICE, None, bad_input),
        (calls.LIVE_PRICE, '{"symbol": "a"} x', bad_input),
        (calls.LIVE_PRICE, '{"symbol": "a", "extra": NaN}', bad_input),
        (calls.COMPARE, '["both"]', bad_input),
        (calls.ANALYSIS, '{"Symbol": "a"}', ("bad_symbol", None, None, None)),
        (
            calls.PRICE_HISTORY,
            '{"symbol": 1, "limit": 0}',
            ("bad_symbol", None, None, None),
        ),
        (calls.PRICE_HISTORY, '{"symbol": "a", "limit": 5.0}', bad_limit),
        (calls.PRICE_HISTORY, '{"symbol": "a", "limit": 1e1}', bad_limit),
        (calls.PRICE_HISTORY, '{"symbol": "a", "limit": "5"}', bad_limit),
        (calls.PRICE_HISTORY, '{"symbol": "a", "limit": null}', bad_limit),
        (calls.PRICE_HISTORY, '{"symbol": "a", "limit": 2147483648}', bad_limit),
        (
            calls.PRICE_HISTORY,
            '{"symbol": "a", "limit": 2147483647}',
            ("ok", "A", 2**31 - 1, None),
        ),
        (calls.PRICE_HISTORY, '{"symbol": ""}', ("ok", "", 20, None)),
        (
            calls.LIVE_PRICE,
            '{"symbol": " straße ", "limit": 0}',
            ("ok", " STRASSE ", None, None),
        ),
        (calls.ANALYSIS, '{"symbol": 1, "symbol": "b"}', ("ok", "B", None, None)),
        (
            calls.COMPARE,
            '{"timeframe": "long_term", "symbol": "a"}',
            ("ok", None, None, "long_term"),
        ),
        (calls.COMPARE, '{"timeframe": "LONG_TERM"}', ("ok", None, None, "both")),
    ]
    calls_df = spark.createDataFrame(
        [case[:2] for case in cases], ["tool_name", "tool_input"]
    )
    result_df = calls.validate(calls_df).select(
        "status", "symbol", "row_limit", "timeframe"
    )
    assert list(map(tuple, result_df.collect())) == [case[2] for case in cases]


def test_analysis_returns_report_as_json(spark, odd_dir, report_of):
    analysis_calls = run_sql(
        f"SELECT call_id, symbol FROM ({render_sql('parsed_calls')}) "
        f"WHERE tool_name = '{calls.ANALYSIS}' AND symbol IS NOT NULL",
        odd_dir,
    )
    responses = collect_by_key(advisor.analysis_calls(spark, odd_dir), "call_id")
    assert len(responses) == len(analysis_calls)
    for call in analysis_calls:
        response, report = responses[call["call_id"]], report_of(call["symbol"])
        assert json.loads(response.pop("report_json")) == report
        assert response == {name: report.get(name) for name in response} | call


def test_dispatch_returns_tool_result_or_error_for_every_call(
    spark, odd_dir, odd_tables, report_of, split_above
):
    rows_by_call = {}
    for tool in ("live_price_calls", "price_history_calls", "compare_calls"):
        for row in run_sql(render_sql(tool), odd_dir):
            if row.get("ts"):
                row["ts"] = (
                    row["ts"].replace(tzinfo=dt.UTC).isoformat(timespec="microseconds")
                )
            non_null_fields = {
                name: value for name, value in row.items() if value is not None
            }
            rows_by_call.setdefault(non_null_fields.pop("call_id"), []).append(
                non_null_fields
            )
    split_above(20)
    responses = collect_by_key(advisor.tool_call_dispatch(spark, odd_dir), "call_id")

    assert len(responses) == len(odd_tables["tool_calls"])
    for call in odd_tables["tool_calls"]:
        result = responses[call["call_id"]]
        rows = rows_by_call.get(call["call_id"])
        response = json.loads(result["response"])
        if result["status"] != "ok":
            assert rows is None and response["error"] == result["status"]
        elif call["tool_name"] == calls.ANALYSIS:
            assert response == report_of(result["symbol"])
        elif call["tool_name"] == calls.PRICE_HISTORY:
            ticks = response.pop("history") or [{"pos": 0}]
            assert [tick | response for tick in ticks] == sorted(
                rows, key=lambda row: row["pos"]
            )
        elif call["tool_name"] == calls.COMPARE:
            assert response.pop("stocks") == list(map(report_of, response["symbols"]))
            assert [response] == rows
        else:
            assert [response] == rows


def test_max_limit_returns_full_history_and_sorts_other_symbols_separately(
    spark, odd_tables, tmp_path, split_above, monkeypatch
):
    call = {"question_id": 1, "called_at": at(0), "tool_name": calls.PRICE_HISTORY}
    limits = {"busy": calls.MAX_LIMIT, "rising": 3}
    inputs = [
        json.dumps({"symbol": symbol, "limit": limit})
        for symbol, limit in limits.items()
    ]
    rows = [
        call | {"call_id": call_id, "tool_input": text}
        for call_id, text in enumerate(inputs)
    ]
    write_table(tmp_path, "tool_calls", rows)
    write_table(tmp_path, "ticks", odd_tables["ticks"])
    write_table(tmp_path, "watchlists", [])
    split_above(400)
    sorted_symbols = []
    original_drop_superseded = history._drop_superseded

    def spy_drop_superseded(writes_df, *args):
        sorted_symbols.append({row["symbol"] for row in writes_df.collect()})
        return original_drop_superseded(writes_df, *args)

    with monkeypatch.context() as patch:
        patch.setattr(history, "_drop_superseded", spy_drop_superseded)
        history_df = advisor.price_history_calls(spark, str(tmp_path))
    assert sorted_symbols == [{"RISING"}, {"BUSY"}]
    timestamps = {
        tick["ts"] for tick in odd_tables["ticks"] if tick["symbol"] == "BUSY"
    }
    busy_df = history_df.filter("call_id = 0").select("pos", "ts")
    assert sorted(map(tuple, busy_df.collect())) == list(
        enumerate(sorted(timestamps), 1)
    )

    monkeypatch.setattr(calls, "MAX_RESPONSE_TICKS", 100)
    responses = dict(calls._build_history_responses(history_df).collect())
    error = {"symbol": "BUSY", "points": len(timestamps), "error": "response_too_large"}
    assert (
        json.loads(responses[0]) == error
        and len(json.loads(responses[1])["history"]) == 3
    )


def test_every_question_has_answer_consistent_with_symbol_report(
    spark, odd_dir, odd_tables
):
    answers = records(advisor.advisor_answers(spark, odd_dir))
    expected_call_counts = Counter(
        call["question_id"] for call in odd_tables["tool_calls"]
    )
    actual_call_counts = [
        (answer["question_id"], answer["calls"]) for answer in answers
    ]
    assert sorted(actual_call_counts) == sorted(expected_call_counts.items())
    assert {answer["recommendation"] for answer in answers} == {
        "BUY",
        "HOLD",
        "SELL",
        None,
    }

    reports = signals.reports(read_input(spark, odd_dir, "ticks"), scoring=CORRECTED)
    reports = collect_by_key(reports.filter("data_points > 1"), "symbol")
    for answer in answers:
        text = answer["answer"]
        report = reports.get(answer["symbol"])
        assert text.endswith(f"\n{DISCLAIMER}") and "null" not in text
        assert "short term" in text and "long term" in text
        if report is None or "was not looked up" in text:
            assert answer["recommendation"] is None and "no recommendation" in text
        else:
            assert answer["short_term"] == report["short_term"]
            action = report[answer["timeframe"]].split()[-1]
            assert f" term: {action}, with {report['confidence']}% confidence." in text


# Synthetic test data: each question maps to a watchlist ID followed by its tool calls.
CONVERSATIONS = {
    "How is flat?": (
        1,
        (calls.ANALYSIS, {"symbol": "rising"}),
        (calls.PRICE_HISTORY, {"symbol": "flat", "limit": 5}),
        (calls.COMPARE, {"timeframe": "long_term"}),
        ("get_dividends", {}),
    ),
    "PAIR this week?": (1, (calls.ANALYSIS, {"symbol": "pair"})),
    "PAIR for some months?": (1, (calls.ANALYSIS, {"symbol": "pair"})),
    "And PAIR?": (3, (calls.COMPARE, {"timeframe": "long_term"})),
    "where is spike trading": (1, (calls.COMPARE, {})),
    "Is a CRASH.B share cheap?": (
        1,
        *(
            (calls.LIVE_PRICE, {"symbol": symbol})
            for symbol in ("", "a", "crash", "crash.b")
        ),
    ),
    "What should I buy?": (2, (calls.COMPARE, {})),
}


@pytest.fixture(scope="module")
def answer_to(spark, tmp_path_factory):
    rows = []
    data_dir = tmp_path_factory.mktemp("conversations")
    for question_id, (question, (watchlist_id, *tool_calls)) in enumerate(
        CONVERSATIONS.items()
    ):
        base_row = {
            "question_id": question_id,
            "watchlist_id": watchlist_id,
            "question": question,
        }
        for tool, arguments in tool_calls:
            call = {
                "call_id": len(rows),
                "tool_name": tool,
                "tool_input": json.dumps(arguments),
            }
            rows.append(base_row | call | {"called_at": at(0)})
    watchlists = {
        1: ["FLAT", "X", "RISING"],
        2: ["FALLING", "FLAT"],
        3: ["RISING", "PAIR"],
    }
    write_table(data_dir, "tool_calls", rows)
    write_table(
        data_dir,
        "watchlists",
        [{"watchlist_id": n, "symbols": s} for n, s in watchlists.items()],
    )
    write_table(
        data_dir, "ticks", make_tick_rows(**PRICE_PATTERNS, A=[1.0, 2.0], I=[1.0, 2.0])
    )
    return collect_by_key(advisor.advisor_answers(spark, str(data_dir)), "question")


def test_answer_combines_all_tool_results_and_includes_indicators(answer_to):
    assert answer_to["How is flat?"]["answer"] == (
        "FLAT last traded at 100.00. Over its last 5 ticks, it went from 100.00 to 100.00. "
        "For the short term (1-7 days), FLAT looks like a hold. "
        "For the long term (1-6 months), it looks like a hold. "
        "Its RSI is 50.0 and its MACD 0.0000; "
        "its last 7, 20 and 50 prices average 100.00, 100.00 and 100.00. "
        "The signs: neither buying nor selling looks overdone; momentum is not strengthening; "
        "the price is at the bottom of its usual range. "
        "Recommendation for the long term: HOLD, with 0% confidence. "
        "On your watchlist, RISING ranks first of 2 for the long term and FLAT is number 2. "
        f"1 of 4 data requests failed.\n{DISCLAIMER}"
    )


def test_recommendation_uses_requested_timeframe(answer_to):
    questions = ["PAIR this week?", "PAIR for some months?", "And PAIR?"]
    assert [
        (answer_to[q]["symbol"], answer_to[q]["recommendation"]) for q in questions
    ] == [
        ("PAIR", "BUY"),
        ("PAIR", "HOLD"),
        ("PAIR", "HOLD"),
    ]


def test_no_recommendation_when_mentioned_symbol_was_not_looked_up(answer_to):
    answer = answer_to["where is spike trading"]
    assert (answer["symbol"], answer["recommendation"]) == ("SPIKE", None)
    assert answer["answer"].startswith("SPIKE was not looked up")


def test_symbols_match_whole_words_only(answer_to):
    assert answer_to["Is a CRASH.B share cheap?"]["symbol"] == "CRASH.B"


def test_top_ranked_symbol_is_not_a_buy_without_buy_signal(answer_to):
    answer = answer_to["What should I buy?"]
    assert (answer["symbol"], answer["recommendation"]) == ("FLAT", "HOLD")
    assert (
        "FLAT ranks first of 2 for the short term, but none of them is a buy"
        in answer["answer"]
    )
