"""Small test cases with hand-computed expected results, independent of the SQL definitions."""

import json
from decimal import Decimal

import pytest

from tests.odd_market import PRICE_PATTERNS, write_table, make_tick_rows
from tests.support import at
from tickwright.catalog import JOBS

SECONDS_PER_DAY = 86_400


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables and sorts its rows by `order_by`."""

    def run_job(job_name: str, order_by: str, **tables: list[dict]) -> list[tuple]:
        for name, rows in tables.items():
            write_table(tmp_path / job_name, name, rows)
        result = JOBS[job_name](spark, str(tmp_path / job_name)).collect()
        return [
            tuple(row)
            for row in sorted(result, key=lambda r: [r[c] for c in order_by.split()])
        ]

    return run_job


def write(seq, second, price, pct_change=None, arrival=None, symbol="A"):
    tick = {
        "seq": seq,
        "symbol": symbol,
        "ts": at(second),
        "price": Decimal(str(price)),
    }
    return tick | {
        "pct_change": pct_change and Decimal(str(pct_change)),
        "arrived_at": at(arrival or second),
    }


def make_tool_calls(tool_name, *call_seconds):
    """Build synthetic tool calls for symbol A, using each call's time in seconds as its ID."""
    base_call = {
        "question_id": 1,
        "tool_name": tool_name,
        "tool_input": json.dumps({"symbol": "a"}),
    }
    return [
        base_call | {"call_id": second, "called_at": at(second)}
        for second in call_seconds
    ]


def watchlists(*symbol_lists):
    return [
        {"watchlist_id": watchlist_id, "symbols": symbols}
        for watchlist_id, symbols in enumerate(symbol_lists)
    ]


def test_anomaly_aftermath_window_is_exactly_one_minute(run):
    moves = [(0, 10, 2), (30, 11, -1.5), (60, 9, 1), (61, 10.5, 0.1), (200, 12, 3)]
    assert run(
        "anomaly_aftermath",
        "ts",
        ticks=[write(seq, *move) for seq, move in enumerate(moves)],
    ) == [
        ("A", at(0), 10, 2, 2, 1, 11, 9, 9, True),
        ("A", at(30), 11, -1.5, 2, 0, 10.5, 9, 10.5, False),
        ("A", at(200), 12, 3, 0, 0, None, None, None, None),
    ]


def test_price_as_of_uses_only_ticks_arrived_by_call_time(run):
    ticks = [
        write(1, 10, 5, arrival=12),
        write(2, 5, 4, arrival=15),
        write(3, 10, 6, arrival=30),
    ]
    calls = make_tool_calls("get_live_price", 11, 12, 20, 30)
    assert run("calls_price_as_of", "call_id", ticks=ticks, tool_calls=calls) == [
        (11, "A", None, None, None, None),
        (12, "A", at(10), 5, 2_000_000, 6),
        (20, "A", at(10), 5, 10_000_000, 6),
        (30, "A", at(10), 6, 20_000_000, 6),
    ]


def test_advice_outcome_uses_last_price_within_one_week(run):
    ticks = [write(1, 10, 8), write(2, 20, 8), write(3, 20 + 7 * SECONDS_PER_DAY, 10)]
    calls = make_tool_calls("get_technical_analysis", 5, 10, 20)
    # A flat price lies on its lower band (+1), and its MACD is not above the signal line (-1).
    assert run("advice_outcomes", "call_id", ticks=ticks, tool_calls=calls) == [
        (5, "A", 0, "NO DATA", None, None, 8, None),
        (10, "A", 1, "INSUFFICIENT DATA", 0, 8, 8, 0),
        (20, "A", 2, "HOLD", 0, 8, 10, 25),
    ]


def test_trades_enter_on_bullish_crossover_and_exit_on_bearish(run):
    # MACD minus its signal line: 0, 0, +0.13, +0.17, -0.17, +0.53, +0.87.
    ticks = make_tick_rows(A=[10, 10, 12, 11.5, 6, 20, 19])
    assert run("crossover_trades", "entry_ts", ticks=ticks) == [
        ("A", at(2), 12, at(4), 6, -6, 6),
        ("A", at(5), 20, None, None, None, 19),
    ]


def test_signal_run_ends_when_label_changes(run):
    # The spike scores on both trends (+3) and a crossover (+2), and breaks the upper band (-1).
    assert run(
        "signal_runs", "started_at", ticks=make_tick_rows(A=PRICE_PATTERNS["SPIKE"])
    ) == [
        ("A", at(1), "HOLD", None, 58, 100, at(59), 130),
        ("A", at(59), "STRONG BUY", "HOLD", 1, 130, None, None),
    ]


def test_strong_labels_rank_equal_to_hold_under_default_rules(run):
    watchlist_rows = watchlists(["CRASH", "RISING", None, "NONE", "SPIKE", "SINGLE"])
    tables = {"ticks": make_tick_rows(**PRICE_PATTERNS), "watchlists": watchlist_rows}
    ranked = run("watchlist_rank_by_timeframe", "timeframe place", **tables)
    # In watchlist order, the symbols score -2, +4, none, +2 and none.
    assert [row[3] for row in ranked] == [
        *("RISING", "CRASH", "SPIKE", "NONE", "SINGLE"),
        *("RISING", "SPIKE", "NONE", "SINGLE", "CRASH"),
        *("SPIKE", "RISING", "NONE", "SINGLE", "CRASH"),
    ]


def test_top_pick_is_first_highest_confidence_symbol_with_ticks(run):
    watchlist_rows = watchlists(
        ["NONE", "CRASH", "SPIKE"], ["NONE", "SINGLE"], ["NONE"]
    )
    reasons = [
        "RSI_OVERSOLD",
        "TREND_SHORT_DOWN",
        "TREND_LONG_DOWN",
        "MACD_CROSS_DOWN",
        "BAND_LOW",
    ]
    assert run(
        "top_pick",
        "watchlist_id",
        ticks=make_tick_rows(**PRICE_PATTERNS),
        watchlists=watchlist_rows,
    ) == [
        (0, "CRASH", "SELL", 40, 70, reasons),
        (1, "SINGLE", "INSUFFICIENT DATA", 0, None, ["INSUFFICIENT_DATA"]),
    ]


def test_backtest_counts_only_returns_after_pick_day(run):
    prices = {"A": [10, 10, 10, 30], "B": [10, 20, 30, 15]}
    ticks = [
        write(10 * day + ord(symbol), day * SECONDS_PER_DAY, price, symbol=symbol)
        for symbol in prices
        for day, price in enumerate(prices[symbol])
    ]
    watchlist_rows = watchlists(["A", "B", "A"])
    rows = run(
        "ranking_backtest",
        "timeframe trade_day",
        ticks=ticks,
        watchlists=watchlist_rows,
    )
    # B's MACD crosses above its signal line (+2) and stays there (+1), which rates BUY on a
    # timeframe of days and HOLD on a timeframe of months.
    assert [row[3:] for row in rows] == [
        ("A", "INSUFFICIENT DATA", 1, 100, 150),
        ("B", "HOLD", 1, 100, 187.5),
        ("B", "HOLD", 1, 100, 328.125),
        ("A", "INSUFFICIENT DATA", 1, 100, 150),
        ("B", "BUY", 1.5, 150, 187.5),
        ("B", "BUY", 0.5, 75, 328.125),
    ]


def test_session_progress_accumulates_in_ten_second_buckets(run):
    send_attempts = [
        (-3, 100.0, 200),
        (9.9, 102.0, 200),
        (10, 110.0, None),
        (1800, 110.0, 200),
    ]
    quotes = [
        {"quote_id": quote_id, "session_id": 1, "symbol": "A", "quoted_at": at(second)}
        | {"raw_price": price, "send_status": status}
        for quote_id, (second, price, status) in enumerate(send_attempts)
    ]
    tables = {
        "feed_quotes": quotes,
        "feed_sessions": [{"session_id": 1, "started_at": at(0)}],
        "instruments": [{"symbol": "A", "start_price": Decimal(100)}],
    }
    assert run("session_progress", "elapsed_s", **tables) == [
        (1, 10, 2, 0, 1, 1790),
        (1, 20, 2, 1, 1, 1780),
        (1, 1810, 3, 1, 1, 0),
    ]


def test_redelivery_is_counted_in_receiving_shard_and_hour(run):
    def make_batch(batch_id, shard, second, *data_key_pairs):
        records = [
            {"kinesis": {"data": data, "partitionkey": key}}
            for data, key in data_key_pairs
        ]
        return {
            "batch_id": batch_id,
            "shard": shard,
            "received_at": at(second),
            "records": records,
        }

    batches = [
        make_batch(1, 0, 0, ("abcd", "B"), ("é", "A"), (None, None)),
        make_batch(2, 0, 1799),
        make_batch(3, 1, 1800, ("abcd", "B"), ("abcd", "B"), (None, "A")),
    ]
    assert run("shard_load", "shard", stream_batches=batches) == [
        (0, at(-1800), 2, 3, 6, 0, "A", 1),
        (1, at(1800), 1, 3, 8, 2, "B", 2),
    ]
