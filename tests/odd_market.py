"""Small edge-case market dataset. All symbols, prices, questions and defects are synthetic."""

import base64
import datetime as dt
import json
import math
import random
from decimal import Decimal
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import at
from tickwright.sources.inputs import SCHEMAS

SECONDS_PER_DAY = 86_400
SECONDS_TO_MIDNIGHT = 9.5 * 3600
FIRST_ID = 2**40

# The last two sort one way by code point and the other way in UTF-16.
EDGE_CASE_SYMBOLS = ["", "busy", "BUSY ", "A/B.C", "ÉTÉ", "ＷIDE", "𝒜STRAL"]
HERD = [f"HERD{i}" for i in range(6)]
PRICE_PATTERNS = {
    "FLAT": [100.0] * 60,
    "RISING": [100 + step / 2 for step in range(60)],
    "FALLING": [100 - step / 2 for step in range(60)],
    "CRASH": [100.0] * 59 + [70.0],
    "SPIKE": [100.0] * 59 + [130.0],
    "HALF": [10.0, 10.01] * 30,
    "ZERO": [0.0] * 5,
    "NEGATIVE": [2.0, -1.01, 0.0, -3.5, 4.0, -0.01],
    "DEAR": [7e5 + (step * 37 % 11) / 100 for step in range(40)],
    "PAIR": [5.0, 6.0],
    "SINGLE": [5.0],
}
SYMBOLS = ["BUSY", "DAILY", *HERD, *EDGE_CASE_SYMBOLS, *PRICE_PATTERNS]


def build(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    ticks = _generate_ticks(rng)
    payloads = _generate_payloads(rng, ticks)
    return {
        "ticks": ticks,
        "instruments": _generate_instruments(),
        "watchlists": _generate_watchlists(rng),
        "tool_calls": _generate_tool_calls(rng, ticks),
        "feed_sessions": _generate_feed_sessions(),
        "feed_quotes": _generate_feed_quotes(rng),
        "stream_batches": _generate_stream_batches(rng, payloads),
        "archive_objects": _generate_archive_objects(rng, payloads),
    }


def write_table(data_dir: Path, name: str, rows: list[dict], part: int = 0) -> None:
    """Append one Parquet file to the input table `name`, writing missing columns as null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file, then rename: a running stream may list the directory at any time.
    temp_path = table_dir / f".part-{part}"
    pq.write_table(pa.Table.from_pylist(rows, schema), temp_path)
    temp_path.rename(table_dir / f"part-{part}.parquet")


def make_tick_rows(**prices: list[float]) -> list[dict]:
    """Return valid `ticks` rows, one second apart, for each symbol passed as a keyword."""
    ticks = [
        {
            "symbol": symbol,
            "ts": at(step),
            "arrived_at": at(step),
            "price": _to_decimal(price),
        }
        for symbol, series in prices.items()
        for step, price in enumerate(series)
    ]
    return [{**tick, "seq": i} for i, tick in enumerate(ticks)]


def make_tick_json(*, without=(), **overrides) -> str:
    """Return a JSON tick with valid defaults, applying `overrides` and omitting `without` fields."""
    record = {
        "symbol": "BUSY",
        "name": "Busy Works",
        "price": 101.25,
        "price_change": 0.05,
        "pct_change": 0.0494,
        "volume": 1200,
        "timestamp": "2026-03-20T10:00:00.250000+00:00",
        "date": "2026-03-20",
        "hour": "10",
        "minute": "00",
        "source": "north",
        **overrides,
    }
    return json.dumps(
        {name: value for name, value in record.items() if name not in without}
    )


def delivery(payload: str | bytes, key: str | None = "BUSY") -> dict:
    raw = payload.encode() if isinstance(payload, str) else payload
    return {"kinesis": {"data": base64.b64encode(raw).decode(), "partitionkey": key}}


def _to_decimal(value: float, scale: int = 2) -> Decimal:
    return Decimal(f"{value:.{scale}f}")


def _maybe_replace(rng: random.Random, default, *replacements, rate: float = 0.05):
    return rng.choice(replacements) if rng.random() < rate else default


def _random_walk(
    rng: random.Random, length: int, mean_returns: list[float] | None = None
) -> list[float]:
    log_returns = (
        rng.gauss(mean_returns[i] if mean_returns else 0, 0.004) for i in range(length)
    )
    return [
        80 * math.exp(cumulative_return)
        for cumulative_return in accumulate(log_returns)
    ]


def _generate_timestamps(rng: random.Random, start: float, length: int) -> list[float]:
    short_gaps = [0.001, 0.25, 1, 5]
    long_gaps = [60, 60.000001, 900]
    gaps = (
        _maybe_replace(rng, rng.choice(short_gaps), *long_gaps) for _ in range(length)
    )
    return list(accumulate(gaps, initial=start))[:length]


def _generate_ticks(rng: random.Random) -> list[dict]:
    starts = [
        0,
        SECONDS_PER_DAY + SECONDS_TO_MIDNIGHT - 300,
        4 * SECONDS_PER_DAY,
        12 * SECONDS_PER_DAY,
    ]
    times = {
        "BUSY": [
            time for start in starts for time in _generate_timestamps(rng, start, 550)
        ]
    }
    times["BUSY"] += [13 * SECONDS_PER_DAY + step / 1000 for step in range(700)]
    times["DAILY"] = [(day - 100) * SECONDS_PER_DAY for day in range(112)]
    prices = {
        "BUSY": [
            _maybe_replace(rng, price, 0.0, 10 * price, rate=0.005)
            for price in _random_walk(rng, len(times["BUSY"]))
        ],
        "DAILY": _random_walk(rng, 112),
        **PRICE_PATTERNS,
    }
    factor_returns = [[rng.gauss(0, 0.006) for _ in range(130)] for _ in range(2)]
    for i, symbol in enumerate(HERD):
        times[symbol] = [
            10 * step + step // 50 * SECONDS_PER_DAY for step in range(130)
        ]
        prices[symbol] = _random_walk(rng, 130, factor_returns[i % 2])
    prices |= {symbol: _random_walk(rng, 25) for symbol in EDGE_CASE_SYMBOLS}

    rows = []
    for symbol, series in prices.items():
        offsets = times.get(symbol) or [
            7 * step + step // 20 * SECONDS_PER_DAY for step in range(len(series))
        ]
        for offset, prev_price, price in zip(offsets, series[:1] + series, series):
            change = _to_decimal(price) - _to_decimal(prev_price)
            pct_change = (
                _to_decimal(100 * float(change) / prev_price, 4) if prev_price else None
            )
            row = {
                "symbol": symbol,
                "ts": at(offset),
                "name": _maybe_replace(rng, f"{symbol} Ltd", None, ""),
                "price": _to_decimal(price),
                "price_change": _maybe_replace(rng, change, None, change + 1),
                "pct_change": _maybe_replace(
                    rng, pct_change, None, Decimal(1), Decimal(-1)
                ),
                "volume": _maybe_replace(
                    rng, rng.randrange(1000, 50_000), None, 0, -5, 3 * 10**9
                ),
                "tick_date": _maybe_replace(
                    rng, f"{at(offset):%Y-%m-%d}", None, "1999-01-01"
                ),
                "tick_hour": _maybe_replace(rng, f"{at(offset):%H}", None, "7"),
                "source": _maybe_replace(
                    rng, "north", None, "North", "simulator", "", rate=0.3
                ),
                "arrived_at": at(
                    offset + _maybe_replace(rng, rng.choice([0, 0.1, 2]), -3, 70_000)
                ),
            }
            rows.append(row)
            while rng.random() < 0.06:
                revision = rng.choice(
                    [
                        {},
                        {},
                        {"price": _to_decimal(price + 1)},
                        {"price": _to_decimal(0)},
                        {"volume": None},
                    ]
                    + [{"pct_change": Decimal("0.1")}, {"pct_change": Decimal("-2.5")}]
                )
                revised_at = at(offset + rng.choice([1, 500, 9 * SECONDS_PER_DAY]))
                rows.append({**row, **revision, "arrived_at": revised_at})
    rows = [{**row, "seq": FIRST_ID + 1000 * i} for i, row in enumerate(rows)]
    rows += rng.sample(rows, 60)
    rng.shuffle(rows)
    return rows


def _generate_instruments() -> list[dict]:
    volatilities = [0.002, None, 0.0, float("nan"), float("inf"), -0.1, 0.004]
    listed_symbols = [
        symbol for symbol in SYMBOLS if symbol not in ("busy", "HERD5")
    ] + ["SILENT"]
    return [
        {
            "symbol": symbol,
            "name": None if i % 5 == 4 else f'{symbol} "Société", Inc.',
            "start_price": _to_decimal(0 if symbol == "ZERO" else 80),
            "volatility": volatilities[i % len(volatilities)],
        }
        for i, symbol in enumerate(listed_symbols)
    ]


def _generate_watchlists(rng: random.Random) -> list[dict]:
    choices = [*SYMBOLS, None, "SILENT", "UNHEARD"]
    watchlists = [
        None,
        [],
        [None],
        ["UNHEARD"],
        ["SILENT", "SINGLE"],
        HERD,
        choices * 2,
    ]
    watchlists.append([f"FILLER{i}" for i in range(600)] + SYMBOLS)
    watchlists += [
        ["BUSY", *rng.choices(choices, k=rng.randrange(7))] for _ in range(30)
    ]
    return [
        {"watchlist_id": FIRST_ID + i, "symbols": symbols}
        for i, symbols in enumerate(watchlists)
    ]


def _generate_tool_calls(rng: random.Random, ticks: list[dict]) -> list[dict]:
    tools = [
        "get_live_price",
        "get_technical_analysis",
        "get_price_history",
        "compare_stocks",
    ]
    symbols = [*SYMBOLS, "été", "herd1", "SILENT", "UNHEARD", None, 42, ["BUSY"]]
    limits = [1, 5, 20, 21, 150, 0, -3, 2.0, "7", None, True, 2**31]
    timeframes = ["short_term", "long_term", "both", "Short_Term", None, 3]
    calls = []
    for i in range(420):
        tick = rng.choice(ticks)
        arguments = {
            "symbol": _maybe_replace(rng, tick["symbol"], *symbols, rate=0.6),
            "limit": rng.choice(limits),
            "timeframe": rng.choice(timeframes),
        }
        arguments = json.dumps(
            {k: v for k, v in arguments.items() if rng.random() < 0.85}
        )
        call_times = [
            tick["ts"],
            tick["arrived_at"],
            tick["ts"] + dt.timedelta(seconds=60),
        ]
        call_times += [
            tick["ts"] - dt.timedelta(hours=168),
            at(-200 * SECONDS_PER_DAY),
            at(30 * SECONDS_PER_DAY),
        ]
        calls.append(
            {
                "call_id": FIRST_ID + i,
                "question_id": FIRST_ID + i // 3,
                "watchlist_id": _maybe_replace(
                    rng, FIRST_ID + rng.randrange(38), None, 1, rate=0.1
                ),
                "called_at": rng.choice(call_times),
                "question": None if i // 3 % 10 == 0 else "What should I do today?",
                "tool_name": _maybe_replace(
                    rng, rng.choice(tools), "get_dividends", "GET_LIVE_PRICE"
                ),
                "tool_input": _maybe_replace(
                    rng, arguments, None, "", arguments[:-1], "[]", "7"
                ),
            }
        )
    return calls


def _generate_feed_sessions() -> list[dict]:
    sessions = [
        ("north", 0, 1815),
        (None, SECONDS_TO_MIDNIGHT - 20, 9),
        ("", 100, None),
        ("idle", 0, 3),
    ]
    return [
        {
            "session_id": FIRST_ID + i,
            "source": source,
            "started_at": at(start),
            "stopped_at": None if duration is None else at(start + duration),
        }
        for i, (source, start, duration) in enumerate(sessions)
    ]


def _generate_feed_quotes(rng: random.Random) -> list[dict]:
    edge_case_prices = [None, math.nan, math.inf, -math.inf, 0.0, -4.0, 0.4]
    edge_case_prices += [2.675, 2.125, 2.375, 80.005, 1e11]
    quotes = []
    for session, start, count in [
        (0, 0, 1300),
        (1, SECONDS_TO_MIDNIGHT - 20, 80),
        (2, 100, 80),
        (9, 0, 20),
    ]:
        for _ in range(count):
            elapsed = _maybe_replace(rng, rng.randrange(count * 3) / 2, -5, 10, 0)
            quotes.append(
                {
                    "session_id": FIRST_ID + session,
                    "symbol": _maybe_replace(
                        rng, "BUSY", "ZERO", "busy", "ÉTÉ", "", "HERD2", rate=0.3
                    ),
                    "quoted_at": at(start + elapsed),
                    "raw_price": _maybe_replace(
                        rng, rng.gauss(80, 0.5), *edge_case_prices, rate=0.1
                    ),
                    "volume": _maybe_replace(rng, 1000, None),
                    "send_status": _maybe_replace(rng, 200, None, 500, rate=0.2),
                }
            )
    quotes = [{**quote, "quote_id": FIRST_ID + i} for i, quote in enumerate(quotes)]
    quotes += rng.sample(quotes, 40)
    rng.shuffle(quotes)
    return quotes


def _generate_payloads(rng: random.Random, ticks: list[dict]) -> list[str]:
    """Return payloads covering valid records, each kind of invalid field, and malformed JSON."""
    values = [
        None,
        "",
        "n/a",
        "-1.50",
        "12",
        "1e3",
        " 1",
        "1\n",
        7,
        -1.0,
        1.0001,
        2.5e3,
        2**63,
    ]
    values += [True, [1], {"price": 1}, "日本"]
    timestamps = [
        "2026-03-20T10:00:00Z",
        "2026-03-20T11:00:00+01:00",
        "2026-03-20T04:30:00-05:30",
    ]
    timestamps += [
        "2026-03-20T10:00:00",
        "2026-03-20T10:00:00.5",
        "2026-03-20T10:00:00.1234567",
    ]
    timestamps += [
        "2026-02-30T10:00:00",
        "2026-03-20T24:00:00",
        "2026-03-20T23:59:60",
        "2026-03-20",
    ]
    timestamps += [
        "2026-03-20 10:00:00",
        "0000-01-01T00:00:00",
        "2026-03-20T10:00:00+0100",
    ]
    timestamps += [
        "2026-03-20T10:00:00+23:30",
        "2026-03-20T10:00:00+24:00",
        "1850-01-01T00:00:00",
    ]
    payloads = [
        make_tick_json(timestamp=ts, price=50 + i) for i, ts in enumerate(timestamps)
    ]
    for field in json.loads(make_tick_json()):
        for pct_change in (0.2, -1.5):
            for value in values:
                unique_key = {
                    "timestamp": at(20 * SECONDS_PER_DAY + len(payloads)).isoformat(),
                    "symbol": "NEW",
                }
                payloads.append(
                    make_tick_json(
                        **{**unique_key, "pct_change": pct_change, field: value}
                    )
                )
            payloads.append(
                make_tick_json(
                    without=[field], pct_change=pct_change, **{field.upper(): 1}
                )
            )
    for tick in rng.sample(ticks, 250):
        payloads.append(
            make_tick_json(
                symbol=tick["symbol"],
                timestamp=(
                    tick["ts"] + dt.timedelta(_maybe_replace(rng, 0, 25, rate=0.3))
                ).isoformat(),
                price=_maybe_replace(
                    rng, float(tick["price"]), 81.5, 80.125, 79.3333, rate=0.4
                ),
                volume=_maybe_replace(rng, tick["volume"], None, 5, rate=0.2),
            )
        )
    valid = make_tick_json()
    payloads += [
        "",
        " ",
        "null",
        "7",
        '"text"',
        f"[{valid}]",
        "{}",
        valid[:-9],
        f" {valid}\n",
    ]
    payloads += [valid + suffix for suffix in (" x", "]", "}", ",1", valid)]
    payloads += [
        valid.replace("0.0494", invalid)
        for invalid in ("NaN", "-Infinity", "01", "+1", "1.")
    ]
    payloads += [valid.replace('"', "'"), valid[:-1] + ",}", "\ufeff" + valid]
    payloads += [
        valid[:-1] + ', "price": 7.5, "symbol": "TWICE"}',
        valid.replace("1200", "1200.0"),
    ]
    return payloads


def _generate_stream_batches(rng: random.Random, payloads: list[str]) -> list[dict]:
    records = [
        delivery(payload, rng.choice(["BUSY", "ＷIDE", "𝒜STRAL", None]))
        for payload in payloads
    ]
    padded = delivery(make_tick_json(name="Padded"))["kinesis"]["data"]
    assert padded.endswith("=")
    malformed = [
        None,
        "",
        "!!!",
        padded[:-3],
        padded.rstrip("="),
        f"{padded[:76]}\r\n{padded[76:]}",
    ]
    records += [
        {"kinesis": {"data": data, "partitionkey": "BUSY"}} for data in malformed
    ]
    records += [None, {"kinesis": None}]
    records += [delivery(b'{"symbol": "\xff"}'), delivery(b"\xed\xa0\x80")]
    rng.shuffle(records)
    batches = [records[start : start + 25] for start in range(0, len(records), 25)]
    batches += [batches[0], batches[1] * 2, batches[-1], [None], None, []]
    return [
        {
            "batch_id": FIRST_ID + i,
            "shard": i % 3,
            "received_at": at(21 * SECONDS_PER_DAY + 1200.5 * i),
            "records": records,
        }
        for i, records in enumerate(batches)
    ]


def _generate_archive_objects(rng: random.Random, payloads: list[str]) -> list[dict]:
    hours = ("00", "14", "15", "24", "7")
    prefixes = [f"raw/year=2026/month=03/day=02/hour={hour}/" for hour in hours]
    prefixes += [
        "raw/year=2026/month=02/day=30/hour=01/",
        "raw/year=٢٠٢٦/month=03/day=02/hour=01/",
    ]
    prefixes += ["raw/manual/", "copy/raw/year=2026/month=03/day=02/hour=14/", ""]
    return [
        {
            "object_key": f"{rng.choice(prefixes)}{rng.choice(EDGE_CASE_SYMBOLS)}_{i}.json",
            "written_at": at(rng.randrange(3)),
            "body": payload,
        }
        for i, payload in enumerate(payloads + rng.sample(payloads, 80))
    ]
