"""Naive reference implementations of logic SQL cannot express, in exact arithmetic where needed."""

import base64
import binascii
import datetime as dt
import json
import re
import statistics
from decimal import Decimal, localcontext
from fractions import Fraction

_TIME = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"


def _is_full_match(pattern: str, value) -> bool:
    return isinstance(value, str) and re.fullmatch(pattern, value, re.ASCII) is not None


def is_number(value) -> bool:
    return type(value) in (int, float)


def get_kinesis_data(element: dict | None) -> str | None:
    return ((element or {}).get("kinesis") or {}).get("data")


class Record:
    """A parsed tick record, with its top-level `fields` or a parse error code in `problem`."""

    def __init__(self, fields: dict | None = None, problem: str | None = None):
        self.fields = fields or {}
        self.problem = problem

    @classmethod
    def from_text(cls, text: str) -> "Record":
        try:
            value = json.loads(text, parse_constant=int)
        except ValueError:
            return cls(problem="bad_json")
        return cls(value) if isinstance(value, dict) else cls(problem="not_object")

    @classmethod
    def from_element(cls, element: dict | None) -> "Record":
        data = get_kinesis_data(element)
        if data is None:
            return cls(problem="no_data")
        try:
            payload = base64.b64decode(
                re.sub("[^A-Za-z0-9+/=]", "", data), validate=True
            )
            return cls.from_text(payload.decode())
        except binascii.Error:
            return cls(problem="bad_base64")
        except UnicodeDecodeError:
            return cls(problem="bad_utf8")

    def text(self, name: str, default: str | None = None) -> str | None:
        value = self.fields.get(name, default)
        return (
            re.sub(r"[\ud800-\udfff]", "\ufffd", value)
            if isinstance(value, str)
            else None
        )

    def typed(self) -> dict:
        def parse_float(value):
            return (
                float(value)
                if is_number(value) or _is_full_match(r"-?\d+(\.\d+)?", value)
                else None
            )

        volume = self.fields.get("volume")
        raw_ts = self.fields.get("timestamp")
        is_integer = type(volume) is int or _is_full_match(r"\d+", volume)
        try:
            ts = (
                dt.datetime.fromisoformat(raw_ts)
                if _is_full_match(_TIME, raw_ts)
                else None
            )
        except ValueError:
            ts = None
        return {
            **{name: self.text(name) for name in ("symbol", "name", "source")},
            **{
                n: parse_float(self.fields.get(n))
                for n in ("price", "price_change", "pct_change")
            },
            "volume": (
                int(volume) if is_integer and -(2**63) <= int(volume) < 2**63 else None
            ),
            "ts": ts and ts.replace(tzinfo=None) - (ts.utcoffset() or dt.timedelta()),
        }

    def serving_row(self) -> dict | None:
        tick = self.typed()
        required_values = [
            tick[name] for name in ("ts", "price", "price_change", "pct_change")
        ]
        if not tick["symbol"] or None in required_values or "volume" not in self.fields:
            return None
        return tick | {
            "name": self.text("name", ""),
            "tick_date": self.text("date", ""),
            "tick_hour": self.text("hour", ""),
            "source": self.text("source", "simulator"),
        }

    def verdict(self) -> dict:
        pct_change = self.fields.get("pct_change", 0)
        is_anomaly = is_number(pct_change) and abs(pct_change) > 1
        is_valid = is_number(pct_change) and (
            not is_anomaly or is_number(self.fields.get("price"))
        )
        return {
            "archived": not self.problem
            and isinstance(self.fields.get("timestamp"), str | None),
            "served": self.serving_row() is not None,
            "anomaly": is_anomaly,
            "outcome": "processed" if is_valid and not self.problem else "error",
        }


def flatten_deliveries(batches: list[dict]) -> list[tuple[dict, dict, Record]]:
    """Return a (batch, {batch_id, pos}, record) tuple for each element, in delivery order."""
    return [
        (
            batch,
            {"batch_id": batch["batch_id"], "pos": pos},
            Record.from_element(element),
        )
        for batch in sorted(batches, key=lambda batch: batch["batch_id"])
        for pos, element in enumerate(batch["records"] or [])
    ]


def build_serving_table(batches: list[dict]) -> dict[tuple, dict]:
    rows = (
        (record.serving_row(), position)
        for _, position, record in flatten_deliveries(batches)
    )
    return {(row["symbol"], row["ts"]): row | position for row, position in rows if row}


def summarise_batches(batches: list[dict]) -> list[dict]:
    def summarise_batch(batch: dict) -> dict:
        results = [record.verdict() for *_, record in flatten_deliveries([batch])]
        return {
            "batch_id": batch["batch_id"],
            "status": "failed" if batch["records"] is None else "ok",
            "records_processed": sum(
                result["outcome"] == "processed" for result in results
            ),
            "archived": sum(result["archived"] for result in results),
            "served": sum(result["served"] for result in results),
            "anomalies": sum(result["anomaly"] for result in results),
            "errors": sum(result["outcome"] == "error" for result in results),
        }

    return list(map(summarise_batch, batches))


def replay_archive(objects: list[dict]) -> dict[tuple, dict]:
    ticks = {}
    for obj in sorted(objects, key=lambda obj: (obj["written_at"], obj["object_key"])):
        if row := Record.from_text(obj["body"]).serving_row():
            key = (row["symbol"], row["ts"])
            copies = ticks.get(key, {"copies": 0})["copies"] + 1
            ticks[key] = row | {"object_key": obj["object_key"], "copies": copies}
    return ticks


def get_latest_ticks(writes: list[dict]) -> dict[tuple, dict]:
    return {
        (w["symbol"], w["ts"]): w
        for w in sorted(writes, key=lambda write: write["seq"])
    }


def group_by_symbol(ticks: dict[tuple, dict]) -> dict[str, list[dict]]:
    """Group ticks by symbol, ordered by timestamp."""
    ticks_by_symbol = {}
    for (symbol, _), tick in sorted(ticks.items()):
        ticks_by_symbol.setdefault(symbol, []).append(tick)
    return ticks_by_symbol


def compute_rolling_indicators(
    prices: list, rsi_period: int = 14, band_period: int = 20
) -> dict:
    """Compute the rolling indicators at the latest price, treating `prices` as exact decimals."""
    exact_prices = [
        Fraction(str(price))
        for price in prices[-max(50, rsi_period + 1, band_period) :]
    ]
    deltas = [curr - prev for prev, curr in zip(exact_prices, exact_prices[1:])][
        -rsi_period:
    ]
    total_gain = sum(delta for delta in deltas if delta > 0)
    has_loss = any(delta < 0 for delta in deltas)

    band_prices = exact_prices[-band_period:]
    variance = statistics.variance(band_prices) if len(band_prices) > 1 else Fraction(0)
    with localcontext(prec=80):
        stddev = round(
            Fraction((Decimal(variance.numerator) / variance.denominator).sqrt()), 2
        )
    mid = round(statistics.mean(band_prices), 2)
    indicators = {
        **{f"ma{n}": round(statistics.mean(exact_prices[-n:]), 2) for n in (7, 20, 50)},
        "rsi": round(100 * total_gain / sum(map(abs, deltas)), 2) if has_loss else 50,
        "bb_mid": mid,
        "bb_std": stddev,
        "bb_upper": mid + 2 * stddev,
        "bb_lower": mid - 2 * stddev,
    }
    return {name: float(value) for name, value in indicators.items()}


def compute_macd(
    prices: list, fast: int = 12, slow: int = 26, signal: int = 9
) -> list[dict]:
    """Compute MACD and its signal line at every price, using 60-digit precision."""

    def compute_ema(values: list[Decimal], span: int) -> list[Decimal]:
        averages = values[:1]
        for value in values[1:]:
            averages.append(((span - 1) * averages[-1] + 2 * value) / (span + 1))
        return averages

    with localcontext(prec=60):
        exact_prices = [Decimal(str(price)) for price in prices]
        macd_line = [
            round(a - b, 4)
            for a, b in zip(
                compute_ema(exact_prices, fast), compute_ema(exact_prices, slow)
            )
        ]
        signal_line = [round(value, 4) for value in compute_ema(macd_line, signal)]
    return [
        {"macd": float(m), "macd_signal": float(s)}
        for m, s in zip(macd_line, signal_line)
    ]
